"""Near-duplicate document clustering, using LSH on HyperMinHash sketches and exact verification.

1. Exact duplicates are linked to the lowest id with the same text and excluded from later steps.
2. Documents that share an LSH band are candidates. Each gets one edge per band, to the band's lowest
   id. A connected component of candidates is a *neighbourhood*. Only its members' texts are fetched.
3. Each neighbourhood is processed in blocks of bounded size. Within a block, candidates with a high
   enough estimated similarity are verified on their full shingle sets. Documents that are already
   connected are not compared, and a block emits at most one edge per document.
4. If a neighbourhood spans several blocks, its most central document is replicated to every block,
   which connects a large cluster of near-duplicates in linear time.
5. Members with too few shared shingles to gain another edge are pruned. Of the rest, those outside the
   neighbourhood's largest group are compared with every other block, so every candidate pair is covered.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    size,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from proxylake.llm import arrays, hyperminhash
from proxylake.llm.grouping import (
    EDGE_SCHEMA,
    find_connected_components,
    with_component,
)
from proxylake.llm.hyperminhash import (
    REGISTERS_PER_BAND,
    NUM_BANDS,
    NUM_REGISTERS,
    ShingleSets,
    build_shingle_sets,
)
from proxylake.llm.joins import join_sparse_findings, join_findings
from proxylake.llm.tables import (
    IDENTITY_COLUMNS,
    ScratchSpace,
    identity_columns,
    materialize,
    read_corpus,
    unnest_row,
    nest_row,
)
from proxylake.operators.idsets import find_duplicate_keys
from proxylake.operators.joins import skew_aware_left_join

BLOCK_BYTES = 4 << 20
# Minimum size charged per document, so that a block is bounded in document count as well as text size.
MIN_DOCUMENT_BYTES = 4 << 10
# Candidates are verified unless their estimate lies this many standard errors below the threshold.
ESTIMATE_MARGIN = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of ``width``-word shingles have a Jaccard index of at least ``percent``."""

    percent: int = 80
    width: int = 5

    @property
    def lowest_estimate(self) -> float:
        threshold = self.percent / 100
        return (
            threshold
            - ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold) / NUM_REGISTERS)
            - 1 / NUM_REGISTERS
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def _add_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Add the ``n_shingles`` and ``sketch`` columns, computed from ``text``."""

    def sketch_slice(text_slice: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(text_slice, width)
        sketches = arrays.pack_binary_array(
            hyperminhash.build_sketches(shingle_sets).ravel(),
            np.full(len(text_slice), NUM_REGISTERS),
        )
        return pa.StructArray.from_arrays(
            [pa.array(shingle_sets.sizes), sketches], ["n_shingles", "sketch"]
        )

    @arrow_udf("n_shingles bigint, sketch binary")
    def sketch_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_slice(column[row_slice])
                for row_slice in arrays.iter_text_slices(column)
            ]
        )

    return texts.withColumn("summary", sketch_texts("text")).select(
        *texts.columns, "summary.*"
    )


def _build_candidate_groups(unique_docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``doc_id`` that shares an LSH band, with its ``neighbourhood`` and ``centrality``."""
    exploded = unique_docs.select(
        "doc_id",
        "sketch",
        explode(sequence(lit(0), lit(NUM_BANDS - 1))).alias("number"),
    )
    registers = substring(
        "sketch", col("number") * REGISTERS_PER_BAND + 1, lit(REGISTERS_PER_BAND)
    )
    bands = exploded.select("doc_id", xxhash64("number", registers).alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("other"), count("*").alias("count")
    )
    collisions = skew_aware_left_join(
        bands, scratch.materialize(buckets.filter("count > 1")), "band"
    ).filter("count IS NOT NULL")
    candidates = scratch.materialize(
        collisions.groupBy("doc_id", "other").agg(F.sum("count").alias("company"))
    )
    centralities = candidates.groupBy("doc_id").agg(
        F.sum("company").alias("centrality")
    )
    return with_component(
        centralities,
        find_connected_components(candidates.select("doc_id", "other")),
        "neighbourhood",
    )


def _build_membership_bitsets(shingle_sets: ShingleSets) -> np.ndarray:
    """Build one bitset per shingle set, with a bit for each shingle that occurs in more than one set."""
    is_shared = np.bincount(shingle_sets.ids) > 1
    shared_mask = is_shared[shingle_sets.ids]
    word_index, bit_index = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_sets.ids[shared_mask]], 64
    )
    bitsets = np.zeros(
        (len(shingle_sets.sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets.ravel(),
        shingle_sets.owners[shared_mask] * bitsets.shape[1] + word_index,
        np.uint64(1) << bit_index.astype(np.uint64),
    )
    return bitsets


def _connect(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the edges that merge a block's ``group`` values wherever their documents are verified as similar."""
    block = block.sort_by([("centrality", "descending")])
    shingle_sets = build_shingle_sets(block["text"].combine_chunks(), similarity.width)
    bitsets = _build_membership_bitsets(shingle_sets)
    probabilities = hyperminhash.compute_register_probabilities(shingle_sets.sizes)
    registers = arrays.unpack_binary_array(
        block["sketch"].combine_chunks(), np.uint8
    ).reshape(-1, NUM_REGISTERS)
    bands = registers.view(np.uint64)
    group_ids, group_indices = np.unique(block["group"].to_numpy(), return_inverse=True)
    roots = np.arange(len(group_ids))
    for row in range(len(block) - 1):
        groups = roots[group_indices]
        candidates = row + np.flatnonzero(groups[row:] != groups[row])
        if not len(candidates):
            break
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidates = candidates[
            hyperminhash.estimate_jaccard(registers, probabilities, row, candidates)
            >= similarity.lowest_estimate
        ]
        if not len(candidates):
            continue
        nonzero_words = np.flatnonzero(bitsets[row])
        overlap = np.bitwise_count(
            bitsets[np.ix_(candidates, nonzero_words)] & bitsets[row, nonzero_words]
        ).sum(axis=1, dtype=np.int64)
        matches = candidates[
            100 * overlap
            >= similarity.percent
            * (shingle_sets.sizes[row] + shingle_sets.sizes[candidates] - overlap)
        ]
        groups_to_merge = groups[np.append(matches, row)]
        roots[np.isin(roots, groups_to_merge)] = groups_to_merge.min()
    return pa.table({"doc_id": group_ids, "other": group_ids[roots]}).filter(
        group_ids != group_ids[roots]
    )


def _find_edges_within_blocks(
    members: DataFrame, block_ids: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each member to the ``block_ids`` of its neighbourhood and find the edges within each block."""
    exploded = members.select(
        "neighbourhood",
        "group",
        "centrality",
        "text",
        "sketch",
        explode(block_ids).alias("block"),
    )
    return exploded.groupBy("neighbourhood", "block").applyInArrow(
        lambda block: _connect(block, similarity), EDGE_SCHEMA
    )


def _filter_linkable_members(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Keep the members that share enough shingles with other groups to possibly match a document there.

    Pruned members are typically pages that share only a template with the rest of their neighbourhood.
    Each slice emits a shingle once, and lists the documents containing it only if they are all in one group.
    """

    def index_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], similarity.width)
            order = np.argsort(shingle_sets.hashes)
            hashes = shingle_sets.hashes[order].view(np.int64)
            doc_indices = shingle_sets.owners[order]
            groups = batch["group"].to_numpy()[doc_indices]
            run_starts = arrays.find_run_starts(hashes)
            min_group = np.minimum.reduceat(groups, run_starts)
            max_group = np.maximum.reduceat(groups, run_starts)
            counts = np.diff(run_starts, append=len(hashes))
            is_single_group = min_group == max_group
            slots = batch["slot"].take(doc_indices[np.repeat(is_single_group, counts)])
            postings = pa.ListArray.from_arrays(
                arrays.offsets(counts * is_single_group).astype(np.int32), slots
            )
            yield pa.record_batch(
                {
                    "shingle": hashes[run_starts],
                    "lowest": min_group,
                    "highest": max_group,
                    "holders": postings,
                }
            )

    schema = "shingle bigint, lowest bigint, highest bigint, holders array<bigint>"
    shingle_index = members.select("slot", "group", "text").mapInArrow(
        index_shingles, schema
    )
    shingle_flags = shingle_index.groupBy("shingle").agg(
        (F.min("lowest") < F.max("highest")).alias("shared")
    )
    exclusive_shingles = shingle_index.filter(size("holders") > 0).join(
        scratch.materialize(shingle_flags.filter("shared")), "shingle", "anti"
    )
    exclusive_counts = (
        exclusive_shingles.select(explode("holders").alias("slot"))
        .groupBy("slot")
        .agg(count("*").alias("inside"))
    )
    n_shared = col("n_shingles") - coalesce("inside", lit(0))
    return members.join(exclusive_counts, "slot", "left").filter(
        100 * n_shared >= similarity.percent * col("n_shingles")
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("slot"), num_blocks)


def _find_edges_across_blocks(
    members: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each block of members outside a neighbourhood's largest group with all its other blocks."""
    linkable = scratch.materialize(
        _filter_linkable_members(members, similarity, scratch)
    )
    group_sizes = linkable.groupBy("neighbourhood", "group").agg(
        F.sum("weight").alias("weight"), count("*").alias("count")
    )
    layout = group_sizes.groupBy("neighbourhood").agg(
        F.sum("count").alias("count"),
        max_by("group", "weight").alias("main"),
        ceil(F.max("weight") / block_bytes).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("outer_blocks"),
    )
    unresolved = skew_aware_left_join(
        linkable, scratch.materialize(layout), "neighbourhood"
    ).filter("outer_blocks > 0")
    in_main_group = col("group") == col("main")
    num_outer_blocks = col("outer_blocks")
    block_id = when(
        in_main_group, num_outer_blocks + _assign_block("main_blocks")
    ).otherwise(_assign_block(num_outer_blocks))
    other_block_ids = sequence(
        lit(0),
        num_outer_blocks + when(in_main_group, 0).otherwise(col("main_blocks")) - 1,
    )
    pair_ids = transform(
        other_block_ids,
        lambda other_id: shiftleft(least(block_id, other_id), 32)
        + greatest(block_id, other_id),
    )
    return _find_edges_within_blocks(unresolved, pair_ids, similarity)


def _find_similarity_edges(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return materialized edges with the same connected components as the graph of all similar candidate pairs."""
    weighted = _add_sketches(candidates, similarity.width).withColumns(
        {
            "weight": greatest(octet_length("text"), lit(MIN_DOCUMENT_BYTES)),
            "slot": monotonically_increasing_id(),
        }
    )
    members = scratch.materialize(weighted)
    sizes = members.groupBy("neighbourhood").agg(
        count("*").alias("count"),
        ceil(F.sum("weight") / block_bytes).alias("blocks"),
        max_by("slot", "centrality").alias("centre"),
    )
    large_neighbourhoods = scratch.materialize(sizes.filter("blocks > 1"))
    with_sizes = skew_aware_left_join(members, large_neighbourhoods, "neighbourhood")
    centre_block_ids = when(
        col("slot") == col("centre"), sequence(lit(0), col("blocks") - 1)
    )
    block_ids = centre_block_ids.otherwise(
        array(_assign_block(coalesce("blocks", lit(1))))
    )
    edges = scratch.materialize(
        _find_edges_within_blocks(
            with_sizes.withColumn("group", col("doc_id")), block_ids, similarity
        )
    )
    if large_neighbourhoods.isEmpty():
        return edges
    multi_block_members = with_sizes.filter("blocks > 1").select(*members.columns)
    multi_block_members = scratch.materialize(
        with_component(multi_block_members, find_connected_components(edges), "group")
    )
    return edges.union(
        scratch.materialize(
            _find_edges_across_blocks(
                multi_block_members, similarity, block_bytes, scratch
            )
        )
    )


def _compute_sizes_and_components(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sketched = _add_sketches(texts, similarity.width).withColumn(
            "digest", unhex(sha2("text", 256))
        )
        sketches = scratch.materialize(sketched.drop("text"))
        valid_docs = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_docs = scratch.materialize(
            valid_docs.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("count"),
                first("sketch").alias("sketch"),
            )
        )
        duplicate_digests = unique_docs.filter("count > 1").select(
            "digest", "count", col("doc_id").alias("other")
        )
        exact_duplicates = skew_aware_left_join(
            valid_docs.select("doc_id", "digest"), duplicate_digests, "digest"
        ).filter("doc_id != other")
        candidates = join_sparse_findings(
            texts,
            scratch.materialize(_build_candidate_groups(unique_docs, scratch)),
            ["doc_id"],
        )
        similarity_edges = _find_similarity_edges(
            candidates, similarity, block_bytes, scratch
        )
        edges = scratch.materialize(exact_duplicates.select("doc_id", "other")).union(
            similarity_edges
        )
        return materialize(
            sketches.select("doc_id", "n_shingles")
        ), find_connected_components(edges)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and the ``kept`` flag for each row.

    ``component_id`` is the lowest id in the connected component, and that document is kept. The similarity
    threshold is inclusive. ``block_bytes`` affects task memory, never the result.

    A null or empty text has no shingles and is never linked. Neither is a row with a null id, which is
    kept with a null component. Rows that share an id count as one document that can match on any of their
    texts, and all of them are returned. Other columns are ignored, and empty input gives empty output.
    """
    sizes, components = _compute_sizes_and_components(docs, similarity, block_bytes)
    grouped = with_component(sizes, components, "component_id")
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    sizes, duplicates = _compute_sizes_and_components(docs, similarity, BLOCK_BYTES)
    reused_ids = materialize(
        find_duplicate_keys(sizes, "doc_id")
        .join(duplicates, "doc_id", "left_anti")
        .select("doc_id")
    )
    nested = nest_row(docs, *identity_columns())
    unique_id_rows = join_findings(
        nested, duplicates.select("doc_id").union(reused_ids), ["doc_id"], "left_anti"
    )
    return unnest_row(
        unique_id_rows.unionByName(
            join_sparse_findings(nested, reused_ids, ["doc_id"]).dropDuplicates(
                list(IDENTITY_COLUMNS)
            )
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's near-duplicate group, at 85% Jaccard similarity on five-word shingles."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(percent=85)
    )
