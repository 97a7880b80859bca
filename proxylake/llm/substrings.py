"""Exact substring deduplication using super-k-mer partitioning.

The method comes from k-mer counting in genomics (Li et al., "Memory Efficient Minimum Substring
Partitioning", VLDB 2013). A window's minimiser is the lowest hash among the short phrases inside it.
Equal windows have equal minimisers, as do most adjacent windows. A run of adjacent windows is therefore
sent to its minimiser's bucket as one packed string, which shuffles each word about three times instead
of once per window. Each bucket sorts its windows by their words, so hash collisions never cause a removal.

Three things limit bucket size. A window that repeats within a task's slice is resolved locally, and its
words are not shuffled. The most frequent phrases are never used as minimisers. Each bucket is streamed,
buffering only first occurrences. If there are still too many of those, a second shuffle redistributes them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from proxylake.llm import arrays
from proxylake.llm.columns import words
from proxylake.llm.joins import join_findings
from proxylake.llm.packing import (
    find_first_equal_packed_windows,
    join_words,
    pack_words,
    unpack_words,
)
from proxylake.llm.tables import (
    IDENTITY_COLUMNS,
    ScratchSpace,
    materialize,
    read_corpus,
    unnest_row,
    nest_row,
)
from proxylake.llm.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    count_words,
    build_vocabulary,
)

DEFAULT_WINDOW_WIDTH = 20
PHRASE_WIDTH = 4
# A phrase is frequent if it occurs at least this often in one slice. The top 8,192 are broadcast (64 KB).
FREQUENT_PHRASE_MIN_COUNT = 8
MAX_FREQUENT_PHRASES = 1 << 13
NO_MINIMISER = np.uint64(2**64 - 1)
BUCKET_BYTES = 2 << 20

# A document's words in the range [``start``, ``end``). ``packed`` is empty for a run already known to be a repeat.
SUPER_KMER_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "doc_id": pa.int64(),
        **dict.fromkeys(("text_hash", "start", "end"), pa.int32()),
        "packed": pa.binary(),
    }
)
SUPER_KMER_SPARK_SCHEMA = from_arrow_schema(SUPER_KMER_ARROW_SCHEMA)
TRIMMED_TEXT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
TRIMMED_TEXT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(SPAN_TYPE),
    }
)


def _position() -> list[Column]:
    """Return the two integer columns that identify a document and order it in the corpus. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return [doc_id.alias("doc_id"), F.hash("text").alias("text_hash")]


def _hash_phrases(word_hashes: np.ndarray, phrase_width: int) -> np.ndarray:
    return arrays.window_hashes(
        word_hashes, np.arange(len(word_hashes) - phrase_width + 1), phrase_width
    )


def _find_frequent_phrases(texts: DataFrame, phrase_width: int) -> pa.Array:
    """Return the hashes of the most frequent phrases, which would skew the buckets if used as minimisers."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            tokenized = arrays.tokenize_texts(batch["text"])
            hashes = _hash_phrases(
                arrays.hash_tokens(tokenized.spellings)[tokenized.ids], phrase_width
            )
            phrases, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"phrase": phrases, "count": counts}).filter(
                counts >= FREQUENT_PHRASE_MIN_COUNT
            )

    partial_counts = texts.select("text").mapInArrow(
        count_phrases, "phrase bigint, count bigint"
    )
    totals = partial_counts.groupBy("phrase").agg(F.sum("count").alias("count"))
    top_phrases = (
        totals.orderBy(desc("count"), "phrase").limit(MAX_FREQUENT_PHRASES).toArrow()
    )
    return pa.array(top_phrases["phrase"].to_numpy().view(np.uint64))


def _compute_minimisers(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, frequent: pa.Array
) -> np.ndarray:
    """Return each window's lowest non-frequent phrase hash, or the window's own hash if all its phrases are frequent."""
    covered_width = min(PHRASE_WIDTH, width)
    min_hashes = _hash_phrases(word_hashes, covered_width)
    min_hashes[pc.is_in(min_hashes, frequent).to_numpy(zero_copy_only=False)] = (
        NO_MINIMISER
    )
    covered_phrases = 1
    while covered_width < width:
        step = min(covered_phrases, width - covered_width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_phrases = covered_phrases + step
        covered_width = covered_width + step
    minimisers = min_hashes[starts]
    needs_fallback = minimisers == NO_MINIMISER
    if needs_fallback.any():
        minimisers[needs_fallback] = arrays.window_hashes(
            word_hashes, starts[needs_fallback], width
        )
    return minimisers


def _build_super_kmer_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    packed: pa.Array,
) -> pa.RecordBatch:
    """Build a ``SUPER_KMER_ARROW_SCHEMA`` batch for the documents at ``row_indices``, bucketed by ``keys``."""
    bucket, start, end = (
        values.astype(np.int32) for values in (keys, starts, starts + lengths)
    )
    identities = batch.select(IDENTITY_COLUMNS).take(row_indices).columns
    return pa.record_batch(
        [bucket, *identities, start, end, packed], schema=SUPER_KMER_ARROW_SCHEMA
    )


def _split_into_super_kmers(
    batches: Iterator[pa.RecordBatch],
    width: int,
    vocabulary: Vocabulary,
    frequent: pa.Array,
) -> Iterator[pa.RecordBatch]:
    """Split documents into runs of consecutive windows that share a bucket."""
    for input_batch in arrays.slice_batches(batches):
        sorted_batch = input_batch.sort_by(
            [(name, "ascending") for name in IDENTITY_COLUMNS]
        )
        batch = sorted_batch.take(
            arrays.find_run_starts(
                *(sorted_batch[name].to_numpy() for name in IDENTITY_COLUMNS)
            )
        )
        tokenized = arrays.tokenize_texts(batch["text"])
        row_indices, starts = arrays.locate_windows(tokenized.counts, width)
        if not len(starts):
            continue
        token_hashes = arrays.hash_tokens(tokenized.spellings)
        is_repeat = arrays.find_first_occurrences(
            tokenized.ids, starts, width
        ) != np.arange(len(starts))
        minimisers = _compute_minimisers(
            token_hashes[tokenized.ids], starts, width, frequent
        )
        doc_id_hashes = arrays.mix64(batch["doc_id"].to_numpy())[row_indices]
        buckets = np.where(is_repeat, doc_id_hashes, minimisers).astype(np.int32)

        run_starts = arrays.find_run_starts(row_indices, is_repeat, buckets)
        lengths = np.diff(run_starts, append=len(starts)) + (width - 1)
        word_offsets = (
            starts[run_starts]
            - arrays.offsets(tokenized.counts)[row_indices[run_starts]]
        )
        ranks = vocabulary.ranks(tokenized.spellings, token_hashes)
        packed = pack_words(
            tokenized,
            ranks,
            starts[run_starts],
            np.where(is_repeat[run_starts], 0, lengths),
        )
        yield _build_super_kmer_batch(
            batch,
            row_indices[run_starts],
            buckets[run_starts],
            word_offsets,
            lengths,
            packed,
        )


def _find_repeated_runs(
    batches: Iterator[pa.RecordBatch], width: int, bucket_bytes: float
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of previously seen windows, given super-k-mers sorted by bucket and position.

    If a bucket's first occurrences exceed ``bucket_bytes``, they are emitted too, each rebucketed by its own hash.
    """
    buffered, overflow_buckets = [], []
    for input_batch in batches:
        is_resolved = pc.binary_length(input_batch["packed"]).to_numpy() == 0
        yield input_batch.filter(is_resolved).cast(SUPER_KMER_ARROW_SCHEMA)
        if is_resolved.all():
            continue
        batch = pa.concat_batches([*buffered, input_batch.filter(~is_resolved)])
        bucket, doc_id, text_hash, start, end = (
            column.to_numpy() for column in batch.columns[:-1]
        )
        rows, starts = arrays.locate_windows(end - start, width)
        tokens = unpack_words(batch["packed"])
        first_seen = find_first_equal_packed_windows(tokens, starts, width)
        word_offsets = starts + (start - arrays.offsets(end - start)[:-1])[rows]

        # Repeats within a document are resolved before the shuffle, so a match with the same identity is a duplicate row.
        repeats = np.flatnonzero(
            (doc_id[rows] != doc_id[rows[first_seen]])
            | (text_hash[rows] != text_hash[rows[first_seen]])
        )
        run_starts = arrays.find_run_starts(
            rows[repeats], repeats - np.arange(len(repeats))
        )
        start_windows = repeats[run_starts]
        lengths = np.diff(run_starts, append=len(repeats)) + (width - 1)
        yield _build_super_kmer_batch(
            batch,
            rows[start_windows],
            bucket[rows[start_windows]],
            word_offsets[start_windows],
            lengths,
            pa.repeat(b"", len(start_windows)),
        )

        carryover = batch.filter(
            (np.bincount(rows[first_seen], minlength=len(batch)) > 0)
            & (bucket == bucket[-1])
        )
        if carryover.nbytes > bucket_bytes:
            overflow_buckets = [*overflow_buckets[-1:], bucket[-1]]
        buffered = [] if bucket[-1] in overflow_buckets else [carryover]
        if len(
            overflow_windows := np.unique(
                first_seen[np.isin(bucket, overflow_buckets)[rows]]
            )
        ):
            lengths = np.full(len(overflow_windows), width)
            packed = join_words(
                tokens.take(arrays.concat_ranges(starts[overflow_windows], lengths)),
                lengths,
            )
            yield _build_super_kmer_batch(
                batch,
                rows[overflow_windows],
                arrays.hash_tokens(packed),
                word_offsets[overflow_windows],
                lengths,
                packed,
            )


def find_repeats(
    docs: DataFrame,
    width: int = DEFAULT_WINDOW_WIDTH,
    vocabulary_size: int = VOCABULARY_SIZE,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the identity columns and sorted, possibly overlapping ``spans`` of each document with repeated windows.

    The ``vocabulary_size`` most frequent words get short codes, and a task buffers up to ``bucket_bytes`` of a
    bucket. Both affect shuffle size, never the result.
    """
    texts = docs.select(*_position(), make_valid_utf8("text").alias("text"))
    with ScratchSpace(docs.sparkSession, "substrings") as scratch:
        vocabulary = build_vocabulary(
            scratch.materialize(count_words(texts).where("count > 1")), vocabulary_size
        )
    frequent = _find_frequent_phrases(texts, min(PHRASE_WIDTH, width))
    runs = texts.mapInArrow(
        partial(
            _split_into_super_kmers,
            width=width,
            vocabulary=vocabulary,
            frequent=frequent,
        ),
        SUPER_KMER_SPARK_SCHEMA,
    )
    # The second pass needs no limit: a bucket holds duplicates of individual windows and buffers only the first of each.
    for limit in (bucket_bytes, math.inf):
        bucketed = runs.repartition("bucket").sortWithinPartitions(
            "bucket", *IDENTITY_COLUMNS
        )
        runs = bucketed.mapInArrow(
            partial(_find_repeated_runs, width=width, bucket_bytes=limit),
            SUPER_KMER_SPARK_SCHEMA,
        )
    sorted_spans = sort_array(collect_set(array("start", "end")))
    return materialize(runs.groupBy(*IDENTITY_COLUMNS).agg(sorted_spans.alias("spans")))


def _remove_spans(text: bytes | None, spans: np.ndarray) -> tuple:
    """Remove the words in ``spans`` and their trailing whitespace, preserving the remaining layout.

    Returns a ``TRIMMED_TEXT_SCHEMA`` row.
    """
    data = np.frombuffer(text or b"", np.uint8)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    word_starts = np.flatnonzero(
        ~is_whitespace & np.concatenate([[True], is_whitespace])[:-1]
    )
    if not len(spans):
        return text, len(word_starts), 0, []
    max_ends = np.maximum.accumulate(spans[:, 1])
    has_gap = spans[1:, 0] > max_ends[:-1]
    starts = spans[np.append(True, has_gap), 0]
    ends = max_ends[np.append(has_gap, True)]
    byte_offsets = np.append(word_starts, len(text))
    trimmed = b"".join(
        text[a:b]
        for a, b in zip(
            [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)], strict=True
        )
    )
    if ends[-1] == len(word_starts):
        trimmed = trimmed.rstrip()
    return (
        trimmed,
        len(word_starts),
        int(np.sum(ends - starts)),
        list(zip(starts.tolist(), ends.tolist(), strict=True)),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    flat_spans = spans.flatten().flatten().to_numpy().reshape(-1, 2)
    spans_per_text = np.split(
        flat_spans, np.cumsum(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    return pa.array(
        [
            _remove_spans(text.as_py(), text_spans)
            for text, text_spans in zip(texts, spans_per_text, strict=False)
        ],
        TRIMMED_TEXT_ARROW_TYPE,
    )


def _with_trimmed_text(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    joined = join_findings(
        nest_row(docs, *_position()), repeats, IDENTITY_COLUMNS, "left"
    )
    text = make_valid_utf8("row.text").cast("binary")
    # Mark the UDF non-deterministic so that a filter on its result cannot make the optimizer evaluate it twice.
    return joined.select(
        "row",
        arrow_udf(_remove_spans_batch, TRIMMED_TEXT_SCHEMA)
        .asNondeterministic()(text, "spans")
        .alias("cut"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    width: int = DEFAULT_WINDOW_WIDTH,
    vocabulary_size: int = VOCABULARY_SIZE,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word covered by a ``width``-word window that also occurs earlier in the corpus.

    Earlier means a lower ``doc_id``, or an earlier start in the same document; windows are matched against
    the original input. Adds ``n_words``, ``n_removed`` and the ``removed`` word spans (zero-based,
    end-exclusive), replacing any existing columns with those names.

    Every row is returned. Null, empty and short texts, and those without repeats, are unchanged. Null ids
    sort last, and texts that share an id are ordered by their hash. Rows with the same id and text count as
    one document, so they are trimmed identically and not deduplicated against each other.
    """
    trimmed = _with_trimmed_text(
        docs, find_repeats(docs, width, vocabulary_size, bucket_bytes)
    )
    return unnest_row(
        trimmed,
        **{field.name: col("cut")[field.name] for field in TRIMMED_TEXT_ARROW_TYPE},
    )


def deduplicate_substrings(
    docs: DataFrame, width: int = DEFAULT_WINDOW_WIDTH
) -> DataFrame:
    """Trim texts like ``remove_repeated_spans`` without adding columns, and drop documents that lose all their words."""
    trimmed = _with_trimmed_text(docs, find_repeats(docs, width))
    return unnest_row(
        trimmed.where("cut.n_removed = 0 OR cut.n_removed < cut.n_words"),
        text=col("cut.text"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the number removed in repeated 20-word windows, and a digest of the rest."""
    kept_digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )
