"""Detect benchmark contamination in training documents using winnowing.

The method follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (SIGMOD 2003). A window's fingerprint is the minimum hash of its k-grams. Adjacent
windows usually share a fingerprint, so only about one row in four is joined with the benchmark. Identical
windows have identical fingerprints, so there are no false negatives. Each hit is then expanded to the
full windows it represents, which are verified by exact match.

The benchmark can be of any size. A fixed-size prefilter drops most corpus fingerprints before the join,
and benchmark windows are deduplicated so that a prompt shared by many items is matched only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from proxylake.llm.columns import (
    split_on_spaces,
    bind,
    null_to_empty,
    index_range,
    map_sliding_windows,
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
from proxylake.operators.joins import (
    join_groups,
    skew_aware_left_join,
    prefilter_by_keys,
)

# Terms are runs of digits, lowercased letters and non-ASCII characters, so matching ignores ASCII case and punctuation.
ASCII_CHARS = "".join(map(chr, range(128)))
NORMALIZED_ASCII_CHARS = "".join(
    character.lower() if character.isalnum() else " " for character in ASCII_CHARS
)
DEFAULT_WINDOW_SIZE = 13
# A document is contaminated if at least 1 in WORDS_PER_HIT of its words is covered by a benchmark match.
WORDS_PER_HIT = 20


def _tokenize_text() -> Column:
    return split_on_spaces(
        translate(null_to_empty("text"), ASCII_CHARS, NORMALIZED_ASCII_CHARS)
    )


def _compute_fingerprints(hashes: Column, span: int) -> Column:
    """Return the minimum k-gram hash in each window of ``span`` words, where k is about half of ``span``."""
    kgram_size = (span + 1) // 2
    kgram_hashes = map_sliding_windows(hashes, kgram_size, xxhash64)
    return (
        kgram_hashes
        if span == 1
        else map_sliding_windows(kgram_hashes, span - kgram_size + 1, least)
    )


def _winnow(terms: Column, spans: Sequence[int]) -> Column:
    """Run-length encode the fingerprints of ``terms``, as ``fingerprint`` with the ``first`` and ``last`` window start."""

    def encode_runs(fingerprints: Column) -> Column:
        def build_run(starts: Column, start: Column, index: Column) -> Column:
            last = coalesce(get(starts, index + 1), size(fingerprints)) - 1
            return struct(
                fingerprints[start].alias("fingerprint"),
                start.alias("first"),
                last.alias("last"),
            )

        run_starts = F.filter(
            index_range(size(fingerprints)),
            lambda i: ~fingerprints[i].eqNullSafe(get(fingerprints, i - 1)),
        )
        return bind(
            run_starts,
            lambda starts: transform(
                starts, lambda start, index: build_run(starts, start, index)
            ),
        )

    term_hashes = transform(terms, lambda term: xxhash64(term))
    return bind(
        term_hashes,
        lambda hashes: concat(
            *(bind(_compute_fingerprints(hashes, span), encode_runs) for span in spans)
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct benchmark ``window`` with its ``length``, fingerprinted ``span`` and source items.

    ``item_ids`` lists the items in sorted order. ``item_set`` is the SHA-256 of that list, and is shuffled
    in its place. An item shorter than ``width`` forms a single window. Its span is rounded down to a power
    of two, so that documents are winnowed at only a few spans regardless of how many lengths there are.
    """

    def build_windows(terms: Column) -> Column:
        single_window = when(size(terms).between(1, width - 1), array(terms))
        return single_window.otherwise(map_sliding_windows(terms, width, array))

    length = size("terms")
    power_of_two = F.pow(lit(2), F.length(F.bin(length)) - 1).cast("int")
    exploded_df = benchmark.select(
        "item_id", explode(bind(_tokenize_text(), build_windows)).alias("terms")
    )
    windows_df = exploded_df.select(
        "item_id",
        array_join("terms", " ").alias("window"),
        length.alias("length"),
        when(length == width, width).otherwise(power_of_two).alias("span"),
    )
    deduplicated_df = windows_df.groupBy("window", "length", "span").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return deduplicated_df.withColumn("item_set", sha2(to_json("item_ids"), 256))


def _find_fingerprint_hits(
    docs: DataFrame, item_windows_df: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the documents that share a fingerprint with the benchmark, with the matching ranges of window starts."""
    spans = sorted(
        span for (span,) in item_windows_df.select("span").distinct().collect()
    ) or [width]
    first_runs = (
        when(col("span") == span, _winnow(split("window", " "), [span])[0])
        for span in spans
    )
    fingerprint = coalesce(*first_runs)["fingerprint"].alias("fingerprint")
    benchmark_keys_df = scratch.materialize(
        item_windows_df.select(fingerprint, "length").distinct()
    )
    winnowed_df = docs.select(*identity_columns(), "text").select(
        *IDENTITY_COLUMNS, inline(_winnow(_tokenize_text(), spans))
    )
    matched_df = prefilter_by_keys(
        winnowed_df, benchmark_keys_df, col("fingerprint")
    ).join(benchmark_keys_df, "fingerprint")
    return matched_df.groupBy(*IDENTITY_COLUMNS).agg(
        collect_set(struct("first", "last", "length")).alias("hits")
    )


def _expand_hits_to_windows(terms: Column) -> Column:
    """Expand a document's fingerprint ``hits`` into the full candidate windows they represent."""

    def expand_hit(hit: Column) -> Column:
        def build_window(start: Column) -> Column:
            text = array_join(F.slice(terms, start + 1, hit["length"]), " ")
            return struct(
                size(terms).cast("bigint").alias("n_words"),
                start.alias("start"),
                text.alias("window"),
            )

        return transform(sequence(hit["first"], hit["last"]), build_window)

    return flatten(transform("hits", expand_hit))


def _positions_to_spans(ordered: Column) -> Column:
    """Merge sorted word positions into contiguous spans from ``start`` (inclusive) to ``end`` (exclusive)."""
    starts = F.filter(
        ordered, lambda position, i: ~get(ordered, i - 1).eqNullSafe(position - 1)
    )
    lasts = F.filter(
        ordered, lambda position, i: ~get(ordered, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _verify_candidates(
    candidates_df: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Return the documents with an exact window match, with the matched word positions (``hit``) and ``item_sets``."""
    matched_df = candidates_df.select(
        *IDENTITY_COLUMNS, inline(bind(_tokenize_text(), _expand_hits_to_windows))
    ).join(item_windows_df, "window")
    matched_positions = collect_set(sequence("start", col("start") + col("length") - 1))
    return matched_df.groupBy(*IDENTITY_COLUMNS, "n_words").agg(
        sort_array(array_distinct(flatten(matched_positions))).alias("hit"),
        collect_set("item_set").alias("item_sets"),
    )


def _with_item_ids(
    verified_df: DataFrame, item_windows_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add the sorted ``item_ids`` from all ``item_sets`` of each document.

    The join is skew-aware because a single item set may occur in most documents.
    """
    doc_sets_df = verified_df.select(
        *IDENTITY_COLUMNS, explode("item_sets").alias("item_set")
    )
    item_sets_df = item_windows_df.select("item_set", "item_ids").dropDuplicates(
        ["item_set"]
    )
    joined_df = skew_aware_left_join(
        doc_sets_df,
        scratch.materialize(
            doc_sets_df.groupBy("item_set").count().join(item_sets_df, "item_set")
        ),
        "item_set",
    )
    doc_items_df = joined_df.select(
        *IDENTITY_COLUMNS, explode_outer("item_ids").alias("item_id")
    )
    item_ids_df = doc_items_df.groupBy(*IDENTITY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return join_groups(verified_df, item_ids_df, IDENTITY_COLUMNS)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return one row per document that contains a window of ``width`` words from a benchmark item.

    Each row has the document's identity columns, ``n_words``, the zero-based ``spans`` of matched words,
    the matched word count ``n_hit``, the sorted ``item_ids`` and a ``contaminated`` flag. An item shorter
    than ``width`` forms a single window. Null and empty texts have no words, in either input. An item with
    a null id still matches but is omitted from ``item_ids``. Duplicate items and documents count once,
    different texts with the same id are evaluated separately, and other columns are ignored. If either
    input is empty, so is the result.
    """
    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        item_windows_df = scratch.materialize(
            _build_benchmark_windows(benchmark, width)
        )
        hits_df = scratch.materialize(
            _find_fingerprint_hits(docs, item_windows_df, width, scratch)
        )
        candidates_df = join_sparse_findings(
            docs.select(*identity_columns(), "text"), hits_df, IDENTITY_COLUMNS
        )
        overlaps_df = _with_item_ids(
            scratch.materialize(_verify_candidates(candidates_df, item_windows_df)),
            item_windows_df,
            scratch,
        )
        n_hit = size("hit").cast("bigint")
        return materialize(
            overlaps_df.select(
                *IDENTITY_COLUMNS,
                "n_words",
                bind(col("hit"), _positions_to_spans).alias("spans"),
                n_hit.alias("n_hit"),
                "item_ids",
                (WORDS_PER_HIT * n_hit >= col("n_words")).alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_overlaps`` flags as contaminated, preserving all columns."""
    contaminated_df = (
        find_overlaps(docs, benchmark, width)
        .filter("contaminated")
        .select(*IDENTITY_COLUMNS)
    )
    return unnest_row(
        join_findings(
            nest_row(docs, *identity_columns()),
            contaminated_df,
            IDENTITY_COLUMNS,
            "left_anti",
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and matched word counts, matched item count and checksum, and contamination flag."""
    docs = read_corpus(spark, data_dir)
    overlaps_df = find_overlaps(docs, read_corpus(spark, data_dir, "benchmark")).drop(
        "n_words"
    )
    word_counts_df = docs.select(
        *identity_columns(), size(_tokenize_text()).cast("bigint").alias("n_words")
    )
    item_ids = sort_array(coalesce(col("item_ids").cast("array<string>"), array()))
    return join_groups(word_counts_df, overlaps_df, IDENTITY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )
