"""Rule-based quality filtering of documents and their source hosts.

A host whose documents mostly fail the rules is dropped entirely, because its remaining documents tend
to be low quality in ways that no rule detects. Raw failure rates would block a host over just two bad
pages, so they are shrunk towards a beta prior fitted to all hosts by the method of moments.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from proxylake.llm.columns import WORD_PATTERN, bind, null_to_empty, index_range, words
from proxylake.llm.joins import join_findings
from proxylake.llm.tables import (
    IDENTITY_COLUMNS,
    identity_columns,
    materialize,
    read_corpus,
    unnest_row,
    nest_row,
)
from proxylake.operators.joins import skew_aware_left_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
# Number of bits needed to hold any array index.
START_BITS = 31

# Maps each rule name to the SQL condition under which a document fails it.
QUALITY_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 25 * n_words",
}
BASE_RULES = ("too_short", "repeated_phrases")

# A host is blocked if more than this fraction of its documents fail a rule.
MAX_FAILURE_RATE = 0.75
# Minimum and maximum prior strength, as a pseudo-count of documents, regardless of the variance between hosts.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def _find_adjacent_duplicates(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return both elements of every adjacent pair that satisfies ``is_equal``."""

    def collect_equal_pairs(sorted_values: Column) -> Column:
        match_indices = F.filter(
            index_range(size(sorted_values) - 1),
            lambda i: is_equal(sorted_values[i], sorted_values[i + 1]),
        )
        return flatten(
            transform(
                match_indices, lambda i: array(sorted_values[i], sorted_values[i + 1])
            )
        )

    return bind(sort_array(values), collect_equal_pairs)


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integer keys (n-gram hash in the high bits, start index in the low bits) rules out n-grams that
    are certainly unique. Only the rest are compared as strings, so hash collisions cannot cause false repeats.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            text_words[start],
            *(text_words[start + offset] for offset in range(1, REPEAT_NGRAM_SIZE)),
        ]

    def encode_key(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("bigint"), START_BITS) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    keys = transform(
        index_range(size(text_words) - (REPEAT_NGRAM_SIZE - 1)), encode_key
    )
    candidates = array_distinct(
        _find_adjacent_duplicates(
            keys,
            lambda left, right: shiftright(left.bitwiseXOR(right), START_BITS) == 0,
        )
    )
    repeats = _find_adjacent_duplicates(
        transform(candidates, decode_key),
        lambda left, right: left["phrase"] == right["phrase"],
    )
    covered_indices = transform(
        array_distinct(repeats["start"]),
        lambda start: sequence(start, start + REPEAT_NGRAM_SIZE - 1),
    )
    return size(array_distinct(flatten(covered_indices)))


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules. Needs no shuffle and is O(n log n) in the word count."""
    non_blank_lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(text_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(text_words),
            "word_chars": length(array_join(text_words, "")),
            "n_symbols": regexp_count(null_to_empty(text), lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(text_words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind(
        words(text),
        lambda text_words: bind(
            non_blank_lines, lambda lines: build_metrics(text_words, lines)
        ),
    )


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to each host's ``failures`` out of ``count`` documents, and return its mean and strength.

    The strength is estimated from the overdispersion of the hosts' failure rates (Kleinman, 1973).
    """
    count = col("count").cast("double")
    failures = col("failures").cast("double")
    sums = hosts.agg(
        F.count("*"),
        *map(F.sum, (count, failures, count * count, failures * failures / count))
    )
    n_hosts, n_docs, n_failures, count_squares, rate_squares = sums.first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not n_hosts:
        return 0.0, max_strength
    mean = n_failures / n_docs
    excess_dispersion = (
        rate_squares - n_failures * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    max_dispersion = (
        mean * (1 - mean) * (n_docs - count_squares / n_docs - (n_hosts - 1))
    )
    strength = (
        max_dispersion / excess_dispersion - 1
        if min(excess_dispersion, max_dispersion) > 1e-9
        else max_strength
    )
    return mean, min(max(strength, min_strength), max_strength)


def evaluate_hosts(
    doc_metrics: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Return each ``host`` with its ``count``, ``failures``, smoothed ``host_failure_rate`` and ``host_blocked``.

    The prior alone never blocks a host: both the smoothed and the raw rate must exceed the threshold.
    """
    failures = count_if(size("failed_rules") > 0).alias("failures")
    hosts = materialize(
        doc_metrics.groupBy("host").agg(F.count("*").alias("count"), failures)
    )
    has_host = col("host").isNotNull()
    mean, strength = fit_prior(hosts.filter(has_host))
    smoothed_rate = (col("failures") + mean * strength) / (col("count") + strength)
    exceeds_threshold = (
        least(smoothed_rate, col("failures") / col("count")) > max_failure_rate
    )
    return hosts.withColumns(
        {
            "host_failure_rate": when(has_host, smoothed_rate),
            "host_blocked": has_host & exceeds_threshold,
        }
    )


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each row's identity columns, ``host``, metrics, ``failed_rules``, host status and ``kept`` flag.

    A document is kept if it passes every rule and its host, read from ``host_col``, is not blocked.
    A null or empty text has no words and is too short. A null host is unknown and never blocked. A
    metric equal to its threshold passes. Duplicate rows and null ids are evaluated and counted like any
    other row, other columns are ignored, and empty input gives empty output.
    """
    failed_rules = array_compact(
        array(
            *(when(expr(condition), name) for name, condition in QUALITY_RULES.items())
        )
    )
    materialized = materialize(
        docs.select(
            *identity_columns(),
            col(host_col).alias("host"),
            compute_text_metrics("text").alias("measures")
        )
    )
    doc_metrics = materialized.select(
        *IDENTITY_COLUMNS, "host", "measures.*"
    ).withColumn("failed_rules", failed_rules)
    evaluated = skew_aware_left_join(
        doc_metrics, evaluate_hosts(doc_metrics, max_failure_rate), "host"
    ).drop("count", "failures")
    return evaluated.withColumn(
        "kept", (size("failed_rules") == 0) & ~col("host_blocked")
    )


def drop_low_quality(
    docs: DataFrame,
    host_col: str = "source",
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` keeps, with all their columns."""
    join_keys = [*IDENTITY_COLUMNS, "host"]
    rejected = materialize(
        evaluate_documents(docs, host_col, max_failure_rate)
        .filter("NOT kept")
        .select(*join_keys)
        .distinct()
    )
    return unnest_row(
        join_findings(
            nest_row(docs, *identity_columns(), col(host_col).alias("host")),
            rejected,
            join_keys,
            "left_anti",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive (``base_failed``), and the full result."""
    return evaluate_documents(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )
