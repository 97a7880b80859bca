"""Mine route templates from raw request paths.

Routes are inferred without predefined rules. A segment is variable if rare values account for much
of the traffic at its *position* (the ``place`` column). A position is the segment that follows a given
template prefix, in paths of the same depth. Paths that only returned 404 are mined separately, so that
scanner probes cannot make real routes look variable.

Each iteration replaces the leftmost variable segment of every path with a wildcard, and merges the
paths that become identical. The iteration count therefore depends on the number of variables in a
route rather than on path length, and only the first iteration processes every distinct path.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from proxylake.functions.http import NOT_FOUND, strip_query_string, is_error
from proxylake.operators.joins import is_hot_key, skew_aware_left_join
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace

# Marks a variable during mining. This character cannot occur in a path once its query string is stripped.
_PLACEHOLDER = "?"
WILDCARD = "{*}"

_TEMPLATE_KEYS = ["template", "served"]
_STEMMED, _NUMBERED, _WORDS = range(3)
_LONG_NUMBER_DIGITS = 3


@dataclass(frozen=True)
class WildcardThresholds:
    """Thresholds for classifying a position as variable.

    They are ratios, so higher traffic alone does not produce wildcards.
    """

    # Values matching a pattern are variable if the rare ones account for at least this share of their requests.
    min_rare_traffic: float = 1 / 3
    # A value is rare if it occurs only once or gets less than this share of requests. Endpoint names are usually
    # words or short numbers such as versions, and are hardly ever long numbers or values that only returned 404.
    rare_word_share: float = 0.015
    rare_number_share: float = 0.05
    rare_token_share: float = 0.5
    # Pseudo-count of requests for literal values at every position, so that a few outliers cannot produce a wildcard.
    prior_requests: float = 7.0
    # The minimum share of a position's distinct values that must have the same stem for it to stay in the template.
    min_stem_share: float = 0.25


def _template_aggregations() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("requests", "error_requests", "distinct_paths")
    ]
    return [*sums, F.min("example_path").alias("example_path")]


def _candidate_patterns() -> Column:
    """Return the candidate wildcard patterns for ``segment``, from most to least specific.

    ``site-17.zip`` matches ``site-?.zip``, ``?.zip`` for numbered values, and ``?.zip`` for values that
    are mostly words. Only values without digits count as evidence (``witness``) for the last pattern.
    """
    has_digits = col("segment").rlike("[0-9]")
    stem = regexp_extract("segment", r"\A(?:[^0-9]*[._-]|[^0-9]*)", 0)
    wildcard_pattern = concat(
        lit(_PLACEHOLDER), regexp_extract("segment", r"\.[A-Za-z][A-Za-z0-9]{0,4}\z", 0)
    )
    candidates = {
        _STEMMED: (
            when(has_digits & (stem != ""), concat(stem, wildcard_pattern)),
            has_digits,
        ),
        _NUMBERED: (when(has_digits, wildcard_pattern), has_digits),
        _WORDS: (wildcard_pattern, ~has_digits),
    }
    return array(
        *(
            struct(
                lit(kind).alias("kind"),
                pattern.alias("pattern"),
                is_evidence.alias("witness"),
            )
            for kind, (pattern, is_evidence) in candidates.items()
        )
    )


def _extract_literal_segments(templates_df: DataFrame) -> DataFrame:
    """Return one row per non-empty literal segment, with its ``index`` and position key (``place``)."""
    prefix = expr("substring_index(template, '/', index)")
    return (
        templates_df.withColumn("segments", split("template", "/"))
        .select(
            *_TEMPLATE_KEYS, "requests", size("segments").alias("depth"), "segments"
        )
        .select(
            *_TEMPLATE_KEYS,
            "requests",
            "depth",
            posexplode("segments").alias("index", "segment")
        )
        .filter((col("segment") != "") & ~col("segment").contains(_PLACEHOLDER))
        .withColumn("place", xxhash64("served", "depth", "index", prefix))
    )


def _classify_positions(
    segments_df: DataFrame, evidence: WildcardThresholds, workspace: Workspace
) -> DataFrame:
    """Return the variable or hot-key positions, with their segment ``count`` and accepted patterns (``bear_out``)."""
    usage_aggs = [F.sum("requests").alias("requests"), count("*").alias("uses")]
    values_df = workspace.materialize(
        segments_df.groupBy("place", "served", "segment").agg(*usage_aggs)
    )
    sizes_df = values_df.groupBy("place").agg(
        count("*").alias("spellings"), F.sum("uses").alias("segments")
    )
    pattern_keys = ["place", "kind", "pattern"]
    matches_df = values_df.select("*", inline(_candidate_patterns())).filter(
        col("witness") & col("pattern").isNotNull()
    )
    patterns_df = matches_df.groupBy(*pattern_keys).agg(
        count("*").alias("count"), F.sum("requests").alias("traffic")
    )

    kind = col("kind")
    requests = col("requests")
    traffic = col("traffic")
    is_token = ~col("served") | (
        regexp_count("segment", lit("[0-9]")) >= _LONG_NUMBER_DIGITS
    )
    rare_share = when(is_token, evidence.rare_token_share).when(
        kind == _WORDS, evidence.rare_word_share
    )
    is_rare = (requests == 1) | (
        requests < traffic * rare_share.otherwise(evidence.rare_number_share)
    )
    rare_traffic = F.sum(when(is_rare, requests)).alias("rare_traffic")
    support_df = (
        skew_aware_left_join(matches_df, patterns_df, *pattern_keys)
        .groupBy(patterns_df.columns)
        .agg(rare_traffic)
        .join(sizes_df, "place")
    )
    stem_is_common = (kind != _STEMMED) | (
        col("count") >= col("spellings") * evidence.min_stem_share
    )
    rare_traffic_threshold = (
        traffic + evidence.prior_requests
    ) * evidence.min_rare_traffic
    is_accepted = stem_is_common & (col("rare_traffic") >= rare_traffic_threshold)
    accepted_patterns = collect_list(
        when(is_accepted, struct("kind", "pattern"))
    ).alias("bear_out")
    positions_df = support_df.groupBy("place", col("segments").alias("count")).agg(
        accepted_patterns
    )
    return workspace.materialize(positions_df.filter(_is_variable() | is_hot_key()))


def _is_variable() -> Column:
    return size("bear_out") > 0


def _generalize_templates(
    templates_df: DataFrame, segments_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    leftmost_variable_df = (
        skew_aware_left_join(segments_df, positions_df, "place")
        .filter(_is_variable())
        .select(*_TEMPLATE_KEYS, "index", "bear_out", inline(_candidate_patterns()))
        .filter(array_contains("bear_out", struct("kind", "pattern")))
        .groupBy(*_TEMPLATE_KEYS)
        .agg(F.min(struct("index", "kind", "pattern")).alias("fold"))
    )
    generalized_segments = transform(
        split("template", "/"),
        lambda segment, index: when(
            index == col("fold.index"), col("fold.pattern")
        ).otherwise(segment),
    )
    return (
        templates_df.join(leftmost_variable_df, _TEMPLATE_KEYS, "left")
        .groupBy(array_join(generalized_segments, "/").alias("template"), "served")
        .agg(*_template_aggregations())
    )


def mine_templates(
    requests: DataFrame, evidence: WildcardThresholds | None = None
) -> DataFrame:
    """Return the mined templates with their traffic. Every request with a path maps to exactly one template.

    Paths that differ only in query string, case or a trailing slash are treated as the same path.
    """
    workspace = Workspace(requests.sparkSession, "templates")
    templates_df = workspace.materialize(
        requests.dropna(subset="path")
        .groupBy(
            lower(regexp_replace(strip_query_string(), r"(?<=[^/])/\z", "")).alias(
                "template"
            )
        )
        .agg(
            bool_or(~col("status_code").eqNullSafe(NOT_FOUND)).alias("served"),
            count("*").alias("requests"),
            count_if(is_error()).alias("error_requests"),
        )
        .withColumns({"distinct_paths": lit(1), "example_path": col("template")})
    )
    while True:
        segments_df = _extract_literal_segments(templates_df)
        positions_df = _classify_positions(
            segments_df, evidence or WildcardThresholds(), workspace
        )
        if positions_df.filter(_is_variable()).isEmpty():
            break
        templates_df = workspace.materialize(
            _generalize_templates(templates_df, segments_df, positions_df)
        )
    display_template = replace("template", lit(_PLACEHOLDER), lit(WILDCARD))
    return templates_df.groupBy(display_template.alias("template")).agg(
        *_template_aggregations()
    )


def path_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine endpoints from ``raw_requests`` in ``data_dir``, with wildcards for ids, slugs, file hashes and probes."""
    return mine_templates(read_table(spark, data_dir, "raw_requests"))
