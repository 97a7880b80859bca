"""Detect spikes in the rate of failed or slow requests and attribute them to traffic slices.

A slice filters on any combination of upstream, route, method and client. It explains a spike to the
extent that its affected requests exceed the count expected from the surrounding baseline hours. This
detects both a slice that starts failing and a volume surge in requests that always fail.
"""

from datetime import timedelta
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expm1,
    greatest,
    grouping_id,
    lit,
    log1p,
    percentile,
    sequence,
    sqrt,
    struct,
    trunc,
    when,
)

from proxylake.functions.clock import hour_of
from proxylake.functions.http import is_error, normalize_route
from proxylake.intervals import ONE_HOUR
from proxylake.operators.joins import skew_aware_left_join
from proxylake.operators.ranking import top_per_group
from proxylake.operators.timeline import sessionize_spans
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace

DIMENSIONS = ("upstream", "route", "method", "client_ip")
MISSING_VALUE = "(none)"
SPIKE_KEY_COLUMNS = ["metric", "started_at"]

# A spike hour must meet all three: ratio to the typical rate, standard errors above it, and affected request count.
MIN_RATIO = 1.5
MIN_STANDARD_ERRORS = 4.0
MIN_AFFECTED = 5

# Minimum delay over a route's typical latency for a request to count as slow, even on very fast routes.
MIN_DELAY_MS = 20

# Non-spike hours within this window before and after a spike form its baseline.
BASELINE_WINDOW = timedelta(hours=12)

# A slice must explain at least this share of a spike. Its score is discounted once per condition
# as a complexity penalty, so each extra condition must improve the fit enough to offset it.
MIN_EXPLAINED_SHARE = 0.1
CONDITION_DISCOUNT = 0.9


def _build_observations(
    requests: DataFrame, slow_factor: float, scratch: Workspace
) -> DataFrame:
    """Return one row per timestamped request and ``metric``, with an ``affected`` flag."""
    duration = when(col("duration_ms") >= 0, col("duration_ms"))
    normalized_df = (
        requests.dropna(subset="created_at")
        .withColumn("route", normalize_route())
        .fillna(MISSING_VALUE, list(DIMENSIONS))
    )
    geometric_mean = F.round(expm1(avg(log1p(duration))), 3)
    route_stats_df = normalized_df.groupBy("route").agg(
        count("*").alias("count"), geometric_mean.alias("usual_ms")
    )
    slow_threshold = greatest(
        col("usual_ms") * slow_factor, col("usual_ms") + MIN_DELAY_MS
    )
    metric_flags = {"error_rate": is_error(), "latency": duration >= slow_threshold}
    flagged_df = skew_aware_left_join(
        normalized_df, scratch.materialize(route_stats_df), "route"
    ).select(
        hour_of("created_at").alias("hour"),
        *DIMENSIONS,
        *(
            coalesce(flag, lit(False)).alias(name)
            for name, flag in metric_flags.items()
        ),
    )
    return scratch.materialize(flagged_df).unpivot(
        ["hour", *DIMENSIONS], list(metric_flags), "metric", "affected"
    )


def _flag_spike_hours(observations_df: DataFrame) -> DataFrame:
    """Flag spike hours as ``jumping``, relative to the month's request-weighted median hourly rate."""
    requests = col("requests")
    affected = col("affected")
    typical_rate = col("usual")
    month_window = Window.partitionBy(
        "metric", trunc(col("hour").cast("date"), "month")
    )
    median_rate = percentile(affected / requests, 0.5, requests).over(month_window)
    # With low traffic the median rate can be zero, so floor it at half the overall monthly rate.
    min_rate = (
        F.sum(affected).over(month_window) / F.sum(requests).over(month_window) / 2
    )
    expected = requests * typical_rate
    threshold = greatest(
        expected * MIN_RATIO,
        expected + MIN_STANDARD_ERRORS * sqrt(expected),
        lit(MIN_AFFECTED),
    )
    return (
        observations_df.groupBy("metric", "hour")
        .agg(count("*").alias("requests"), count_if("affected").alias("affected"))
        .withColumn("usual", greatest(median_rate, min_rate))
        .withColumn("jumping", affected >= threshold)
    )


def _select_spike_and_baseline_hours(hourly_df: DataFrame) -> DataFrame:
    """Sessionize consecutive spike hours into spikes and return each spike's hours and surrounding baseline hours."""
    span_columns = {"first_at": col("hour"), "last_at": col("hour") + lit(ONE_HOUR)}
    spike_hours_df = hourly_df.filter("jumping").withColumns(span_columns)
    spikes_df = (
        sessionize_spans(spike_hours_df, ["metric"], timedelta(0))
        .groupBy("metric", col("chain_start").alias("started_at"))
        .agg(F.max("last_at").alias("ended_at"))
    )
    start = col("started_at")
    end = col("ended_at")
    margin = lit(BASELINE_WINDOW)
    is_within_spike = (col("hour") >= start) & (col("hour") < end)

    def sum_per_spike(column: str, is_spike: bool) -> Column:
        return F.sum(when(col("jumping") == is_spike, col(column))).over(
            Window.partitionBy(*SPIKE_KEY_COLUMNS)
        )

    return (
        spikes_df.withColumn(
            "hour", explode(sequence(start - margin, end + margin, lit(ONE_HOUR)))
        )
        .join(hourly_df, ["metric", "hour"])
        .filter(is_within_spike | ~col("jumping"))
        .select(
            *SPIKE_KEY_COLUMNS,
            "ended_at",
            "hour",
            "jumping",
            sum_per_spike("requests", True).alias("jump_requests"),
            (sum_per_spike("affected", True) / sum_per_spike("requests", True)).alias(
                "jump_rate"
            ),
            sum_per_spike("requests", False).alias("calm_requests"),
            (sum_per_spike("affected", False) / sum_per_spike("requests", False)).alias(
                "calm_rate"
            ),
        )
        .fillna({"calm_requests": 1, "calm_rate": 0.0})
        .withColumn(
            "excess", col("jump_requests") * (col("jump_rate") - col("calm_rate"))
        )
        .filter("excess > 0")
    )


def _aggregate_cells(
    observations_df: DataFrame, comparison_hours_df: DataFrame, scratch: Workspace
) -> DataFrame:
    """Aggregate counts per spike and dimension combination, nulling out values too rare to explain the spike.

    A slice cannot have more affected requests than any one of its dimension values, so this pruning is
    lossless and keeps cardinality low regardless of the number of clients and routes.
    """
    joined_df = observations_df.join(comparison_hours_df, ["metric", "hour"])
    frequent_values_df = scratch.materialize(
        joined_df.filter("jumping AND affected")
        .unpivot([*SPIKE_KEY_COLUMNS, "excess"], list(DIMENSIONS), "dimension", "value")
        .groupBy(*SPIKE_KEY_COLUMNS, "excess", "dimension", "value")
        .count()
        .filter(col("count") >= col("excess") * MIN_EXPLAINED_SHARE)
    )
    joined_df = joined_df.filter("jumping OR affected")
    for name in DIMENSIONS:
        values_df = frequent_values_df.filter(col("dimension") == name).select(
            *SPIKE_KEY_COLUMNS, col("value").alias(name), "value"
        )
        joined_df = (
            joined_df.join(values_df, [*SPIKE_KEY_COLUMNS, name], "left")
            .drop(name)
            .withColumnRenamed("value", name)
        )
    baseline_weight = when(
        ~col("jumping"), col("jump_requests") / col("calm_requests")
    ).otherwise(0.0)
    return joined_df.groupBy(*SPIKE_KEY_COLUMNS, *DIMENSIONS).agg(
        count_if("jumping").alias("requests"),
        count_if(col("jumping") & col("affected")).alias("affected_requests"),
        F.sum(baseline_weight).alias("expected_affected"),
    )


def _find_best_slices(
    cells_df: DataFrame, spikes_df: DataFrame, min_excess: int
) -> DataFrame:
    """Return the slice that best explains each spike's excess affected requests. Null dimensions are wildcards.

    The score multiplies the share of the spike's excess in the slice (recall) by the share of the slice's
    requests that are excess (precision). Overly narrow slices lose recall, and overly broad ones lose precision.
    """
    aggregations = [
        F.sum(name).alias(name)
        for name in ("requests", "affected_requests", "expected_affected")
    ]
    condition_count = sum(col(name).isNotNull().cast("int") for name in DIMENSIONS)
    slice_excess = col("affected_requests") - col("expected_affected")
    base_score = col("explained_share") * slice_excess / col("requests")
    grouping_sets = [
        [*SPIKE_KEY_COLUMNS, *subset]
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    slices_df = (
        cells_df.groupingSets(grouping_sets, *SPIKE_KEY_COLUMNS, *DIMENSIONS)
        .agg(*aggregations, bit_count(grouping_id()).alias("left_open"))
        .filter(condition_count + col("left_open") == len(DIMENSIONS))
        .join(spikes_df, SPIKE_KEY_COLUMNS)
        .withColumn("explained_share", slice_excess / col("excess"))
        .filter(
            (col("explained_share") >= MIN_EXPLAINED_SHARE)
            & (slice_excess >= min_excess)
        )
        .withColumn("score", base_score * F.pow(CONDITION_DISCOUNT, condition_count))
    )
    return top_per_group(slices_df, SPIKE_KEY_COLUMNS, [desc("score"), *DIMENSIONS], 1)


def _exclude_covered_cells(cells_df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Return the cells that do not match the slice selected for their spike."""
    selected_df = slices_df.select(
        *SPIKE_KEY_COLUMNS, struct(*DIMENSIONS).alias("slice")
    )
    match_conditions = [
        col(f"slice.{name}").isNull() | col(name).eqNullSafe(col(f"slice.{name}"))
        for name in DIMENSIONS
    ]
    return (
        cells_df.join(selected_df, SPIKE_KEY_COLUMNS)
        .filter(~reduce(and_, match_conditions))
        .drop("slice")
    )


def explain_jumps(
    requests: DataFrame, slow_factor: float = 4.0, explanations: int = 3
) -> DataFrame:
    """Greedily select up to ``explanations`` slices per spike, each from traffic not covered by earlier slices.

    The ``latency`` metric is the share of requests that take at least ``slow_factor`` times their route's
    typical duration. A null dimension is a wildcard, so a row with all four dimensions null means the spike
    is spread across all traffic.
    """
    scratch = Workspace(requests.sparkSession, "explanations")
    observations_df = _build_observations(requests, slow_factor, scratch)
    comparison_hours_df = scratch.materialize(
        _select_spike_and_baseline_hours(
            scratch.materialize(_flag_spike_hours(observations_df))
        )
    )
    spikes_df = comparison_hours_df.filter("hour = started_at")
    cells_df = scratch.materialize(
        _aggregate_cells(observations_df, comparison_hours_df, scratch)
    )
    ranked_slices = []
    for position in range(1, explanations + 1):
        # Every spike gets its top slice. Later slices need MIN_AFFECTED excess requests to filter out noise.
        best_slices_df = scratch.materialize(
            _find_best_slices(cells_df, spikes_df, MIN_AFFECTED if ranked_slices else 0)
        )
        ranked_slices.append(best_slices_df.withColumn("position", lit(position)))
        cells_df = _exclude_covered_cells(cells_df, best_slices_df)
    return reduce(DataFrame.union, ranked_slices).select(
        *SPIKE_KEY_COLUMNS,
        "ended_at",
        "calm_rate",
        "jump_rate",
        "position",
        *DIMENSIONS,
        "requests",
        "affected_requests",
        "expected_affected",
        "explained_share",
    )


def incident_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic slices that explain each error rate or latency spike in the archive in ``data_dir``."""
    return explain_jumps(read_table(spark, data_dir, "raw_requests"))
