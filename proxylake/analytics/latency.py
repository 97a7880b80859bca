"""Exact latency reports, computed from request counts pre-aggregated by duration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    col,
    count_if,
    desc,
    element_at,
    expr,
    lit,
    posexplode,
    when,
)

from proxylake.functions.clock import date_of, hour_of
from proxylake.functions.http import is_error, is_server_error
from proxylake.functions.numbers import total
from proxylake.operators.percentiles import (
    DURATION_DISTRIBUTION,
    REPORTED_PERCENTILES,
    Distribution,
    latency_percentiles,
)
from proxylake.operators.ranking import top_per_group
from proxylake.operators.timeline import expand_to_trailing_windows
from proxylake.sources.tables import read_table
from proxylake.workspace import materialize

# Upper bounds of the histogram buckets. Larger values fall into a final, unbounded overflow bucket.
BUCKET_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000)


def _count_daily_durations(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per upstream, day and duration."""
    return (
        requests.dropna(subset=["created_at", "duration_ms"])
        .groupBy("upstream", date_of("created_at").alias("day"), "duration_ms")
        .agg(F.count("*").alias("requests"))
    )


def hourly_health(requests: DataFrame) -> DataFrame:
    """Compute volume, traffic share, bytes, errors and latency percentiles per hour and upstream."""
    measures = {
        "total_response_bytes": F.sum("response_size"),
        "error_requests": count_if(is_error()),
        "server_errors": count_if(is_server_error()),
    }
    duration_counts = requests.groupBy(
        hour_of("created_at").alias("hour"), "upstream", "duration_ms"
    ).agg(
        F.count("*").alias("requests"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    hourly_stats = DURATION_DISTRIBUTION.grouped(
        duration_counts, ["hour", "upstream"]
    ).agg(
        F.sum("requests").alias("total_requests"),
        *(F.sum(name).alias(name) for name in measures),
        *latency_percentiles(),
    )
    traffic_share = col("total_requests") / F.sum("total_requests").over(
        Window.partitionBy("hour")
    )
    return hourly_stats.select(
        "hour",
        "upstream",
        "total_requests",
        traffic_share.alias("traffic_share"),
        *measures,
        *REPORTED_PERCENTILES,
    )


def trailing_percentiles(requests: DataFrame, days: int = 7) -> DataFrame:
    """Compute latency percentiles over a trailing window of ``days`` for each upstream and day with data."""
    if not 1 <= days <= 63:
        raise ValueError("the window must be 1 to 63 days long")
    # "ages" is a bitmask of the days in the window that have data; bit 0 is the current day.
    duration_counts = (
        expand_to_trailing_windows(_count_daily_durations(requests), "day", range(days))
        .groupBy("upstream", "day", "duration_ms")
        .agg(
            F.sum("requests").alias("requests"),
            bit_or(expr("shiftleft(1L, age)")).alias("ages"),
        )
    )
    window_stats = DURATION_DISTRIBUTION.grouped(
        duration_counts, ["upstream", "day"]
    ).agg(
        bit_or("ages").alias("ages"),
        F.sum("requests").alias("window_requests"),
        *latency_percentiles(),
    )
    return window_stats.filter(bit_get("ages", lit(0)) == 1).select(
        "upstream",
        "day",
        "window_requests",
        bit_count("ages").alias("days_with_data"),
        *REPORTED_PERCENTILES,
    )


def histogram(
    requests: DataFrame, bounds_ms: Sequence[int] = BUCKET_BOUNDS_MS
) -> DataFrame:
    """Build a latency histogram with cumulative shares per day and upstream, including empty buckets."""
    counts_within_bound = [count_if(col("duration_ms") <= bound) for bound in bounds_ms]
    daily_counts = (
        requests.filter(col("created_at").isNotNull() & (col("duration_ms") >= 0))
        .groupBy(date_of("created_at").alias("day"), "upstream")
        .agg(array(lit(0), *counts_within_bound, F.count("*")).alias("running"))
    )
    cumulative_counts = col("running")
    bucket_index = col("place")
    bounds = lit([*bounds_ms, None]).cast("array<bigint>")
    return daily_counts.select(
        "*", posexplode(bounds).alias("place", "upper_ms")
    ).select(
        "day",
        "upstream",
        "upper_ms",
        (cumulative_counts[bucket_index + 1] - cumulative_counts[bucket_index]).alias(
            "requests"
        ),
        (cumulative_counts[bucket_index + 1] / element_at(cumulative_counts, -1)).alias(
            "cumulative_share"
        ),
    )


def tail_shares(requests: DataFrame, percent: int = 99) -> DataFrame:
    """Compute each upstream's share of daily tail-latency requests, and the ``lift`` over its traffic share."""
    duration_counts = materialize(_count_daily_durations(requests))
    overall_counts = duration_counts.groupBy("day", "duration_ms").agg(
        F.sum("requests").alias("requests")
    )
    thresholds = DURATION_DISTRIBUTION.grouped(overall_counts, ["day"]).agg(
        DURATION_DISTRIBUTION.threshold(percent).alias("threshold_ms")
    )
    in_tail = col("duration_ms") >= col("threshold_ms")

    def daily_share(count: str) -> Column:
        return col(count) / F.sum(count).over(Window.partitionBy("day"))

    return (
        duration_counts.join(thresholds, "day")
        .groupBy("day", "upstream", "threshold_ms")
        .agg(
            F.sum("requests").alias("requests"),
            total(when(in_tail, col("requests"))).alias("tail_requests"),
        )
        .withColumns(
            {
                "tail_share": daily_share("tail_requests"),
                "lift": daily_share("tail_requests") / daily_share("requests"),
            }
        )
        .filter(col("tail_requests") > 0)
    )


def distribution_shifts(requests: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute each upstream's Kolmogorov-Smirnov distance between daily latency and the prior ``baseline_days``."""
    current = Distribution("duration_ms", "current")
    baseline = Distribution("duration_ms", "baseline")
    keys = ["upstream", "day"]
    is_current_day = col("age") == 0
    duration_counts = (
        expand_to_trailing_windows(
            _count_daily_durations(requests.dropna(subset="upstream")),
            "day",
            range(baseline_days + 1),
        )
        .groupBy(*keys, "duration_ms")
        .agg(
            total(when(is_current_day, col("requests"))).alias("current"),
            total(when(~is_current_day, col("requests"))).alias("baseline"),
        )
    )
    drift_stats = baseline.grouped(current.ranked(duration_counts, keys), keys).agg(
        F.sum("current").alias("current_requests"),
        F.sum("baseline").alias("baseline_requests"),
        F.max(F.abs(current.cumulative_share() - baseline.cumulative_share())).alias(
            "distance"
        ),
        current.percentile(50).alias("current_p50_ms"),
        baseline.percentile(50).alias("baseline_p50_ms"),
    )
    return drift_stats.filter("current_requests > 0 AND baseline_requests > 0")


def slowest(requests: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` slowest requests per day and upstream, breaking ties by lowest id."""
    timed_requests = requests.dropna(subset=["created_at", "duration_ms"]).withColumn(
        "day", date_of("created_at")
    )
    return top_per_group(
        timed_requests, ["day", "upstream"], [desc("duration_ms"), "id"], count
    ).select(
        "day",
        "upstream",
        "position",
        "id",
        "method",
        "path",
        "status_code",
        "duration_ms",
        "created_at",
    )


def upstream_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly health metrics per upstream from archived requests, for dashboard drill-downs."""
    return hourly_health(read_table(spark, data_dir, "raw_requests"))


def rolling_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing 7-day latency percentiles, which cannot be derived by averaging daily percentiles."""
    return trailing_percentiles(read_table(spark, data_dir, "raw_requests"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency in fixed buckets, for heat maps and the share of requests that meet a latency target."""
    return histogram(read_table(spark, data_dir, "raw_requests"))


def tail_latency_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each day's slowest 1% of archived requests to their upstreams."""
    return tail_shares(read_table(spark, data_dir, "raw_requests"))


def latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect latency regressions by comparing each upstream's daily distribution with the preceding week's."""
    return distribution_shifts(read_table(spark, data_dir, "raw_requests"))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five slowest source requests per upstream and day, as examples to investigate."""
    return slowest(read_table(spark, data_dir, "requests"))
