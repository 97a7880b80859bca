"""Freshness checks: late-arriving rows, inactive upstreams and hourly volume anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    hour,
    lead,
    lit,
    max_by,
    median,
    when,
)

from proxylake.functions.clock import (
    MICROSECOND,
    date_of,
    hour_of,
    is_weekend,
    count_whole_units,
)
from proxylake.intervals import Interval
from proxylake.operators.percentiles import Distribution
from proxylake.operators.timeline import spans
from proxylake.sources.tables import read_table
from proxylake.workspace import materialize

MICROS_PER_SECOND = 1_000_000


def compute_arrival_lags(feed: DataFrame) -> DataFrame:
    """Compute each day's first-arrival lag and the lookback window a rerun needs to capture late requests."""
    requests = materialize(
        feed.groupBy("id")
        .agg(
            F.min("received_at").alias("arrived_at"),
            max_by("created_at", "feed_seq").alias("created_at"),
        )
        .filter(col("created_at").isNotNull())
        .select(
            date_of("created_at").alias("day"),
            count_whole_units(col("arrived_at") - col("created_at"), MICROSECOND).alias(
                "lag"
            ),
            datediff(date_of("arrived_at"), date_of("created_at")).alias("days_late"),
        )
    )
    daily_counts = requests.groupBy("day").agg(
        count("*").alias("requests"),
        count_if(col("days_late") > 0).alias("missed_at_midnight"),
        greatest(F.max("days_late"), lit(0)).alias("lookback_days"),
    )
    lag_distribution = Distribution("lag", "requests")
    percents = (50, 99)
    percentiles = lag_distribution.grouped_near(
        requests.withColumn("requests", lit(1)), ["day"], percents
    ).agg(
        *(
            (lag_distribution.percentile(percent) / MICROS_PER_SECOND).alias(
                f"p{percent}_lag_s"
            )
            for percent in percents
        )
    )
    return daily_counts.join(percentiles, "day").select(
        "day",
        "requests",
        "missed_at_midnight",
        "p50_lag_s",
        "p99_lag_s",
        "lookback_days",
    )


def silences(
    requests: DataFrame, longer_than: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return each upstream's inactivity gaps. A gap that extends to the latest request overall is ongoing."""
    valid_requests = requests.dropna(subset=["upstream", "created_at"])
    active_spans = materialize(
        spans(valid_requests, ["upstream"], "created_at", longer_than)
    )
    latest_request_at = active_spans.agg(F.max("last_at")).scalar()
    resumed_at = lead("first_at").over(
        Window.partitionBy("upstream").orderBy("first_at")
    )
    gap_duration = col("silent_until") - col("last_at")
    return (
        active_spans.withColumn("resumed_at", resumed_at)
        .withColumn("silent_until", coalesce("resumed_at", latest_request_at))
        .filter(gap_duration > lit(longer_than))
        .select(
            "upstream",
            col("last_at").alias("silent_from"),
            "silent_until",
            count_whole_units(gap_duration, timedelta(seconds=1)).alias(
                "silent_seconds"
            ),
            col("resumed_at").isNull().alias("ongoing"),
        )
    )


def score_hourly_volume(
    requests: DataFrame, period: Interval, anomaly_threshold: float = 5.0
) -> DataFrame:
    """Score each hour's volume in ``period`` against the same hour of day and day type (weekday or weekend).

    The median and median absolute deviation are used so that a spike does not inflate its own baseline.
    """
    request_hours = requests.filter(period.contains("created_at")).select(
        hour_of("created_at").alias("hour"), lit(1).alias("requests")
    )
    hour_spine = period.hours(requests.sparkSession).withColumn("requests", lit(0))
    baseline_window = Window.partitionBy("hour_of_day", "weekend")
    deviation = col("requests") - col("expected")
    score = col("score")
    verdict = (
        when(score >= anomaly_threshold, "surge")
        .when(score <= -anomaly_threshold, "drop")
        .otherwise("normal")
    )
    return (
        request_hours.union(hour_spine)
        .groupBy("hour")
        .agg(F.sum("requests").alias("requests"))
        .withColumns({"hour_of_day": hour("hour"), "weekend": is_weekend("hour")})
        .withColumn("expected", median("requests").over(baseline_window))
        .withColumn(
            "spread", greatest(median(F.abs(deviation)).over(baseline_window), lit(1.0))
        )
        .withColumn("score", deviation / col("spread"))
        .select(
            "hour", "requests", "expected", "spread", "score", verdict.alias("verdict")
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag for the feed in ``data_dir`` and how many requests a midnight extract misses."""
    return compute_arrival_lags(read_table(spark, data_dir, "request_feed"))


def upstream_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upstream inactivity gaps longer than an hour in the source table in ``data_dir``."""
    return silences(read_table(spark, data_dir, "requests"))


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 7, 29),
    last_day: date = date(2026, 9, 8),
) -> DataFrame:
    """Flag hours from ``first_day`` through ``last_day`` with unusually high or low archived request volume."""
    return score_hourly_volume(
        read_table(spark, data_dir, "raw_requests"),
        Interval.of_days(first_day, last_day),
    )
