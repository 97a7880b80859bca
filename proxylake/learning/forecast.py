"""Hourly traffic forecasts per upstream: a fleet-wide seasonal profile scaled by each upstream's recent level."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    hour,
    inline,
    least,
    max_by,
    median,
    struct,
)

from proxylake.functions.clock import (
    hour_of,
    timestamp_ntz_literal,
    is_weekend,
    count_whole_units,
)
from proxylake.intervals import ONE_HOUR, Interval
from proxylake.sources.tables import read_table
from proxylake.workspace import materialize

SEASONAL_KEYS = ["weekend", "hour_of_day"]

# Hourly counts are capped at this multiple of their seasonal median, plus an allowance for noise in
# low-traffic hours. This keeps one-off spikes out of the forecast.
SURGE_FACTOR = 2
SURGE_ALLOWANCE = 5


def _build_seasonal_calendar(spark: SparkSession, period: Interval) -> DataFrame:
    return period.hours(spark).withColumns(
        {"weekend": is_weekend("hour"), "hour_of_day": hour("hour")}
    )


def _compute_seasonal_profile(period: Interval, fleet_df: DataFrame) -> DataFrame:
    """Return the fleet-wide seasonal baseline for each hour of ``period``.

    If a day type (weekday or weekend) is missing from the training data, fall back to the other one.
    """
    profile_df = fleet_df.select(
        "hour_of_day", col("weekend").alias("learned_on_weekend"), "rhythm"
    ).distinct()
    best_match = max_by("rhythm", col("weekend") == col("learned_on_weekend"))
    calendar_df = _build_seasonal_calendar(fleet_df.sparkSession, period)
    return (
        calendar_df.join(profile_df, "hour_of_day")
        .groupBy("hour")
        .agg(best_match.alias("rhythm"))
    )


def forecast_hourly_requests(
    requests: DataFrame,
    training: Interval,
    horizon: timedelta = timedelta(days=7),
    half_life: timedelta = timedelta(days=4),
) -> DataFrame:
    """Forecast each hour of the ``horizon`` after ``training``, for every upstream seen in training.

    All upstreams share one seasonal profile, because a low-traffic upstream has too few requests to
    estimate its own. Levels are exponentially weighted with ``half_life``, so they adapt to growth
    and to servers being added or removed.
    """
    spark = requests.sparkSession
    hourly_counts_df = materialize(
        requests.filter(training.contains("created_at") & col("upstream").isNotNull())
        .groupBy("upstream", hour_of("created_at").alias("hour"))
        .count()
    )
    seasonal_window = Window.partitionBy(*SEASONAL_KEYS)
    surge_cap = (
        median("observed").over(seasonal_window) * SURGE_FACTOR + SURGE_ALLOWANCE
    )
    hours_ago = count_whole_units(
        timestamp_ntz_literal(training.end) - col("hour"), ONE_HOUR
    )
    fleet_df = materialize(
        _build_seasonal_calendar(spark, training)
        .join(
            hourly_counts_df.groupBy("hour").agg(F.sum("count").alias("observed")),
            "hour",
            "left",
        )
        .fillna(0, "observed")
        .withColumn("counted", least("observed", surge_cap))
        .withColumn("rhythm", avg("counted").over(seasonal_window))
        .withColumn("recency", F.pow(0.5, hours_ago / (half_life / ONE_HOUR)))
    )
    weighted_count = F.sum(
        col("recency") * col("count") * col("counted") / col("observed")
    )
    weighted_baseline = fleet_df.agg(F.sum(col("recency") * col("rhythm"))).scalar()
    levels_df = (
        hourly_counts_df.join(fleet_df, "hour")
        .groupBy("upstream")
        .agg(weighted_count.alias("seen"))
    )

    forecast_period = Interval(training.end, training.end + horizon)
    forecast_hours = (
        _compute_seasonal_profile(forecast_period, fleet_df)
        .agg(collect_list(struct("hour", "rhythm")))
        .scalar()
    )
    return (
        levels_df.select(
            "upstream",
            (col("seen") / weighted_baseline).alias("level"),
            forecast_hours.alias("hours"),
        )
        .select("upstream", "level", inline("hours"))
        .select(
            "upstream",
            "hour",
            (col("level") * col("rhythm")).alias("forecast_requests"),
        )
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 7, 29),
    last: date = date(2026, 9, 1),
) -> DataFrame:
    """Train on the requests in ``data_dir`` from day ``first`` through ``last``, and forecast the next week."""
    return forecast_hourly_requests(
        read_table(spark, data_dir, "requests"), Interval.of_days(first, last)
    )
