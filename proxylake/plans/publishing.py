"""Publish the marts to the serving store and build the dashboard from them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from proxylake.functions.numbers import rounded_ratio, total
from proxylake.operators.joins import join_groups
from proxylake.outcomes import JobOutcome
from proxylake.plans.marts import (
    ERROR_RATE,
    LATENCY_PERCENTILES,
    MARTS,
    RATE_DECIMALS,
    TRAFFIC_BY_HOUR,
    TRAFFIC_BY_UPSTREAM,
    build_marts,
    union_marts,
)
from proxylake.plans.staging import stage_requests
from proxylake.schemas import BIGINT, DOUBLE, TEXT, TIME, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.lakehouse import Lakehouse, create_scratch_lakehouse
from proxylake.sources.stores import TableStore
from proxylake.sources.tables import read_table

WIDGET_POINT_SCHEMA = build_schema(widget=TEXT, day=TIME, upstream=TEXT, value=DOUBLE)

# Maps Spark data types to the type categories that the dashboard distinguishes.
TYPE_CATEGORIES = {
    "timestamp_ntz": "timestamp",
    "string": "text",
    "double": "float",
    "bigint": "integer",
    "int": "integer",
}


def count_mart_rows(store: TableStore) -> dict[str, int]:
    """Return the row count of each mart in ``store`` regardless of its stored schema, or 0 if it is missing."""
    counts = dict.fromkeys((mart.name for mart in MARTS), 0)
    if mart_dfs := [
        store.read(name, build_schema()).select(lit(name).alias("mart"))
        for name in counts
        if store.exists(name)
    ]:
        counts.update(
            map(
                tuple,
                reduce(DataFrame.union, mart_dfs).groupBy("mart").count().collect(),
            )
        )
    return counts


def publish(lake: Lakehouse) -> list[JobOutcome]:
    """Overwrite all four serving tables together with the built marts, including schemas. Runs no quality checks."""
    counts_before = count_mart_rows(lake.serving)
    lake.serving.replace_together({mart.name: mart.read(lake.marts) for mart in MARTS})
    return [
        JobOutcome(name, True, counts_before[name], count)
        for name, count in count_mart_rows(lake.serving).items()
    ]


def report_skipped_publish(lake: Lakehouse) -> list[JobOutcome]:
    """Return a skipped outcome for each serving table, for when a quality gate blocks publishing."""
    return [
        JobOutcome(name, False, count, count)
        for name, count in count_mart_rows(lake.serving).items()
    ]


def describe_serving_columns(serving: TableStore) -> DataFrame:
    """Return the ``type`` category and non-null count (``filled_rows``) of each serving table column."""

    def describe_table(name: str) -> DataFrame:
        df = serving.read(name)
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                lit(TYPE_CATEGORIES.get(dtype, dtype)).alias("type"),
                F.count(column).alias("filled_rows"),
            )
            for column, dtype in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(name).alias("mart"), inline("columns")
        )

    return reduce(DataFrame.union, (describe_table(mart.name) for mart in MARTS))


def find_pending_changes(lake: Lakehouse) -> DataFrame:
    """Return the mart rows that publishing would add, remove or change, e.g. while a quality gate blocks it."""
    keys = ["mart", "bucket", "upstream"]
    served_df, built_df = (
        union_marts(store).select(*keys, struct("*").alias(name))
        for store, name in ((lake.serving, "served"), (lake.marts, "built"))
    )
    change_type = (
        when(col("served").isNull(), "added")
        .when(col("built").isNull(), "removed")
        .otherwise("changed")
    )
    request_counts = [
        col(name)["total_requests"].alias(f"{name}_requests")
        for name in ("served", "built")
    ]
    diff_df = join_groups(served_df, built_df, keys, "full").filter(
        ~col("served").eqNullSafe(col("built"))
    )
    return diff_df.select(*keys, change_type.alias("change"), *request_counts)


def build_dashboard_widgets(serving: TableStore) -> DataFrame:
    """Return the data points of every dashboard widget, reading only the published marts.

    The overall error rate is a ratio of totals. A mean of daily rates would overweight low-traffic days.
    """

    def build_series(
        widget: str, df: DataFrame, value: Column, *dimensions: str
    ) -> DataFrame:
        points_df = df.select(
            lit(widget).alias("widget"),
            *dimensions,
            value.cast("double").alias("value"),
        )
        return points_df.to(WIDGET_POINT_SCHEMA)

    errors_df = ERROR_RATE.read(serving)
    overall_rate = rounded_ratio(
        F.sum("error_requests"), F.sum("total_requests"), RATE_DECIMALS
    )
    series_dfs = [
        build_series(
            "total_requests", TRAFFIC_BY_HOUR.read(serving), total("total_requests")
        ),
        build_series(
            "p95_latency",
            LATENCY_PERCENTILES.read(serving),
            col("p95_duration_ms"),
            "day",
        ),
        build_series("error_rate", errors_df, col("error_rate"), "day"),
        build_series("overall_error_rate", errors_df, overall_rate),
        build_series(
            "traffic_by_upstream",
            TRAFFIC_BY_UPSTREAM.read(serving),
            col("total_requests"),
            "upstream",
        ),
    ]
    return reduce(DataFrame.union, series_dfs)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish marts from the source, overwrite them from the archive, and return serving row counts and totals."""
    lake = create_scratch_lakehouse(spark)
    build_marts(stage_requests(read_table(spark, data_dir, "requests")), lake.marts)
    publish(lake)
    build_marts(stage_requests(read_table(spark, data_dir, "raw_requests")), lake.marts)
    counts_before = [(outcome.target, outcome.rows_before) for outcome in publish(lake)]
    sums = [
        F.sum(name).alias(name)
        for name in ("total_requests", "error_requests", "total_response_bytes")
    ]
    after_df = (
        union_marts(lake.serving)
        .groupBy("mart")
        .agg(F.count("*").alias("rows_after"), *sums)
    )
    return (
        create_local_dataframe(
            spark, build_schema(mart=TEXT, rows_before=BIGINT), counts_before
        )
        .join(after_df, "mart", "left")
        .fillna(0, "rows_after")
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marts from the archive in ``data_dir`` directly into a serving store and return the dashboard widgets."""
    serving = create_scratch_lakehouse(spark).serving
    build_marts(stage_requests(read_table(spark, data_dir, "raw_requests")), serving)
    return build_dashboard_widgets(serving)
