"""The four marts that the dashboard reads. In each, null keys form their own group."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit
from pyspark.sql.types import StructType

from proxylake.functions.clock import hour_of, midnight_of
from proxylake.functions.numbers import rounded_ratio
from proxylake.operators.joins import join_groups
from proxylake.operators.percentiles import (
    DURATION_DISTRIBUTION,
    REPORTED_PERCENTILES,
    latency_percentiles,
)
from proxylake.plans.staging import stage_requests, create_staging_view
from proxylake.plans.summary import (
    DURATION_GRAIN,
    UPSTREAM_GRAIN,
    with_measures,
    summarise,
)
from proxylake.schemas import BIGINT, DOUBLE, TEXT, TIME, build_schema
from proxylake.session import cached, run_concurrently
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.stores import TableStore
from proxylake.sources.tables import open_archive, read_table

RATE_DECIMALS = 4
MEAN_DECIMALS = 2


@dataclass(frozen=True)
class Mart:
    """An aggregate table whose first column is its unique key.

    ``key_of`` derives the key from rows with measure columns, and ``aggregate`` groups them by it.
    """

    name: str
    schema: StructType
    grain: str
    key_of: Callable[[], Column]
    aggregate: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> str:
        return self.schema.names[0]

    def build(self, staged_df: DataFrame) -> DataFrame:
        """Build the mart from staged requests."""
        return self.aggregate(
            with_measures(staged_df).withColumn(self.key, self.key_of())
        )

    def inputs(self, summary_df: DataFrame) -> DataFrame:
        """Filter a summary to this mart's grain and add the key column that ``aggregate`` needs."""
        return summary_df.filter(col("grain") == self.grain).withColumn(
            self.key, self.key_of()
        )

    def read(self, store: TableStore) -> DataFrame:
        return store.read(self.name, self.schema)

    def in_order(self, rows: DataFrame) -> DataFrame:
        """Sort the mart for display: chronologically, or by descending request count for upstreams.

        With one row per hour, day or server, it can be sorted in one task, avoiding a global sort's shuffle.
        """
        traffic_order = [desc("total_requests")] if self.key == "upstream" else []
        return rows.coalesce(1).orderBy(*traffic_order, asc_nulls_last(self.key))


def _total_requests() -> Column:
    return F.sum("requests").alias("total_requests")


def _error_requests() -> Column:
    return F.sum("errors").alias("error_requests")


def _aggregate_traffic_by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour").agg(
        _total_requests(), F.sum("response_bytes").alias("total_response_bytes")
    )


def _aggregate_latency_percentiles(rows: DataFrame) -> DataFrame:
    counts_df = rows.groupBy("day", "duration_ms").agg(
        F.sum("requests").alias("requests")
    )
    return DURATION_DISTRIBUTION.grouped(counts_df, ["day"]).agg(
        _total_requests(), *latency_percentiles()
    )


def _aggregate_error_rate(rows: DataFrame) -> DataFrame:
    rate = rounded_ratio(F.sum("errors"), F.sum("requests"), RATE_DECIMALS)
    return rows.groupBy("day").agg(
        _total_requests(), _error_requests(), rate.alias("error_rate")
    )


def _aggregate_traffic_by_upstream(rows: DataFrame) -> DataFrame:
    mean = rounded_ratio(
        F.sum("total_duration_ms"), F.sum("timed_requests"), MEAN_DECIMALS
    )
    return rows.groupBy("upstream").agg(
        _total_requests(), mean.alias("avg_duration_ms"), _error_requests()
    )


TRAFFIC_BY_HOUR = Mart(
    name="mart_traffic_by_hour",
    schema=build_schema(hour=TIME, total_requests=BIGINT, total_response_bytes=BIGINT),
    grain=UPSTREAM_GRAIN,
    key_of=partial(hour_of, "requested_at"),
    aggregate=_aggregate_traffic_by_hour,
)
LATENCY_PERCENTILES = Mart(
    name="mart_latency_percentiles",
    schema=build_schema(
        day=TIME, total_requests=BIGINT, **dict.fromkeys(REPORTED_PERCENTILES, DOUBLE)
    ),
    grain=DURATION_GRAIN,
    key_of=partial(midnight_of, "requested_at"),
    aggregate=_aggregate_latency_percentiles,
)
ERROR_RATE = Mart(
    name="mart_error_rate",
    schema=build_schema(
        day=TIME, total_requests=BIGINT, error_requests=BIGINT, error_rate=DOUBLE
    ),
    grain=DURATION_GRAIN,
    key_of=partial(midnight_of, "requested_at"),
    aggregate=_aggregate_error_rate,
)
TRAFFIC_BY_UPSTREAM = Mart(
    name="mart_traffic_by_upstream",
    schema=build_schema(
        upstream=TEXT,
        total_requests=BIGINT,
        avg_duration_ms=DOUBLE,
        error_requests=BIGINT,
    ),
    grain=UPSTREAM_GRAIN,
    key_of=partial(col, "upstream"),
    aggregate=_aggregate_traffic_by_upstream,
)
MARTS = (TRAFFIC_BY_HOUR, LATENCY_PERCENTILES, ERROR_RATE, TRAFFIC_BY_UPSTREAM)


def write_marts(
    summary_df: DataFrame, store: TableStore, marts: Sequence[Mart] = MARTS
) -> None:
    """Overwrite the marts in ``store`` from a summary, which is cached so that it is computed only once."""
    with cached(summary_df):
        run_concurrently(
            summary_df.sparkSession,
            marts,
            lambda mart: store.replace(
                mart.name, mart.aggregate(mart.inputs(summary_df))
            ),
        )


def build_marts(staged_df: DataFrame, store: TableStore) -> None:
    """Rebuild all four marts from a single scan of staging, so that they are consistent with each other."""
    write_marts(summarise(staged_df), store)


def read_daily_metrics(store: TableStore) -> DataFrame:
    """Join traffic, error and latency metrics from the stored marts into one row per day."""
    traffic_df = (
        TRAFFIC_BY_HOUR.read(store)
        .groupBy(midnight_of("hour").alias("day"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_requests", "total_response_bytes")
            )
        )
    )
    daily_dfs = [
        mart.read(store).drop("total_requests")
        for mart in (ERROR_RATE, LATENCY_PERCENTILES)
    ]
    return reduce(partial(join_groups, keys=["day"]), daily_dfs, traffic_df)


def union_marts(store: TableStore) -> DataFrame:
    """Union the stored marts, renaming ``hour`` and ``day`` to ``bucket`` and filling missing columns with null."""
    schema = build_schema(
        mart=TEXT,
        bucket=TIME,
        upstream=TEXT,
        total_requests=BIGINT,
        total_response_bytes=BIGINT,
        **dict.fromkeys(REPORTED_PERCENTILES, DOUBLE),
        error_requests=BIGINT,
        error_rate=DOUBLE,
        avg_duration_ms=DOUBLE,
    )
    renames = {"hour": "bucket", "day": "bucket"}
    mart_dfs = (mart.read(store).withColumn("mart", lit(mart.name)) for mart in MARTS)
    return reduce(
        DataFrame.union, (df.withColumnsRenamed(renames).to(schema) for df in mart_dfs)
    )


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the four marts using only the archive, and return the stored marts."""
    store = create_scratch_lakehouse(spark).marts
    build_marts(create_staging_view(open_archive(spark, data_dir)), store)
    return union_marts(store)


def _rebuild_mart(mart: Mart, spark: SparkSession, data_dir: str) -> DataFrame:
    store = create_scratch_lakehouse(spark).marts
    store.replace(
        mart.name,
        mart.build(stage_requests(read_table(spark, data_dir, "raw_requests"))),
    )
    return mart.in_order(mart.read(store))


def mart_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return request volume and response bytes per hour."""
    return _rebuild_mart(TRAFFIC_BY_HOUR, spark, data_dir)


def mart_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the exact p50, p95 and p99 latency per day."""
    return _rebuild_mart(LATENCY_PERCENTILES, spark, data_dir)


def mart_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the error count and error rate per day."""
    return _rebuild_mart(ERROR_RATE, spark, data_dir)


def mart_traffic_by_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return request volume, mean latency and errors per upstream server."""
    return _rebuild_mart(TRAFFIC_BY_UPSTREAM, spark, data_dir)
