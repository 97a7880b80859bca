"""Approximate aggregates with known error bounds, using sketches whose size is independent of traffic volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import BinaryType, MapType

from proxylake.functions.clock import date_of, midnight_of
from proxylake.functions.http import has_client, is_server_error
from proxylake.operators.percentiles import REPORTED_PERCENTILES
from proxylake.operators.sketches import (
    BUCKET_DISTRIBUTION,
    value_to_bucket,
    estimated_latency_percentiles,
)
from proxylake.operators.timeline import expand_to_trailing_windows
from proxylake.schemas import BIGINT, DATE, INT, REQUEST_COLUMNS, TEXT, build_schema
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.tables import read_table

LATENCY_SUMMARY_TABLE = "daily_latency_summaries"
LATENCY_SUMMARY_SCHEMA = build_schema(
    day=DATE, upstream=TEXT, buckets=MapType(INT, BIGINT)
)
CLIENT_SUMMARY_TABLE = "daily_client_summaries"
CLIENT_SUMMARY_SCHEMA = build_schema(day=DATE, requests=BIGINT, clients=BinaryType())

# HyperLogLog with 2**16 registers: at most 64 KiB per day, with a standard error of 0.4%.
HLL_LG_CONFIG_K = 16

# Capacity of the frequent-items sketch, and the resulting count error bound as a fraction of all rows.
MAX_TRACKED_ITEMS = 5000
COUNT_RELATIVE_ERROR = 0.0005
# Pre-merge per-task sketches in this many groups so that no single task has to merge them all.
SKETCH_MERGE_GROUPS = 256


def estimated_daily_percentiles(
    requests: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate daily latency percentiles with a relative rank error of at most ``rank_error``."""
    quantiles = [percent / 100 for percent in REPORTED_PERCENTILES.values()]
    estimates = percentile_approx("duration_ms", quantiles, round(1 / rank_error))
    return requests.groupBy(midnight_of("created_at").alias("day")).agg(
        count("*").alias("total_requests"),
        *(
            estimates[index].cast("double").alias(name)
            for index, name in enumerate(REPORTED_PERCENTILES)
        ),
    )


def build_latency_summaries(requests: DataFrame) -> DataFrame:
    """Build a mergeable histogram of non-negative durations per day and upstream."""
    return (
        requests.filter(col("created_at").isNotNull() & (col("duration_ms") >= 0))
        .groupBy(
            date_of("created_at").alias("day"),
            "upstream",
            value_to_bucket("duration_ms").alias("bucket"),
        )
        .count()
        .groupBy("day", "upstream")
        .agg(map_from_entries(collect_list(struct("bucket", "count"))).alias("buckets"))
    )


def estimate_period_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate weekly and monthly latency percentiles per upstream from daily summaries, to within 1%."""
    keys = ["grain", "period_start", "upstream"]
    bucket_counts = (
        summaries.withColumn("grain", explode(lit(["week", "month"])))
        .withColumn("period_start", expr("trunc(day, grain)"))
        .select(*keys, explode("buckets").alias("bucket", "requests"))
        .groupBy(*keys, "bucket")
        .agg(F.sum("requests").alias("requests"))
    )
    return BUCKET_DISTRIBUTION.grouped(bucket_counts, keys).agg(
        F.sum("requests").alias("requests"), *estimated_latency_percentiles()
    )


def build_client_summaries(requests: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of client IPs per day."""
    return (
        requests.filter(has_client() & col("created_at").isNotNull())
        .groupBy(date_of("created_at").alias("day"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("client_ip", HLL_LG_CONFIG_K).alias("clients"),
        )
    )


def estimate_distinct_clients(summaries: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct clients from daily summaries."""

    def estimate_cardinality(sketches: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketches))

    is_current_day = col("age") == 0
    trailing_counts = (
        expand_to_trailing_windows(summaries, "day", range(7))
        .groupBy("day")
        .agg(
            F.sum(when(is_current_day, col("requests"))).alias("requests"),
            estimate_cardinality(when(is_current_day, col("clients"))).alias(
                "daily_clients"
            ),
            estimate_cardinality(col("clients")).alias("weekly_clients"),
        )
    )
    return trailing_counts.join(_estimate_cumulative_clients(summaries), "day")


def _estimate_cumulative_clients(summaries: DataFrame) -> DataFrame:
    """Estimate clients to date using a running sketch union per year, seeded with one sketch per prior year."""
    daily_sketches = summaries.select(year("day").alias("year"), "day", "clients")
    last_year = daily_sketches.agg(F.max("year")).scalar()
    prior_year_sketches = (
        daily_sketches.groupBy("year")
        .agg(hll_union_agg("clients").alias("clients"))
        .withColumn("last_year", last_year)
        .filter("year < last_year")
        .select(
            explode(sequence(col("year") + 1, "last_year")).alias("year"), "clients"
        )
    )
    running_union = hll_union_agg("clients").over(
        Window.partitionBy("year").orderBy(asc_nulls_first("day"))
    )
    return (
        daily_sketches.unionByName(prior_year_sketches, allowMissingColumns=True)
        .select("day", hll_sketch_estimate(running_union).alias("clients_to_date"))
        .dropna(subset="day")
    )


def frequent_values(
    requests: DataFrame,
    dimensions: Sequence[str] = ("client_ip", "path", "user_agent"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column's non-null rows, in a single scan.

    Each task keeps a fixed-size sketch per column, which avoids shuffling the long tail of rare values.
    The threshold is lowered by the sketch's error bound to prevent false negatives.
    """
    merge_group = pmod(spark_partition_id(), SKETCH_MERGE_GROUPS).alias("merger")
    sketches = (
        requests.select(merge_group, *dimensions)
        .unpivot("merger", list(dimensions), "dimension", "value")
        .dropna(subset="value")
        .groupBy("dimension", "merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
        )
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})").alias("sketch"),
        )
    )
    return (
        sketches.select(
            "dimension",
            "total_rows",
            inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS})")),
        )
        .filter(col("count") >= col("total_rows") * (min_share - COUNT_RELATIVE_ERROR))
        .select(
            "dimension",
            col("item").alias("value"),
            col("count").alias("estimated_requests"),
            "total_rows",
        )
    )


def weighted_sample(
    requests: DataFrame, one_in: int = 20, slow_ms: int = 5000
) -> DataFrame:
    """Keep all server errors and slow requests, and sample the rest at ``1 / one_in`` with ``weight`` ``one_in``.

    Sampling is based on a hash of the id, so it is deterministic across runs.
    """
    is_failed_or_slow = is_server_error() | (col("duration_ms") >= slow_ms)
    is_sampled = xxhash64("id") < -(2**63) + 2**64 // one_in - 1
    weight = when(is_failed_or_slow, 1).when(is_sampled, one_in)
    return requests.select(*REQUEST_COLUMNS, weight.alias("weight")).dropna(
        subset="weight"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily latency mart at a cost independent of the number of distinct durations."""
    return estimated_daily_percentiles(read_table(spark, data_dir, "raw_requests"))


def latency_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily latency summaries of archived requests and roll them up to weekly and monthly percentiles."""
    store = create_scratch_lakehouse(spark).marts
    store.replace(
        LATENCY_SUMMARY_TABLE,
        build_latency_summaries(read_table(spark, data_dir, "raw_requests")),
    )
    return estimate_period_percentiles(
        store.read(LATENCY_SUMMARY_TABLE, LATENCY_SUMMARY_SCHEMA)
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily client summaries of archived requests and estimate distinct clients from them."""
    store = create_scratch_lakehouse(spark).marts
    store.replace(
        CLIENT_SUMMARY_TABLE,
        build_client_summaries(read_table(spark, data_dir, "raw_requests")),
    )
    return estimate_distinct_clients(
        store.read(CLIENT_SUMMARY_TABLE, CLIENT_SUMMARY_SCHEMA)
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clients, paths and user agents that each account for at least 1% of archived requests."""
    return frequent_values(read_table(spark, data_dir, "raw_requests"))


def weighted_request_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic sample of source requests for exploratory analysis."""
    return weighted_sample(read_table(spark, data_dir, "requests"))
