"""Traffic reports by dimension, route, path, user agent and week."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from proxylake.functions.clock import date_of
from proxylake.functions.http import (
    agent_product,
    strip_query_string,
    is_error,
    normalize_route,
    status_class,
)
from proxylake.functions.numbers import total
from proxylake.operators.joins import MAX_HOT_KEYS, join_groups, skew_aware_left_join
from proxylake.operators.percentiles import DURATION_DISTRIBUTION
from proxylake.operators.ranking import top_per_group
from proxylake.operators.timeline import expand_to_trailing_windows
from proxylake.sources.tables import read_table
from proxylake.workspace import materialize

CUBE_DIMENSIONS = ("day", "upstream", "method", "status_class")
# Each request expands to at most 16 rows, so a cube task holds up to two million rows in memory at this size.
CUBE_REQUESTS_PER_TASK = 125_000
# A client that exceeds this share of a task's capacity is treated as skewed and split across partitions.
SKEWED_CLIENT_SHARE = 0.1


def _plan_cube_partitioning(requests: DataFrame) -> tuple[int, Column]:
    """Return the cube's partition count and a predicate that matches skewed or null client IPs."""
    top_counts = (
        requests.rollup("client_ip")
        .count()
        .orderBy(desc("count"))
        .take(1 + MAX_HOT_KEYS)
    )
    total_requests = top_counts[0]["count"] if top_counts else 0
    skew_threshold = CUBE_REQUESTS_PER_TASK * SKEWED_CLIENT_SHARE
    skewed_clients = [
        client
        for client, count in top_counts
        if client is not None and count > skew_threshold
    ]
    # Partitioning by client is uneven, so leave headroom per partition for two clients just under the threshold.
    num_partitions = ceil(
        total_requests / (CUBE_REQUESTS_PER_TASK - 2 * skew_threshold)
    )
    default_parallelism = requests.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, num_partitions), col("client_ip").isNull() | col(
        "client_ip"
    ).isin(skewed_clients)


def _grouping_id_range(first: int, last: int) -> Column:
    """Build a struct holding an inclusive range of ``rolled_up`` grouping IDs."""
    return struct(lit(first).alias("first_subset"), lit(last).alias("last_subset"))


def cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and distinct clients for every grouping set of the four dimensions.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with day as the most significant bit.

    Requests are pre-aggregated per client and dimension combination, then repartitioned by client. Each task
    expands its rows to the 16 grouping sets and deduplicates them locally, whereas Spark's built-in cube would
    shuffle all the expanded rows. Skewed clients are pre-aggregated twice, with and without the day, for eight
    grouping sets each. They are also partitioned by ``day``, so their rows per task do not grow with history.

    The partition count is derived from the request count, which is computed eagerly. AQE would size
    partitions by shuffle bytes, which do not account for the subsequent row expansion.
    """
    num_partitions, is_skewed = _plan_cube_partitioning(requests)
    dimensions = ("created_on", *CUBE_DIMENSIONS[1:])
    day_bit = 2 ** (len(dimensions) - 1)
    is_rolled_up = {
        name: bit_get("rolled_up", lit(bit)) == 1
        for bit, name in enumerate(reversed(dimensions))
    }
    sums = [
        F.sum(name).alias(name) for name in ("total_requests", "total_response_bytes")
    ]
    ids_with_day = _grouping_id_range(0, day_bit - 1)
    ids_without_day = _grouping_id_range(day_bit, 2 * day_bit - 1)
    grouping_id_ranges = when(
        is_skewed, array(ids_with_day, ids_without_day)
    ).otherwise(array(_grouping_id_range(0, 2 * day_bit - 1)))
    return (
        requests.select("*", inline(grouping_id_ranges))
        .withColumn(
            "created_on", when(col("first_subset") < day_bit, date_of("created_at"))
        )
        .withColumn("status_class", status_class())
        .groupBy("first_subset", "last_subset", *dimensions, "client_ip")
        .agg(
            F.count("*").alias("total_requests"),
            F.sum("response_size").alias("total_response_bytes"),
        )
        .withColumn("day", when(col("last_subset") < day_bit, col("created_on")))
        .repartition(num_partitions, "client_ip", "day")
        .withColumn("rolled_up", explode(sequence("first_subset", "last_subset")))
        .withColumns(
            {name: when(~is_rolled_up[name], col(name)) for name in dimensions}
        )
        .groupBy("rolled_up", *dimensions, "client_ip", "day")
        .agg(*sums)
        .groupBy("rolled_up", *dimensions)
        .agg(*sums, F.count("client_ip").alias("clients"))
        .withColumnRenamed("created_on", "day")
    )


def by_route(requests: DataFrame) -> DataFrame:
    """Aggregate volume, distinct paths, errors and latency per method and route."""
    keys = ["method", "route"]
    duration_counts = requests.groupBy(
        "method", normalize_route().alias("route"), "duration_ms"
    ).agg(F.count("*").alias("requests"), count_if(is_error()).alias("errors"))
    route_stats = DURATION_DISTRIBUTION.grouped(duration_counts, keys).agg(
        F.sum("requests").alias("total_requests"),
        F.sum("errors").alias("error_requests"),
        F.sum(col("duration_ms") * col("requests")).alias("total_duration_ms"),
        DURATION_DISTRIBUTION.percentile(95).alias("p95_duration_ms"),
    )
    distinct_path_counts = (
        requests.select("method", "path")
        .distinct()
        .groupBy("method", normalize_route().alias("route"))
        .agg(F.count("path").alias("distinct_paths"))
    )
    return join_groups(route_stats, distinct_path_counts, keys).select(
        *keys,
        "total_requests",
        "distinct_paths",
        "error_requests",
        "total_duration_ms",
        "p95_duration_ms",
    )


def leading_paths(requests: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` paths by requests, errors and bytes, breaking ties by ascending path."""
    path_metrics = (
        requests.dropna(subset=["created_at", "path"])
        .groupBy(date_of("created_at").alias("day"), strip_query_string().alias("path"))
        .agg(
            F.count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            F.sum("response_size").alias("bytes"),
        )
        .unpivot(["day", "path"], ["requests", "errors", "bytes"], "measure", "amount")
        .filter(col("amount") > 0)
    )
    top_paths = top_per_group(
        path_metrics, ["day", "measure"], [desc("amount"), "path"], count
    )
    return top_paths.select("day", "measure", "position", "path", "amount")


def by_agent_product(requests: DataFrame) -> DataFrame:
    """Aggregate requests, traffic share, distinct clients and errors per day and user agent product."""
    product_stats = materialize(
        requests.groupBy(
            date_of("created_at").alias("day"), agent_product().alias("product")
        ).agg(
            F.count("*").alias("total_requests"),
            count_distinct("client_ip").alias("clients"),
            count_if(is_error()).alias("error_requests"),
        )
    )
    # User agents are free text, so a day can have too many products to sum in a single window partition.
    daily_totals = product_stats.groupBy("day").agg(
        F.count("*").alias("count"), F.sum("total_requests").alias("of_day")
    )
    traffic_share = (col("total_requests") / col("of_day")).alias("traffic_share")
    return skew_aware_left_join(product_stats, daily_totals, "day").select(
        "day", "product", "total_requests", traffic_share, "clients", "error_requests"
    )


def week_over_week(requests: DataFrame) -> DataFrame:
    """Compare each upstream's daily traffic and error rate with a week earlier, even if it now has no traffic."""
    dated_requests = requests.dropna(subset="created_at").withColumn(
        "day", date_of("created_at")
    )
    counts = [F.count("*").alias("rows"), count_if(is_error()).alias("errors")]
    daily_counts = materialize(dated_requests.groupBy("upstream", "day").agg(*counts))
    latest_day = daily_counts.agg(F.max("day")).scalar()
    current_requests, prior_requests = (
        total(when(col("age") == age, col("rows"))) for age in (0, 7)
    )
    current_errors, prior_errors = (
        total(when(col("age") == age, col("errors"))) for age in (0, 7)
    )
    return (
        expand_to_trailing_windows(daily_counts, "day", (0, 7))
        .filter(col("day") <= latest_day)
        .groupBy("upstream", "day")
        .agg(
            current_requests.alias("requests"),
            prior_requests.alias("prior_requests"),
            try_divide(current_requests, prior_requests).alias("traffic_ratio"),
            try_divide(current_errors, current_requests).alias("error_rate"),
            try_divide(prior_errors, prior_requests).alias("prior_error_rate"),
        )
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic by day, upstream, method and status class, with subtotals, for dashboard filters."""
    return cube(read_table(spark, data_dir, "raw_requests"))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance per endpoint from archived requests, normalizing the ids in paths."""
    return by_route(read_table(spark, data_dir, "raw_requests"))


def top_paths_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived day's top ten paths by requests, errors and bytes."""
    return leading_paths(read_table(spark, data_dir, "raw_requests"))


def user_agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic per user agent product from archived requests."""
    return by_agent_product(read_table(spark, data_dir, "raw_requests"))


def upstream_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upstream's archived daily traffic with the same weekday of the previous week."""
    return week_over_week(read_table(spark, data_dir, "raw_requests"))
