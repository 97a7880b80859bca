"""Client behavior reports. Client IPs can be heavily skewed, as one gateway may carry much of the traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from proxylake.functions.clock import (
    MICROSECOND,
    from_micros,
    to_micros,
    truncate_to_week,
)
from proxylake.functions.http import NOT_FOUND, has_client, is_error
from proxylake.functions.numbers import total
from proxylake.operators.components import lowest_reachable
from proxylake.operators.joins import skew_aware_left_join
from proxylake.operators.timeline import (
    sessionize_spans,
    assign_overlapping_slices,
    spans,
)
from proxylake.sources.tables import read_table
from proxylake.workspace import materialize


def _filter_client_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(has_client() & col("created_at").isNotNull())


def sessions(requests: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessionize each client's requests, starting a new session after inactivity longer than ``gap``."""
    ordered_path = struct("created_at", "id", "path")
    partial_sessions = spans(
        _filter_client_requests(requests),
        ["client_ip"],
        "created_at",
        gap,
        count("*").alias("requests"),
        count_if(is_error()).alias("error_requests"),
        F.sum("response_size").alias("response_bytes"),
        F.min(ordered_path)["path"].alias("entry_path"),
        F.max(ordered_path)["path"].alias("exit_path"),
    )
    return (
        sessionize_spans(partial_sessions, ["client_ip"], gap)
        .groupBy("client_ip", col("chain_start").alias("started_at"))
        .agg(
            F.max("last_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("requests", "error_requests", "response_bytes")
            ),
            min_by("entry_path", "first_at").alias("entry_path"),
            max_by("exit_path", "first_at").alias("exit_path"),
        )
    )


def peak_rates(
    requests: DataFrame, limit: int = 10, per: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Compute each client's peak rate over a sliding window of length ``per``, and its requests over ``limit``.

    The timeline is partitioned into overlapping slices, each with one window of lookback. The rate is the
    difference of two running sums, because Spark would re-aggregate a sliding frame for every row.
    """
    counts_by_timestamp = (
        _filter_client_requests(requests)
        .groupBy("client_ip", to_micros("created_at").alias("at"))
        .agg(count("*").alias("requests"))
    )
    slice_window = Window.partitionBy("client_ip", "slice").orderBy("at")
    running_total, total_before_window = (
        coalesce(
            F.sum("requests").over(
                slice_window.rangeBetween(Window.unboundedPreceding, end)
            ),
            lit(0),
        )
        for end in (Window.currentRow, -(per // MICROSECOND))
    )
    return (
        assign_overlapping_slices(counts_by_timestamp, "at", per)
        .withColumn("rate", running_total - total_before_window)
        .filter("own")
        .groupBy("client_ip")
        .agg(
            F.sum("requests").alias("requests"),
            F.max(struct("rate", (-col("at")).alias("earliness"))).alias("peak"),
            total(when(col("rate") > limit, col("requests"))).alias(
                "over_limit_requests"
            ),
        )
        .select(
            "client_ip",
            "requests",
            col("peak.rate").alias("peak_rate"),
            from_micros(-col("peak.earliness")).alias("peak_at"),
            "over_limit_requests",
        )
    )


def weekly_cohorts(requests: DataFrame) -> DataFrame:
    """Compute weekly active clients and retention for cohorts defined by each client's first active week."""
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_week"))
    return (
        _filter_client_requests(requests)
        .select("client_ip", truncate_to_week("created_at").alias("active_week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("active_week").over(Window.partitionBy("client_ip"))
        )
        .groupBy("cohort_week", "active_week")
        .agg(count("*").alias("active_clients"))
        .withColumn("cohort_clients", cohort_size)
        .withColumn("retention", col("active_clients") / col("cohort_clients"))
    )


def probing_groups(requests: DataFrame) -> DataFrame:
    """Group clients that requested dead paths into connected components, linked by the dead paths they share.

    A path is dead if it has only ever returned 404. Each client is linked only to the minimum client IP
    for that path, so the edge count is linear in the number of probes rather than quadratic in clients.
    """
    is_not_found = col("status_code").eqNullSafe(NOT_FOUND)
    requests_with_path = requests.dropna(subset="path")
    live_paths = requests_with_path.filter(~is_not_found).select("path").distinct()
    probes = materialize(
        requests_with_path.filter(is_not_found & has_client())
        .select("path", "client_ip")
        .distinct()
        .join(live_paths, "path", "anti")
    )
    min_ip_by_path = probes.groupBy("path").agg(
        count("*").alias("count"), F.min("client_ip").alias("lowest")
    )
    components = lowest_reachable(
        skew_aware_left_join(probes, min_ip_by_path, "path").select(
            "client_ip", "lowest"
        )
    ).toDF("client_ip", "root")
    probing_clients = (
        probes.groupBy("client_ip")
        .agg(count("*").alias("dead_paths"))
        .join(components, "client_ip", "left")
        .withColumn("group_ip", coalesce("root", "client_ip"))
    )
    non_root_counts = components.groupBy(col("root").alias("group_ip")).count()
    group_size = (coalesce("count", lit(0)) + 1).alias("group_size")
    return skew_aware_left_join(probing_clients, non_root_counts, "group_ip").select(
        "client_ip", "group_ip", group_size, "dead_paths"
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions in the source requests, with their size, error count, and entry and exit paths."""
    return sessions(read_table(spark, data_dir, "requests"))


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's peak requests per minute and its requests over 10 per minute, for tuning rate limits."""
    return peak_rates(read_table(spark, data_dir, "requests"))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cohort retention for the client IPs in archived requests."""
    return weekly_cohorts(read_table(spark, data_dir, "raw_requests"))


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify scanners that inflate the error rate: archived clients that probe the same nonexistent paths."""
    return probing_groups(read_table(spark, data_dir, "raw_requests"))
