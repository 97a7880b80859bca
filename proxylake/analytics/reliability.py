"""Upstream reliability reports: error budgets, incidents, retries and concurrency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    rand,
    struct,
    trunc,
    try_add,
    try_multiply,
    when,
    xxhash64,
)

from proxylake.functions.clock import (
    MICROSECOND,
    date_of,
    floor_micros,
    from_micros,
    floor_timestamp,
    to_micros,
)
from proxylake.functions.http import TOO_MANY_REQUESTS, is_error, is_server_error
from proxylake.operators.joins import is_hot_key, skew_aware_left_join
from proxylake.operators.timeline import sessionize_spans, with_next_row
from proxylake.sources.tables import read_table
from proxylake.workspace import materialize

# Columns that match a request to its retry.
RETRY_KEY_COLUMNS = ("client_ip", "method", "path")
# Sampling one in this many attempts is enough to detect hot (retry key, time slot) join keys.
ATTEMPTS_PER_SAMPLE = 100

# Time range of one upstream that a single task sweeps. It divides a day evenly, so no bucket crosses midnight.
SWEEP_BUCKET_WIDTH = timedelta(minutes=1)

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def budget_burn(requests: DataFrame, requests_per_failure: int = 100) -> DataFrame:
    """Compute each upstream's daily and month-to-date error budget use at one failure per ``requests_per_failure``."""
    month_to_date = Window.partitionBy("upstream", trunc("day", "month")).orderBy("day")
    budget_spent = col("month_failures") * requests_per_failure
    budget_total = col("month_requests")
    return (
        requests.dropna(subset="created_at")
        .groupBy("upstream", date_of("created_at").alias("day"))
        .agg(
            count("*").alias("requests"), count_if(is_server_error()).alias("failures")
        )
        .withColumn(
            "burn_rate", col("failures") * requests_per_failure / col("requests")
        )
        .withColumns(
            {
                f"month_{name}": F.sum(name).over(month_to_date)
                for name in ("requests", "failures")
            }
        )
        .withColumns(
            {
                "budget_used": budget_spent / budget_total,
                "exhausted": budget_spent > budget_total,
            }
        )
    )


def incidents(
    requests: DataFrame,
    slot: timedelta = timedelta(minutes=15),
    min_failures: int = 2,
    min_percent: int = 25,
) -> DataFrame:
    """Merge each upstream's consecutive high-failure time slots into incidents and count the affected clients."""
    slotted_requests = requests.dropna(subset=["created_at", "upstream"]).withColumn(
        "first_at", floor_timestamp("created_at", slot)
    )
    failures = col("failures")
    unhealthy_slots = (
        slotted_requests.groupBy("upstream", "first_at")
        .agg(
            count("*").alias("requests"), count_if(is_server_error()).alias("failures")
        )
        .filter(
            (failures >= min_failures)
            & (failures * 100 >= col("requests") * min_percent)
        )
        .withColumn("last_at", col("first_at") + lit(slot))
    )
    incident_slots = materialize(
        sessionize_spans(unhealthy_slots, ["upstream"], timedelta(0)).withColumnRenamed(
            "chain_start", "started_at"
        )
    )
    incident_totals = incident_slots.groupBy("upstream", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum(failures).alias("failures"),
    )
    affected_clients = (
        slotted_requests.filter(is_server_error())
        .join(incident_slots, ["upstream", "first_at"])
        .groupBy("upstream", "started_at")
        .agg(count_distinct("client_ip").alias("affected_clients"))
    )
    return incident_totals.join(affected_clients, ["upstream", "started_at"])


def _filter_retry_candidates(attempts: DataFrame, within: timedelta) -> DataFrame:
    """Keep attempts in the same time slot as a failure with the same retry key, or in the following slot.

    This is typically a small subset. Each failure flags both slots as ``watched``. The other attempts are
    sampled to detect hot slots for the skew-aware join. Sampling affects only the plan, never the result.
    """
    current_slot, next_slot = (
        xxhash64(*RETRY_KEY_COLUMNS, floor_micros(col("at") + offset, within))
        for offset in (0, within // MICROSECOND)
    )
    covered_slots = when(col("failed"), array(current_slot, next_slot)).otherwise(
        array(current_slot)
    )
    sample_weight = when(col("failed"), 1).otherwise(ATTEMPTS_PER_SAMPLE)
    slot_stats = materialize(
        attempts.filter(col("failed") | (rand(seed=0) * ATTEMPTS_PER_SAMPLE < 1))
        .select(explode(covered_slots).alias("slot"), "failed")
        .groupBy("slot")
        .agg(F.sum(sample_weight).alias("count"), bool_or("failed").alias("watched"))
        .filter(col("watched") | is_hot_key())
    )
    return (
        skew_aware_left_join(
            attempts.withColumn("slot", current_slot), slot_stats, "slot"
        )
        .filter("watched")
        .select(attempts.columns)
    )


def retries(
    requests: DataFrame, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Count failures, retried failures and successful retries per day and upstream.

    A retry is the same client's next request for the same method and path, at most ``within`` later.
    """
    is_failure = is_server_error() | (col("status_code") == TOO_MANY_REQUESTS)
    attempts = requests.dropna(subset=["created_at", *RETRY_KEY_COLUMNS]).select(
        *RETRY_KEY_COLUMNS,
        "id",
        "upstream",
        to_micros("created_at").alias("at"),
        is_failure.alias("failed"),
        (~is_error()).alias("ok"),
    )
    return (
        with_next_row(
            _filter_retry_candidates(attempts, within),
            RETRY_KEY_COLUMNS,
            "at",
            within,
            "ok",
        )
        .filter("failed")
        .groupBy(from_micros(col("at")).cast("date").alias("day"), "upstream")
        .agg(
            count("*").alias("failures"),
            count("next").alias("retried"),
            count_if("next.ok").alias("recovered"),
        )
    )


def _build_sweep_event(event_time: Column, **fields: Column) -> Column:
    return struct(
        event_time.alias("at"), *(column.alias(name) for name, column in fields.items())
    )


def _compute_concurrency_deltas(requests: DataFrame) -> DataFrame:
    """Return concurrency deltas (``change`` at time ``at``), partitioned by upstream and ``sweep`` bucket.

    Starts are positive and ends are negative. Most requests start and end in the same bucket, so they are
    shuffled as one row with a duration, and the end event is derived afterwards. Identical events are
    pre-aggregated so that a hot timestamp does not overload a single task.
    """
    start = to_micros("created_at")
    end = try_add(start, try_multiply("duration_ms", lit(1000)))
    in_same_bucket = floor_micros(col("start"), SWEEP_BUCKET_WIDTH) == floor_micros(
        col("end"), SWEEP_BUCKET_WIDTH
    )
    compact_events = array(
        _build_sweep_event(
            col("start"),
            step=lit(1),
            duration_ms=when(in_same_bucket, col("duration_ms")),
        ),
        _build_sweep_event(
            when(~in_same_bucket, col("end")), step=lit(-1), duration_ms=lit(None)
        ),
    )
    event_time, delta = col("at"), col("change")
    expanded_events = array(
        _build_sweep_event(event_time, change=delta),
        _build_sweep_event(event_time + col("duration_ms") * 1000, change=-delta),
    )
    sweep_bucket = floor_micros(event_time, SWEEP_BUCKET_WIDTH)
    get_conf = requests.sparkSession.conf.get
    num_partitions = int(
        get_conf(_INITIAL_PARTITIONS_CONF, None)
        or get_conf("spark.sql.shuffle.partitions")
    )
    return (
        requests.dropna(subset=["upstream", "created_at"])
        .filter(col("duration_ms") > 0)
        .withColumns({"start": start, "end": end})
        .select("upstream", inline(compact_events))
        .dropna(subset="at")
        .groupBy("upstream", "at", "duration_ms", "step")
        .agg(F.sum("step").alias("change"))
        # Without an explicit count, AQE would coalesce partitions by size, unaware that the rows are about to double.
        .repartition(num_partitions, "upstream", sweep_bucket)
        .withColumn("sweep", sweep_bucket)
        .select("upstream", "sweep", inline(expanded_events))
        .dropna(subset="at")
    )


def daily_peak_load(requests: DataFrame) -> DataFrame:
    """Compute each upstream's daily peak of in-flight requests and the time it was first reached.

    Uses a sweep line: concurrency is the running sum of +1 at each start and -1 at each end. Each upstream's
    one-minute buckets are swept independently from zero and reduced to a local peak and a net change.
    A prefix sum over earlier buckets then gives the absolute concurrency, regardless of request duration.
    """
    deltas = _compute_concurrency_deltas(requests).withColumn(
        "starts", greatest("change", lit(0))
    )
    # Negate the timestamp so that max() breaks ties by earliest time.
    peak = F.max(
        when(col("starts") > 0, struct("load", (-col("at")).alias("earliness")))
    ).alias("peak")
    bucket_stats = (
        deltas.withColumn(
            "load",
            F.sum("change").over(Window.partitionBy("upstream", "sweep").orderBy("at")),
        )
        .groupBy("upstream", "sweep")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"), peak)
    )
    load_at_bucket_start = F.sum("change").over(
        Window.partitionBy("upstream").orderBy("sweep")
    ) - col("change")
    return (
        bucket_stats.withColumns(
            {
                "load": load_at_bucket_start + col("peak.load"),
                "at": -col("peak.earliness"),
            }
        )
        .filter(col("starts") > 0)
        .groupBy("upstream", from_micros(col("at")).cast("date").alias("day"))
        .agg(F.sum("starts").alias("started_requests"), peak)
        .select(
            "upstream",
            "day",
            "started_requests",
            col("peak.load").alias("peak_in_flight"),
            from_micros(-col("peak.earliness")).alias("peak_at"),
        )
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how fast each upstream burns its monthly error budget against a 99% SLO."""
    return budget_burn(read_table(spark, data_dir, "raw_requests"))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bursts of server errors in archived requests as incidents per upstream."""
    return incidents(read_table(spark, data_dir, "raw_requests"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many failed source requests were retried within a minute, and how many retries succeeded."""
    return retries(read_table(spark, data_dir, "requests"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upstream's daily peak of in-flight requests, for capacity planning."""
    return daily_peak_load(read_table(spark, data_dir, "requests"))
