"""Registry of the reports, models and streaming jobs available from the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from proxylake.analytics import approximate, clients, latency, reliability, traffic
from proxylake.learning import (
    explanations,
    request_models,
    segments,
    slowness,
    templates,
)
from proxylake.plans.marts import TRAFFIC_BY_HOUR, TRAFFIC_BY_UPSTREAM
from proxylake.plans.staging import one_row_per_id
from proxylake.quality import audits, freshness, profile, suite
from proxylake.schemas import REQUEST_SCHEMA
from proxylake.sources.archive import Archive
from proxylake.sources.lakehouse import Lakehouse
from proxylake.streaming.digest import STORED_ALERT_SCHEMA, AlertDigest
from proxylake.streaming.feed import MESSAGE_SCHEMA, ClosedHours, LiveErrorRate
from proxylake.streaming.ingest import ArchiveIngest
from proxylake.streaming.marts import LiveLatency, LiveMart
from proxylake.streaming.monitors import (
    QUARANTINED_REQUEST_SCHEMA,
    ErrorAlerts,
    QualityMonitor,
)
from proxylake.streaming.replay import read_parquet_stream, read_text_stream
from proxylake.streaming.runtime import BatchLog, StreamJob

# Each report takes a DataFrame of archived requests.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "agents": traffic.by_agent_product,
    "cohorts": clients.weekly_cohorts,
    "column-profile": profile.profile_days,
    "concurrency": reliability.daily_peak_load,
    "cube": traffic.cube,
    "deduplicated": one_row_per_id,
    "error-budget": reliability.budget_burn,
    "explanations": explanations.explain_jumps,
    "heavy-hitters": approximate.frequent_values,
    "hourly-health": latency.hourly_health,
    "incidents": reliability.incidents,
    "latency-drift": latency.distribution_shifts,
    "latency-estimates": approximate.estimated_daily_percentiles,
    "latency-histogram": latency.histogram,
    "latency-tail": latency.tail_shares,
    "latency-trailing": latency.trailing_percentiles,
    "peak-rates": clients.peak_rates,
    "repeated-ids": audits.repeated_ids,
    "retries": reliability.retries,
    "routes": traffic.by_route,
    "sample": approximate.weighted_sample,
    "scanners": clients.probing_groups,
    "segments": segments.segment,
    "sessions": clients.sessions,
    "silences": freshness.silences,
    "slowest": latency.slowest,
    "slowness": slowness.slowness_factors,
    "spellings": profile.variant_upstreams,
    "templates": templates.mine_templates,
    "top-paths": traffic.leading_paths,
    "violations": suite.violating_requests,
    "week-over-week": traffic.week_over_week,
}

# Maps each model name to its (train, score) functions.
MODELS = {
    "error-risk": (request_models.train_error_risk, request_models.score_error_risk),
    "latency": (request_models.train_latency, request_models.score_latency),
}

# Streaming jobs grouped by input: new requests or an archive, new requests only, the change feed, or a failure log.
ARCHIVE_STREAMS = ("traffic-by-hour", "upstream-mart")
REQUEST_STREAMS = ("latency", "error-alerts", "quality-monitor")
FEED_STREAMS = ("ingest", "error-rate", "closed-hours")
LOG_STREAMS = ("alert-digest",)
STREAMS = (*ARCHIVE_STREAMS, *REQUEST_STREAMS, *FEED_STREAMS, *LOG_STREAMS)


def build_stream_job(name: str, lake: Lakehouse, state_dir: str) -> StreamJob:
    """Build the streaming job ``name``, with output in the serving store and auxiliary tables under ``state_dir``."""
    spark = lake.archive.spark
    store = lake.serving
    totals_dir = f"{state_dir}/totals"
    jobs = {
        "traffic-by-hour": LiveMart(TRAFFIC_BY_HOUR, store, totals_dir),
        "upstream-mart": LiveMart(TRAFFIC_BY_UPSTREAM, store, totals_dir),
        "latency": LiveLatency(store),
        "error-alerts": ErrorAlerts(store),
        "quality-monitor": QualityMonitor(
            store,
            clean=BatchLog(spark, f"{state_dir}/clean", REQUEST_SCHEMA),
            quarantine=BatchLog(
                spark, f"{state_dir}/quarantine", QUARANTINED_REQUEST_SCHEMA
            ),
            folder=totals_dir,
        ),
        "ingest": ArchiveIngest(lake.archive, lake.quarantine),
        "error-rate": LiveErrorRate(store, totals_dir),
        "closed-hours": ClosedHours(
            store, BatchLog(spark, f"{state_dir}/late", MESSAGE_SCHEMA), totals_dir
        ),
        "alert-digest": AlertDigest(
            store, BatchLog(spark, f"{state_dir}/alerts", STORED_ALERT_SCHEMA)
        ),
    }
    return jobs[name]


def read_stream_input(name: str, lake: Lakehouse, input_dir: str) -> DataFrame:
    """Read ``input_dir`` as a file stream with the format and schema that the job ``name`` expects."""
    if name in REQUEST_STREAMS and Archive(lake.archive.spark, input_dir).days():
        raise ValueError(
            f"{name} cannot follow an archive, whose rewritten days it would count twice"
        )
    if name in LOG_STREAMS:
        return read_text_stream(lake.archive.spark, input_dir)
    return read_parquet_stream(
        lake.archive.spark,
        input_dir,
        MESSAGE_SCHEMA if name in FEED_STREAMS else REQUEST_SCHEMA,
    )
