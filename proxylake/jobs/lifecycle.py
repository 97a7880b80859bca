"""Simulate an archive's lifecycle by running the maintenance jobs on it in sequence."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from proxylake.intervals import Interval
from proxylake.jobs.backfill import catch_up
from proxylake.jobs.extract import extract
from proxylake.jobs.retention import create_expired_copy, rebuild_daily_metrics
from proxylake.jobs.upkeep import compact
from proxylake.jobs.upsert import merge_feed
from proxylake.sources.lakehouse import Lakehouse
from proxylake.sources.tables import open_source, read_table
from proxylake.workspace import materialize

REPORT_COLUMNS = (
    "day",
    "total_requests",
    "expired_requests",
    "error_requests",
    "p95_duration_ms",
)


def _snapshot_stage_metrics(stage: str, lake: Lakehouse) -> DataFrame:
    return materialize(
        rebuild_daily_metrics(lake).select(lit(stage).alias("stage"), *REPORT_COLUMNS)
    )


def archive_lifecycle(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 8, 27),
    rerun: date = date(2026, 8, 18),
) -> DataFrame:
    """Expire, re-extract, backfill, upsert and compact a copy of the archive, returning daily metrics after each stage."""
    source = open_source(spark, data_dir)
    lake = create_expired_copy(spark, data_dir, cutoff)
    snapshots = [_snapshot_stage_metrics("expire", lake)]
    jobs_by_stage = {
        "rerun": partial(extract, source, lake.archive, Interval.of_days(rerun)),
        "fill": partial(catch_up, source, lake.archive, refresh_latest=0),
        "merge": partial(merge_feed, lake, read_table(spark, data_dir, "request_feed")),
        "compact": partial(compact, lake.archive),
    }
    for stage, job in jobs_by_stage.items():
        job()
        snapshots.append(_snapshot_stage_metrics(stage, lake))
    return reduce(DataFrame.union, snapshots)
