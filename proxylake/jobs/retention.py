"""Expire old raw partitions, retaining summaries from which the marts can be rebuilt exactly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylake.operators.joins import join_groups
from proxylake.operators.percentiles import REPORTED_PERCENTILES
from proxylake.plans.marts import ERROR_RATE, read_daily_metrics, write_marts
from proxylake.plans.staging import stage_requests
from proxylake.plans.summary import merge_summaries, summarise
from proxylake.sources.archive import get_partition_dir
from proxylake.sources.lakehouse import Lakehouse
from proxylake.sources.tables import copy_to_archive
from proxylake.workspace import Workspace


def expire(lake: Lakehouse, cutoff: date) -> list[date]:
    """Summarise partitions before ``cutoff`` and return the dates whose directories are safe to delete.

    Deletion is left to the archive's owner, e.g. through an object store lifecycle rule.
    Expired partitions are never read again, so a partially deleted one is harmless.
    """
    lake.archive.expire(cutoff)
    return [day for day in lake.archive.with_lingering_days().days() if day < cutoff]


def read_full_history_summary(lake: Lakehouse) -> DataFrame:
    """Return the combined summary of all partitions, including expired ones."""
    return merge_summaries(
        summarise(stage_requests(lake.archive.read())), lake.archive.read_expired()
    )


def rebuild_daily_metrics(lake: Lakehouse) -> DataFrame:
    """Rebuild the marts and return their daily metrics with an ``expired_requests`` count."""
    write_marts(read_full_history_summary(lake), lake.marts)
    expired_df = ERROR_RATE.inputs(lake.archive.read_expired())
    expired_counts_df = expired_df.groupBy("day").agg(
        F.sum("requests").alias("expired_requests")
    )
    return join_groups(
        read_daily_metrics(lake.marts), expired_counts_df, ["day"], "left"
    ).fillna(0, "expired_requests")


def create_expired_copy(spark: SparkSession, data_dir: str, cutoff: date) -> Lakehouse:
    """Copy the archive in ``data_dir`` to a scratch lakehouse, then expire and delete partitions before ``cutoff``."""
    workspace = Workspace(spark, "retention")
    lake = Lakehouse.under(spark, workspace.path())
    copy_to_archive(spark, data_dir, lake.archive.root)
    for day in expire(lake, cutoff):
        workspace.remove("archive", get_partition_dir(day))
    return lake


def retention_rollup(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 8, 27)
) -> DataFrame:
    """Expire partitions before ``cutoff`` in a copy of the archive and rebuild the marts without their raw rows."""
    return rebuild_daily_metrics(create_expired_copy(spark, data_dir, cutoff)).select(
        "day",
        "total_requests",
        "expired_requests",
        "error_requests",
        "total_response_bytes",
        *REPORTED_PERCENTILES
    )
