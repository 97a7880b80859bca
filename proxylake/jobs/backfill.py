"""Single-pass, multi-day loads from the source: historical backfills and catch-up after downtime."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from proxylake.functions.clock import date_of, partition_date
from proxylake.intervals import Interval, merge_days_into_intervals
from proxylake.jobs.inventory import (
    compute_day_totals,
    count_rows_by_partition,
    with_stored_totals,
)
from proxylake.operators.versions import content_digest
from proxylake.schemas import BIGINT, DATE, REQUEST_COLUMNS, TEXT, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.archive import is_in_days, collect_distinct_days
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.raw import RawArchive
from proxylake.sources.requests import RequestSource
from proxylake.sources.tables import open_source
from proxylake.workspace import materialize


class ArchiveMismatchError(RuntimeError):
    """Raised when newly written partitions do not match the source."""


def compare_days(
    source: RequestSource, archive: RawArchive, first: date, last: date | None = None
) -> DataFrame:
    """Return one row per day, with ``verified`` true if its partition exactly matches the source.

    For expired days, only the row count and total response bytes can be compared.
    """
    interval = Interval.of_days(first, last)
    cutoff = archive.cutoff()
    digest = content_digest(REQUEST_COLUMNS)
    source_stats_df = (
        source.read(interval)
        .groupBy(date_of("created_at").alias("day"))
        .agg(
            count("*").alias("source_rows"),
            F.sum("response_size").alias("due_bytes"),
            digest.alias("source_digest"),
        )
    )
    archive_stats_df = (
        archive.read(interval.days())
        .groupBy(partition_date().alias("day"))
        .agg(
            count("*").alias("archived_rows"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.sum("response_size").alias("response_bytes"),
            F.sum(octet_length("path")).alias("path_bytes"),
            digest.alias("archived_digest"),
        )
    )
    expired_days = [day for day in interval.days() if day < cutoff]
    expired_stats_df = compute_day_totals(archive, expired_days).withColumnRenamed(
        "rows", "archived_rows"
    )
    archive_stats_df = archive_stats_df.unionByName(
        expired_stats_df, allowMissingColumns=True
    )
    counts_match = col("source_rows") == col("archived_rows")
    bytes_match = when(
        is_in_days(col("day"), expired_days),
        col("due_bytes").eqNullSafe(col("response_bytes")),
    )
    content_matches = bytes_match.otherwise(
        col("source_digest").eqNullSafe(col("archived_digest"))
    )
    return (
        create_local_dataframe(
            archive.spark, build_schema(day=DATE), [(day,) for day in interval.days()]
        )
        .join(source_stats_df, "day", "left")
        .join(archive_stats_df, "day", "left")
        .fillna(0, ["source_rows", "archived_rows"])
        .withColumn("verified", counts_match & content_matches)
        .drop("source_digest", "archived_digest", "due_bytes")
    )


def backfill(
    source: RequestSource, archive: RawArchive, first: date, last: date | None = None
) -> DataFrame:
    """Extract ``first`` through ``last`` and return the comparison with the source, raising on a mismatch."""
    interval = Interval.of_days(first, last)
    archive.replace_days(interval.days(), source.read(interval), date_of("created_at"))
    comparison_df = materialize(compare_days(source, archive, first, last))
    mismatched_days = sorted(
        collect_distinct_days(comparison_df.filter(~col("verified")), col("day"))
    )
    if mismatched_days:
        raise ArchiveMismatchError(
            f"the archive differs from the source on {', '.join(map(str, mismatched_days))}"
        )
    return comparison_df


def catch_up(
    source: RequestSource, archive: RawArchive, refresh_latest: int = 3
) -> DataFrame:
    """Load missing partitions and re-extract the latest ones to pick up late-arriving rows.

    Returns each day with the ``action`` taken and its size before and after. Expired days are never re-extracted.
    """
    archive.finish_pending()
    counts_before = count_rows_by_partition(archive)
    archived_days = sorted(filter(None, counts_before), reverse=True)
    actions = dict.fromkeys(source.days(), "filled")
    actions |= dict.fromkeys(archived_days, "kept") | dict.fromkeys(
        archived_days[:refresh_latest], "refreshed"
    )
    actions |= dict.fromkeys(archive.expired_days(), "expired")
    days_to_load = [
        day for day, action in actions.items() if action in ("filled", "refreshed")
    ]
    archive.replace_days(
        days_to_load,
        source.read(*merge_days_into_intervals(days_to_load)),
        date_of("created_at"),
    )

    report_rows = [
        (day, action, counts_before.get(day, 0))
        for day, action in sorted(actions.items())
    ]
    schema = build_schema(day=DATE, action=TEXT, rows_before=BIGINT)
    return with_stored_totals(
        create_local_dataframe(archive.spark, schema, report_rows), archive
    )


def backfill_and_verify(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 7, 27),
    last: date = date(2026, 9, 9),
) -> DataFrame:
    """Backfill a new archive from the source in ``data_dir`` and verify that they match."""
    return backfill(
        open_source(spark, data_dir),
        create_scratch_lakehouse(spark).archive,
        first,
        last,
    )


def catch_up_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a copy of the archive in ``data_dir`` up to date with its source."""
    return catch_up(
        open_source(spark, data_dir),
        create_scratch_lakehouse(spark, archive_from=data_dir).archive,
    )
