"""Raw archive storage in an object store, which supports put, list and delete but not directory renames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, format_string

from proxylake.functions.clock import partition_date
from proxylake.intervals import Interval
from proxylake.jobs.extract import extract
from proxylake.schemas import PARTITION_COLUMNS
from proxylake.sources.raw import BUCKET_PREFIX, RawArchive
from proxylake.sources.tables import open_source, read_table
from proxylake.workspace import Workspace


def list_prefixes(archive: RawArchive) -> DataFrame:
    """List each partition's bucket ``prefix`` with its object count and row statistics, including empty partitions."""
    object_counts_df = (
        archive.data_files()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("object_count"))
    )
    metrics = {
        "row_count": count("*"),
        "distinct_ids": count_distinct("id"),
        "response_bytes": F.sum("response_size"),
        "first_created_at": F.min("created_at"),
        "last_created_at": F.max("created_at"),
    }
    stats_df = (
        archive.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    prefix = format_string(
        f"{BUCKET_PREFIX}/year=%04d/month=%02d/day=%02d/", *PARTITION_COLUMNS
    )
    partitions_df = object_counts_df.join(
        stats_df, list(PARTITION_COLUMNS), "left"
    ).fillna(0, ["row_count", "distinct_ids"])
    return partitions_df.select(prefix.alias("prefix"), *metrics, "object_count")


def object_store_archive(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = None,
    days: Sequence[date] = (
        date(2026, 8, 6),
        date(2026, 9, 8),
        date(2026, 7, 28),
        date(2026, 8, 6),
    ),
) -> DataFrame:
    """Load the archive in ``data_dir`` into ``bucket``, extract ``days`` in order, and list the prefixes.

    Uses a scratch directory if no bucket URI is given.
    """
    archive = RawArchive.in_bucket(spark, bucket or Workspace(spark, "bucket").path())
    archive.load(read_table(spark, data_dir, "raw_requests"), partition_date())
    for day in days:
        extract(open_source(spark, data_dir), archive, Interval.of_days(day))
    return list_prefixes(archive)
