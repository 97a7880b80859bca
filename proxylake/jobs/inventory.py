"""Row and storage statistics for the archive's daily partitions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, lit

from proxylake.functions.clock import date_of, partition_date
from proxylake.operators.joins import join_groups
from proxylake.plans.summary import filter_single_grain
from proxylake.schemas import PARTITION_COLUMNS
from proxylake.sources.archive import Archive, Day
from proxylake.sources.raw import RawArchive
from proxylake.sources.tables import open_archive


def compute_day_totals(
    archive: RawArchive, days: Collection[Day] | None = None
) -> DataFrame:
    """Return ``rows`` and ``response_bytes`` totals by ``day`` for non-empty partitions, including expired ones."""
    raw_df = archive.read(days).select(*PARTITION_COLUMNS, lit(1), "response_size")
    expired_df = filter_single_grain(archive.read_expired(days)).select(
        *PARTITION_COLUMNS, "requests", "response_bytes"
    )
    return (
        expired_df.union(raw_df)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("requests").alias("rows"),
            F.sum("response_bytes").alias("response_bytes"),
        )
        .select(partition_date().alias("day"), "rows", "response_bytes")
    )


def count_rows_by_partition(
    archive: RawArchive, days: Collection[Day] | None = None
) -> dict[Day, int]:
    """Return the row count of each non-empty partition, optionally limited to ``days``. No raw data columns are read."""
    return dict(compute_day_totals(archive, days).select("day", "rows").collect())


def with_stored_totals(days_df: DataFrame, archive: RawArchive) -> DataFrame:
    """Add the archive's current ``rows_after`` and ``response_bytes`` totals to each ``day``."""
    totals_df = compute_day_totals(archive).withColumnRenamed("rows", "rows_after")
    return join_groups(days_df, totals_df, ["day"], "left").fillna(0, "rows_after")


def build_inventory(archive: Archive) -> DataFrame:
    """Return the time range, row counts (total, undated, mispartitioned), file count and size of each non-empty partition."""
    row_stats_df = (
        archive.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            count_if(col("created_at").isNull()).alias("undated_rows"),
            count_if(date_of("created_at") != partition_date()).alias("misfiled_rows"),
        )
    )
    file_stats_df = (
        archive.data_files()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("file_count"), F.sum("length").alias("total_bytes"))
    )
    partition_path = format_string("year=%04d/month=%02d/day=%02d", *PARTITION_COLUMNS)
    inventory_df = row_stats_df.join(file_stats_df, list(PARTITION_COLUMNS))
    return inventory_df.select(partition_path.alias("folder"), "*").drop(
        *PARTITION_COLUMNS
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition inventory of the archive in ``data_dir``."""
    return build_inventory(open_archive(spark, data_dir))
