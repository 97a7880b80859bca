"""Staging layer: a one-to-one view of the raw archive with columns renamed for analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from proxylake.intervals import Interval
from proxylake.operators.idsets import find_duplicate_keys
from proxylake.operators.joins import skew_aware_left_join
from proxylake.schemas import PARTITION_COLUMNS, REQUEST_COLUMNS
from proxylake.sources.archive import Archive
from proxylake.sources.tables import open_archive, read_table
from proxylake.workspace import materialize

STAGING_VIEW = "stg_requests"

# Maps raw request column names to their staging names.
STAGING_COLUMN_RENAMES = {
    "id": "request_id",
    "method": "http_method",
    "path": "request_path",
    "created_at": "requested_at",
}


def stage_requests(rows: DataFrame) -> DataFrame:
    """Rename the request columns and drop the partition columns. All rows and values are preserved."""
    return rows.drop(*PARTITION_COLUMNS).withColumnsRenamed(STAGING_COLUMN_RENAMES)


def create_staging_view(archive: Archive) -> DataFrame:
    """Register the archive's current contents as the temporary view ``stg_requests``."""
    staged_df = stage_requests(archive.read())
    staged_df.createOrReplaceTempView(STAGING_VIEW)
    return staged_df


def read_range(archive: Archive, interval: Interval) -> DataFrame:
    """Return the staged requests in a time range, scanning only the daily partitions that overlap it."""
    return stage_requests(
        archive.read(interval.days()).filter(interval.contains("created_at"))
    )


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """Stage the latest row for each id, with the id's row count in ``copies``. Null ids are dropped.

    Ties are broken by the greatest values of the remaining columns in schema order, so the result
    does not depend on partitioning or row order. Duplicates are detected from the id column alone,
    and only their rows are sorted.
    """
    sort_cols = [
        "created_at",
        *(name for name in REQUEST_COLUMNS if name not in ("id", "created_at")),
    ]
    non_null_df = rows.dropna(subset="id").select(*REQUEST_COLUMNS)
    flagged_df = skew_aware_left_join(
        non_null_df, materialize(find_duplicate_keys(non_null_df, "id")), "id"
    )
    unique_df = flagged_df.filter(col("count").isNull()).select(
        *REQUEST_COLUMNS, lit(1)
    )
    latest_df = (
        flagged_df.dropna(subset="count")
        .groupBy("id")
        .agg(F.max(struct(*sort_cols)).alias("kept"), count("*").alias("copies"))
    )
    return stage_requests(
        latest_df.select("id", "kept.*", "copies")
        .select(*REQUEST_COLUMNS, "copies")
        .union(unique_df)
    )


def stg_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the staging view over the archive in ``data_dir``."""
    return create_staging_view(open_archive(spark, data_dir))


def archive_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 8, 27, 12),
    end: datetime = datetime(2026, 9, 2),
) -> DataFrame:
    """Return the staged requests between ``start`` and ``end`` from the archive in ``data_dir``."""
    return read_range(open_archive(spark, data_dir), Interval(start, end))


def dedup_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged requests by id, so that duplicates do not inflate the marts."""
    return one_row_per_id(read_table(spark, data_dir, "raw_requests"))
