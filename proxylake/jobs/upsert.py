"""Upsert late-arriving and corrected requests into the archive by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from proxylake.functions.clock import date_of
from proxylake.operators.idsets import intersect_bitmaps, build_id_bitmaps, exclude_ids
from proxylake.operators.versions import get_latest_records
from proxylake.schemas import TABLE_SCHEMAS
from proxylake.sources.archive import Archive, collect_file_paths
from proxylake.sources.lakehouse import Lakehouse, create_scratch_lakehouse
from proxylake.sources.raw import RawArchive
from proxylake.sources.stores import TableStore
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace

DEAD_LETTER_TABLE = "unfiled_feed_messages"


def assign_event_date_partition(df: DataFrame, archive: Archive) -> DataFrame:
    """Conform ``df`` to the archive schema and set the target partition, ``filed_under``, to the ``created_at`` date."""
    return df.to(archive.schema).withColumn("filed_under", date_of("created_at"))


def is_for_expired_day(archive: RawArchive) -> Column:
    """Return a non-null predicate for messages in expired partitions, whose summaries have no ids to match on."""
    return coalesce(
        date_of("created_at") < lit(archive.cutoff().isoformat()).cast("date"),
        lit(False),
    )


def quarantine_messages(messages_df: DataFrame, quarantine: TableStore) -> None:
    """Merge messages that cannot be applied into the dead-letter table, keyed on ``feed_seq`` to avoid duplicates."""
    quarantine.merge(
        DEAD_LETTER_TABLE,
        messages_df.select(TABLE_SCHEMAS["request_feed"].names),
        ["feed_seq"],
    )


def merge_feed(lake: Lakehouse, feed: DataFrame) -> None:
    """Put the newest message of each id in place of all its archived rows.

    The messages go to new files, and only the files that lose a row are written again. A newest message
    without a time, or for an expired day, cannot be filed. It is set aside and changes nothing.
    """
    archive = lake.archive.with_origins()
    archive.finish_pending()
    with Workspace(feed.sparkSession, "upsert") as scratch:
        latest_df = scratch.materialize(get_latest_records(feed, "id", "feed_seq"))
        is_rejected = col("created_at").isNull() | is_for_expired_day(archive)
        quarantine_messages(latest_df.filter(is_rejected), lake.quarantine)

        updates_df = latest_df.filter(~is_rejected)
        file_bitmaps_df = build_id_bitmaps(archive.locate_id_range(updates_df), "file")
        affected_files = collect_file_paths(
            intersect_bitmaps(file_bitmaps_df, build_id_bitmaps(updates_df)).filter(
                "shared != 0"
            )
        )
        unchanged_df = exclude_ids(
            archive.read_files(affected_files), updates_df, scratch
        )
        archive.patch(
            affected_files,
            unchanged_df,
            assign_event_date_partition(updates_df, archive),
        )


def upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in ``data_dir`` into a copy of its archive and return the resulting archive."""
    lake = create_scratch_lakehouse(spark, archive_from=data_dir)
    merge_feed(lake, read_table(spark, data_dir, "request_feed"))
    return lake.archive.read()
