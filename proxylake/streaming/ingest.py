"""Streaming ingestion of the change feed, as an alternative to the daily extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from proxylake.jobs.upsert import (
    is_for_expired_day,
    quarantine_messages,
    assign_event_date_partition,
)
from proxylake.operators.versions import get_latest_records
from proxylake.schemas import PARTITION_COLUMNS, REQUEST_COLUMNS
from proxylake.sources.archive import collect_file_paths
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.raw import RawArchive
from proxylake.sources.stores import TableStore
from proxylake.streaming.replay import replay
from proxylake.streaming.runtime import StreamJob
from proxylake.workspace import Workspace


@dataclass(frozen=True)
class ArchiveIngest(StreamJob):
    """Upserts the latest version of each request into the archive. Messages for expired days go to ``quarantine``.

    The archive is the only state: each row stores its ``feed_seq``. A message is applied only if it is
    newer, so duplicates, out-of-order messages and replayed batches cause no rewrites. An insert only
    writes to a new file, while an update also rewrites the file that holds the previous version.
    """

    archive: RawArchive
    quarantine: TableStore

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        archive = self.archive.with_origins()
        archive.finish_pending()
        with Workspace(archive.spark, "ingest") as scratch:
            latest_df = scratch.materialize(
                get_latest_records(batch_df, "id", "feed_seq")
            )
            is_expired = is_for_expired_day(archive)
            if not latest_df.filter(is_expired).isEmpty():
                quarantine_messages(latest_df.filter(is_expired), self.quarantine)
            incoming_df = latest_df.filter(~is_expired)
            existing_df = archive.locate_id_range(incoming_df).select(
                "id", col("feed_seq").alias("held_seq"), "file"
            )
            is_up_to_date = coalesce(col("held_seq") >= col("feed_seq"), lit(False))
            matched_df = scratch.materialize(
                existing_df.join(incoming_df, "id").select(
                    "id", "file", is_up_to_date.alias("up_to_date")
                )
            )
            upserts_df = incoming_df.join(matched_df.filter("up_to_date"), "id", "anti")
            stale_df = matched_df.filter("NOT up_to_date")
            files_to_rewrite = collect_file_paths(stale_df)
            unchanged_df = archive.read_files(files_to_rewrite).join(
                stale_df, "id", "anti"
            )
            archive.patch(
                files_to_rewrite,
                unchanged_df,
                assign_event_date_partition(upserts_df, archive),
            )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed in ``data_dir`` into an empty archive and return the archived rows."""
    lake = create_scratch_lakehouse(spark)
    replay(
        spark, data_dir, "request_feed", ArchiveIngest(lake.archive, lake.quarantine)
    )
    return (
        lake.archive.with_origins()
        .read()
        .select(*REQUEST_COLUMNS, "feed_seq", *PARTITION_COLUMNS)
    )
