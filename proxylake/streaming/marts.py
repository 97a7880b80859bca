"""Marts updated incrementally from a stream of new requests."""

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, when, xxhash64

from proxylake.functions.clock import midnight_of
from proxylake.operators.joins import join_groups
from proxylake.operators.sketches import (
    BUCKET_DISTRIBUTION,
    value_to_bucket,
    estimated_latency_percentiles,
)
from proxylake.plans.marts import (
    LATENCY_PERCENTILES,
    TRAFFIC_BY_HOUR,
    TRAFFIC_BY_UPSTREAM,
    Mart,
)
from proxylake.plans.staging import stage_requests
from proxylake.plans.summary import with_measures
from proxylake.schemas import MEASURE_COLUMNS, REQUEST_SCHEMA
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.stores import TableStore
from proxylake.streaming.replay import replay
from proxylake.streaming.runtime import DoubleBufferedTable, StreamJob
from proxylake.workspace import Workspace

LIVE_LATENCY_TABLE = "live_latency_percentiles"

# Matches the URI of an archive data file. Group 1 is the day partition directory and group 2 is the archive root.
ARCHIVE_FILE_PATTERN = r"\A((.*)/year=[^/]+/month=[^/]+/day=[^/]+)/[^/]+\z"
FILE_VERSION_COLUMNS = ["file", "version"]


def _file_version_columns() -> list[Column]:
    version = xxhash64("_metadata.file_size", "_metadata.file_modification_time")
    return [col("_metadata.file_path").alias("file"), version.alias("version")]


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURE_COLUMNS]


@dataclass(frozen=True)
class LiveMart(StreamJob):
    """Incrementally updates a mart of additive measures as request files arrive, upserting the changed rows.

    Reruns, merges and compaction replace archive files, so ``folder`` stores the contribution of each
    file in a day partition. When such a file is deleted or modified, its contribution is retracted. A fully
    deleted partition is treated as expired and stays counted. Files outside day partitions are treated
    as append-only and tracked as one combined contribution.
    """

    mart: Mart
    store: TableStore
    folder: str

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "created_at",
            "status_code",
            "duration_ms",
            "response_size",
            "upstream",
            *_file_version_columns(),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        spark, key = batch_df.sparkSession, self.mart.key
        with Workspace(spark, "live-mart") as scratch:
            changed_df = scratch.materialize(self._shares(batch_df))
            state_table = DoubleBufferedTable(spark, self.folder, changed_df.schema)
            contributions_df = state_table.before(batch_id).union(changed_df)
            if (files_df := _list_archive_files(contributions_df)) is not None:
                files_df = scratch.materialize(files_df)
                stale_df = scratch.materialize(
                    _find_stale_contributions(contributions_df, files_df)
                )
                recomputed_df = scratch.materialize(
                    self._read_again(
                        files_df.join(stale_df, "file", "semi"), changed_df
                    )
                )
                contributions_df = contributions_df.join(
                    stale_df, "file", "anti"
                ).unionByName(recomputed_df)
                changed_df = reduce(
                    DataFrame.unionByName, [changed_df, stale_df, recomputed_df]
                )
            state_df = state_table.commit(
                contributions_df.groupBy(*FILE_VERSION_COLUMNS, key).agg(
                    *_sum_measures()
                ),
                batch_id,
            )
            changed_keys_df = changed_df.select(key).distinct()
            upserts_df = self.mart.aggregate(
                join_groups(state_df, changed_keys_df, [key], "semi")
            )
            self.store.merge(
                self.mart.name, upserts_df, [key], withdrawn=changed_keys_df
            )

    def _shares(self, requests_df: DataFrame) -> DataFrame:
        keyed_df = with_measures(stage_requests(requests_df)).withColumn(
            self.mart.key, self.mart.key_of()
        )
        contributions_df = keyed_df.groupBy(*FILE_VERSION_COLUMNS, self.mart.key).agg(
            *_sum_measures()
        )
        is_archived = col("file").rlike(ARCHIVE_FILE_PATTERN)
        return contributions_df.withColumns(
            {name: when(is_archived, col(name)) for name in FILE_VERSION_COLUMNS}
        )

    def _read_again(
        self, modified_files_df: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        """Recompute the contributions of files modified in place, which the file stream does not reprocess."""
        if not (paths := [unquote(row.file) for row in modified_files_df.collect()]):
            return template_df.limit(0)
        return self._shares(
            self.transform(
                modified_files_df.sparkSession.read.schema(REQUEST_SCHEMA).parquet(
                    *paths
                )
            )
        )


def _list_archive_files(contributions_df: DataFrame) -> DataFrame | None:
    """List the current file versions of the archives referenced by ``contributions_df``, or None if there are none."""
    roots = (
        contributions_df.dropna(subset="file")
        .select(regexp_extract("file", ARCHIVE_FILE_PATTERN, 2))
        .distinct()
        .collect()
    )
    if not roots:
        return None
    reader = contributions_df.sparkSession.read.option("recursiveFileLookup", True)
    return reader.load([unquote(root) for (root,) in roots], "binaryFile").select(
        *_file_version_columns()
    )


def _find_stale_contributions(
    contributions_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return the contributions of file versions that no longer exist, in day partitions that still have files."""
    day_folder = regexp_extract("file", ARCHIVE_FILE_PATTERN, 1).alias("day_folder")
    unexpired_df = contributions_df.select("*", day_folder).join(
        files_df.select(day_folder).distinct(), "day_folder"
    )
    return unexpired_df.join(files_df, FILE_VERSION_COLUMNS, "anti").select(
        contributions_df.columns
    )


@dataclass(frozen=True)
class LiveLatency(StreamJob):
    """Maintains approximate daily latency percentiles, accurate to 1 percent. State is a count per day and bucket."""

    store: TableStore
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        keys = [
            midnight_of("created_at").alias("day"),
            value_to_bucket("duration_ms").alias("bucket"),
        ]
        return stream_df.groupBy(*keys).agg(count("*").alias("requests"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = [
            F.sum("requests").alias("total_requests"),
            *estimated_latency_percentiles(),
        ]
        self.store.replace(
            LIVE_LATENCY_TABLE,
            BUCKET_DISTRIBUTION.grouped(batch_df, ["day"]).agg(*measures),
        )


def stream_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in ``data_dir`` and return the hourly traffic mart."""
    store = create_scratch_lakehouse(spark).marts
    replay(
        spark,
        data_dir,
        "raw_requests",
        LiveMart(TRAFFIC_BY_HOUR, store, Workspace(spark, "shares").path()),
    )
    return TRAFFIC_BY_HOUR.read(store)


def stream_upstream_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests in ``data_dir`` and return the published upstream mart."""
    serving_store = create_scratch_lakehouse(spark).serving
    replay(
        spark,
        data_dir,
        "requests",
        LiveMart(TRAFFIC_BY_UPSTREAM, serving_store, Workspace(spark, "shares").path()),
    )
    return TRAFFIC_BY_UPSTREAM.read(serving_store)


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests in ``data_dir`` and return the daily latency percentiles."""
    store = create_scratch_lakehouse(spark).marts
    replay(spark, data_dir, "requests", LiveLatency(store))
    return store.read(LIVE_LATENCY_TABLE, LATENCY_PERCENTILES.schema)
