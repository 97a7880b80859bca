"""Parquet tables partitioned by day as ``year=YYYY/month=MM/day=DD``."""

import json
import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from hashlib import sha1
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lpad,
    month,
    spark_partition_id,
    year,
)
from pyspark.sql.types import StructType, TimestampType

from proxylake.functions.clock import partition_date
from proxylake.schemas import (
    BIGINT,
    PARTITION_SCHEMA,
    PARTITION_COLUMNS,
    REQUEST_SCHEMA,
    SUMMARY_SCHEMA,
    TEXT,
    build_schema,
)
from proxylake.session import run_concurrently, create_local_dataframe
from proxylake.sources import files
from proxylake.workspace import Workspace

# A partition is identified by its date; None is the null partition, which holds rows without a date.
Day = date | None

# Maximum number of adjacent input tasks whose rows for a given day are grouped into one write shard.
INPUTS_PER_WRITER = 16

# Physical location of a row: the URI of its data file and its row index within that file.
ROW_LOCATION_SCHEMA = build_schema(file=TEXT, row_in_file=BIGINT)

_NULL_PARTITION_DIR = "/".join(
    f"{name}=__HIVE_DEFAULT_PARTITION__" for name in PARTITION_COLUMNS
)
_PARTITION_DIR_PATTERN = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)$")
_PARTITION_DAY_COLUMN = "_filed_under"
_SHARD_COLUMN = "_share"
_DATA_FILE_SCHEMA = build_schema(
    PARTITION_SCHEMA, path=TEXT, modificationTime=TimestampType(), length=BIGINT
)


class IncompleteRewriteError(RuntimeError):
    """Raised when a multi-file rewrite was interrupted, so rows may be missing or duplicated."""


def get_partition_dir(day: Day) -> str:
    """Return the partition directory for ``day``, relative to the archive root."""
    return (
        f"year={day.year:04}/month={day.month:02}/day={day.day:02}"
        if day
        else _NULL_PARTITION_DIR
    )


def collect_distinct_days(df: DataFrame, day_col: Column) -> list[Day]:
    """Collect the distinct values of a date expression. Dates are low-cardinality, so the result is small."""
    return [row[0] for row in df.select(day_col).distinct().collect()]


def collect_file_paths(located: DataFrame) -> list[str]:
    """Return the sorted, distinct URIs of the data files that contain the ``located`` rows."""
    return sorted(file for (file,) in located.select("file").distinct().collect())


def is_in_days(day_col: Column, days: Collection[Day]) -> Column:
    """Return a null-safe predicate for ``day_col`` being in ``days``, where null matches None."""
    is_listed = coalesce(day_col.isin([day for day in days if day]), lit(False))
    return is_listed | day_col.isNull() if None in days else is_listed


@dataclass
class WriteAheadLog:
    """A write-ahead log (WAL) that stages a change in full before any of it is applied.

    ``folder`` holds the replacement rows for ``days`` and the staged files that ``moves`` maps to target paths.
    """

    folder: Workspace
    days: list[Day] = field(default_factory=list)
    moves: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Archive:
    """A day-partitioned table that supports partition overwrites and file-level rewrites. Single writer only.

    A task or source failure leaves all partitions unchanged: Spark stages new partitions in a hidden directory
    and renames them on job commit. Object stores cannot rename directories, so when ``renames_folders`` is
    false, partitions are staged in a write-ahead log and then written directly to their own directories.
    """

    spark: SparkSession
    root: str
    schema: StructType = field(default_factory=lambda: REQUEST_SCHEMA)
    order: tuple[str, ...] = ("created_at",)
    max_rows_per_file: int = 5_000_000
    renames_folders: bool = True

    def folder(self, day: Day) -> str:
        return f"{self.root}/{get_partition_dir(day)}"

    def days(self) -> list[date]:
        """List the dates that have a partition directory (a key prefix in an object store), even an empty one."""
        partition_dirs = files.glob_paths(
            self.spark, f"{self.root}/year=*/month=*/day=*"
        )
        matches = (_PARTITION_DIR_PATTERN.search(path) for path in partition_dirs)
        return sorted(date(*map(int, match.groups())) for match in matches if match)

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read rows with their partition columns. If ``days`` is given, only those partitions are listed and read."""
        return self._scan(self._folders(days), located=False)

    def locate(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Like ``read``, but include the ``ROW_LOCATION_SCHEMA`` columns."""
        return self._scan(self._folders(days), located=True)

    def read_files(self, uris: Iterable[str]) -> DataFrame:
        """Read the given data files, including the row location columns."""
        return self._scan([unquote(uri) for uri in uris], located=True)

    def data_files(self) -> DataFrame:
        """List each data file's ``path``, ``modificationTime``, ``length`` and partition without opening it."""
        if not (paths := self._folders(None)):
            return create_local_dataframe(self.spark, _DATA_FILE_SCHEMA)
        # Spark sizes tasks by file size, so coalesce to avoid one task per file.
        files_df = self.spark.read.load(paths, "binaryFile", basePath=self.root).to(
            _DATA_FILE_SCHEMA
        )
        return files_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def load(self, df: DataFrame, partition_day: Column) -> None:
        """Overwrite only the partitions that have rows in ``df``.

        Large partitions are sharded across write tasks. Spark then splits or coalesces the shards so
        that file sizes are close to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
        """
        self.finish_pending()
        if self.renames_folders:
            self._write(df, partition_day)
        else:
            self.replace_days(
                collect_distinct_days(df, partition_day), df, partition_day
            )

    def replace_day(self, day: date, df: DataFrame) -> None:
        self.replace_days([day], df, lit(day))

    def replace_days(
        self, days: Collection[Day], df: DataFrame, partition_day: Column
    ) -> None:
        """Overwrite each partition in ``days`` with its rows from ``df``, truncating it if there are none."""
        self.finish_pending()
        if not days:
            return
        old_files = self._a_file_of_each(days)
        if self.renames_folders or not any(old_files.values()):
            self._write(df.filter(is_in_days(partition_day, days)), partition_day)
            self._empty_the_unwritten(old_files)
        else:
            with self.journal() as wal:
                self.stage_days(wal, days, df, partition_day)

    def patch(
        self,
        uris: Collection[str],
        retained_df: DataFrame,
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Rewrite each data file in ``uris`` with its rows from ``retained_df``, and append ``inserts_df`` as new files.

        Inserts are partitioned by their ``filed_under`` column. Each row is written once, and no other file is touched.
        """
        with self.journal() as wal:
            if uris:
                self._stage_versions(wal, uris, retained_df)
            if inserts_df is not None:
                self.stage_additions(wal, inserts_df, col("filed_under"))

    @contextmanager
    def journal(self) -> Iterator[WriteAheadLog]:
        """Yield a write-ahead log for staging changes, and apply them on successful exit.

        Files and partitions are not updated atomically, so an interruption could lose the only copy of some
        rows. The log lets ``finish_pending`` complete the change; reads fail until it does.
        """
        self._refuse_pending()
        wal = WriteAheadLog(Workspace(self.spark, "_rewrite", parent=self.root))
        try:
            yield wal
        except Exception:
            wal.folder.remove()
            raise
        days = [day and day.isoformat() for day in wal.days]
        manifest = {"days": days, "moves": wal.moves, "schema": self.schema.jsonValue()}
        files.write_marker(
            self.spark, wal.folder.path("pending.json"), json.dumps(manifest)
        )
        self._apply(wal.folder.path())
        wal.folder.remove()

    def stage_days(
        self,
        wal: WriteAheadLog,
        days: Collection[Day],
        df: DataFrame,
        partition_day: Column,
    ) -> None:
        """Stage an overwrite of the ``days`` partitions in ``wal``. ``df`` may read from those same partitions."""
        if days:
            sorted_df = self._arranged(
                df.filter(is_in_days(partition_day, days)), partition_day, share=lit(0)
            )
            self._writer(sorted_df).parquet(wal.folder.path("rows"))
            wal.days.extend(days)

    def stage_additions(
        self, wal: WriteAheadLog, df: DataFrame, partition_day: Column
    ) -> None:
        """Stage ``df`` as new data files. ``wal`` may belong to another archive on the same file system."""
        staging_dir = wal.folder.path("added")
        self._writer(self._arranged(df, partition_day)).parquet(staging_dir)
        for file in files.glob_paths(
            self.spark, f"{staging_dir}/year=*/month=*/day=*/*.parquet"
        ):
            wal.moves[file] = f"{self.root}/{file.rpartition('/added/')[2]}"

    def finish_pending(self) -> None:
        """Replay any write-ahead log that an earlier run did not finish applying."""
        for wal_dir in self._pending():
            self._apply(wal_dir)

    def leftovers(self) -> list[str]:
        """List staging directories orphaned by interrupted runs. Readers ignore them, and the owner may delete them."""
        staging_dirs = files.glob_paths(
            self.spark, f"{self.root}/{{_rewrite-,.spark-staging-}}*"
        )
        return sorted(set(staging_dirs) - set(self._pending()))

    def leftover_days(self) -> list["Archive"]:
        """Return the staged partition copies left in write-ahead logs that a later run replayed."""
        applied_markers = files.glob_paths(
            self.spark, f"{self.root}/_rewrite-*/applied.json"
        )
        return [
            Archive(self.spark, marker.replace("/applied.json", "/rows"), self.schema)
            for marker in applied_markers
        ]

    def _pending(self) -> list[str]:
        pending_markers = files.glob_paths(
            self.spark, f"{self.root}/_rewrite-*/pending.json"
        )
        return [marker.removesuffix("/pending.json") for marker in pending_markers]

    def _refuse_pending(self) -> None:
        if self._pending():
            raise IncompleteRewriteError(
                f"{self.root} has an unfinished rewrite; any job that writes to it completes that"
            )

    def _folders(self, days: Iterable[Day] | None) -> list[str]:
        self._refuse_pending()
        paths = [self.root] if days is None else [self.folder(day) for day in set(days)]
        return [path for path in paths if files.exists(self.spark, path)]

    def _scan(self, paths: list[str], located: bool) -> DataFrame:
        schema = build_schema(self.schema, PARTITION_SCHEMA)
        if not paths:
            return create_local_dataframe(
                self.spark,
                build_schema(schema, ROW_LOCATION_SCHEMA) if located else schema,
            )
        df = self.spark.read.load(paths, "parquet", schema, basePath=self.root)
        location_cols = col("_metadata.file_path").alias("file"), col(
            "_metadata.row_index"
        ).alias("row_in_file")
        return df.select("*", *location_cols) if located else df

    def _stage_versions(
        self, wal: WriteAheadLog, uris: Collection[str], retained_df: DataFrame
    ) -> None:
        """Stage a replacement for each file. Its row count is bounded by the original's, so one task writes it."""
        staging_dir = wal.folder.path("kept")
        by_file_df = retained_df.select(
            *self._typed_columns(), F.sha1("file").alias("of")
        ).repartition("of")
        by_file_df.sortWithinPartitions("of", *self.order).write.options(
            maxRecordsPerFile=0
        ).parquet(staging_dir, None, "of")

        def register_move(uri: str) -> None:
            replacement_dir = f"{staging_dir}/of={sha1(uri.encode()).hexdigest()}"
            if not files.exists(self.spark, replacement_dir):
                self._write_empty(replacement_dir)
            wal.moves[files.find_first_data_file(self.spark, replacement_dir)] = (
                unquote(uri)
            )

        run_concurrently(self.spark, uris, register_move)

    def _apply(self, wal_dir: str) -> None:
        manifest = json.loads(files.read_marker(self.spark, f"{wal_dir}/pending.json"))
        if days := [day and date.fromisoformat(day) for day in manifest["days"]]:
            schema = StructType.fromJson(manifest["schema"])
            replace(self, schema=schema)._take_days(
                days, Archive(self.spark, f"{wal_dir}/rows", schema)
            )
        pending_moves = [
            move
            for move in manifest["moves"].items()
            if files.exists(self.spark, move[0])
        ]
        run_concurrently(
            self.spark, pending_moves, lambda move: files.install(self.spark, *move)
        )
        files.move(self.spark, f"{wal_dir}/pending.json", f"{wal_dir}/applied.json")

    def _take_days(self, days: Collection[Day], staged_archive: "Archive") -> None:
        """Overwrite ``days`` from ``staged_archive``. It is already partitioned, so no shuffle is needed."""

        def overwrite_partition(day: Day) -> None:
            df = (
                staged_archive.read([day])
                .select(self.schema.names)
                .sortWithinPartitions(*self.order)
            )
            df.write.options(maxRecordsPerFile=self.max_rows_per_file).parquet(
                self.folder(day), "overwrite"
            )

        if self.renames_folders:
            old_files = self._a_file_of_each(days)
            self._commit(
                self._in_order(
                    staged_archive.read().withColumn(
                        _PARTITION_DAY_COLUMN, partition_date()
                    )
                )
            )
            self._empty_the_unwritten(old_files)
        else:
            run_concurrently(self.spark, days, overwrite_partition)

    def _a_file_of_each(self, days: Iterable[Day]) -> dict[Day, str | None]:
        return {
            day: files.find_first_data_file(self.spark, self.folder(day))
            for day in days
        }

    def _empty_the_unwritten(self, old_files: dict[Day, str | None]) -> None:
        """Truncate the partitions that received no rows, since dynamic partition overwrite skips them."""

        def was_written(day: Day) -> bool:
            if old_files[day]:
                return not files.exists(self.spark, old_files[day])
            return files.find_first_data_file(self.spark, self.folder(day)) is not None

        run_concurrently(
            self.spark,
            [self.folder(day) for day in old_files if not was_written(day)],
            self._write_empty,
        )

    def _write_empty(self, path: str) -> None:
        create_local_dataframe(self.spark, self.schema).write.parquet(
            path, mode="overwrite"
        )

    def _write(self, df: DataFrame, partition_day: Column) -> None:
        self._commit(self._arranged(df, partition_day))

    def _commit(self, sorted_df: DataFrame) -> None:
        """Write complete partitions. When ``renames_folders`` is false this appends, so they must be new."""
        writer = self._writer(sorted_df).options(partitionOverwriteMode="dynamic")
        writer.parquet(
            self.root, mode="overwrite" if self.renames_folders else "append"
        )

    def _writer(self, sorted_df: DataFrame) -> DataFrameWriter:
        return sorted_df.write.partitionBy(*PARTITION_COLUMNS).options(
            maxRecordsPerFile=self.max_rows_per_file
        )

    def _arranged(
        self, df: DataFrame, partition_day: Column, share: Column | None = None
    ) -> DataFrame:
        """Prepare ``df`` for writing: rebalance by day and shard key (``share``), then sort within partitions."""
        share = (
            floor(spark_partition_id() / INPUTS_PER_WRITER) if share is None else share
        )
        keyed_df = df.select(
            *self._typed_columns(),
            partition_day.alias(_PARTITION_DAY_COLUMN),
            share.alias(_SHARD_COLUMN),
        )
        return self._in_order(
            keyed_df.hint("rebalance", _PARTITION_DAY_COLUMN, _SHARD_COLUMN)
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        partition_cols = [
            lpad(extract_part(_PARTITION_DAY_COLUMN).cast(TEXT), width, "0").alias(name)
            for name, extract_part, width in (
                ("year", year, 4),
                ("month", month, 2),
                ("day", F.day, 2),
            )
        ]
        return df.select(*self.schema.names, *partition_cols).sortWithinPartitions(
            *PARTITION_COLUMNS, *self.order
        )

    def _typed_columns(self) -> list[Column]:
        return [col(column.name).cast(column.dataType) for column in self.schema]


def open_summary_archive(spark: SparkSession, root: str) -> Archive:
    """Return an archive of summaries, each partitioned by the same day as its source partition."""
    return Archive(spark, root, SUMMARY_SCHEMA, order=("grain", "requested_at"))
