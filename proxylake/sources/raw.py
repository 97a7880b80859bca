"""The raw request archive, where partitions older than the retention cutoff are kept only as summaries."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from proxylake.functions.clock import partition_date
from proxylake.plans.staging import stage_requests
from proxylake.plans.summary import filter_single_grain, summarise
from proxylake.quality.grading import grade_expiring_rows
from proxylake.schemas import (
    GRADE_SCHEMA,
    ORIGIN_SCHEMA,
    REQUEST_SCHEMA,
    REQUEST_COLUMNS,
    SUMMARY_SCHEMA,
    build_schema,
)
from proxylake.sources import files
from proxylake.sources.archive import (
    Archive,
    Day,
    is_in_days,
    collect_distinct_days,
    open_summary_archive,
)
from proxylake.workspace import Workspace

# Key prefix of the archive within a bucket.
BUCKET_PREFIX = "raw/requests"
# Name prefix of the empty marker file stored with the summaries. The suffix is the first unexpired day.
_CUTOFF_MARKER_PREFIX = "_before-"


@dataclass(frozen=True)
class RawArchive(Archive):
    """An archive with a retention ``cutoff``. Rows in earlier partitions are summarised, even if they arrive late.

    All jobs write through this class, so none can write rows that the marts would miss or reintroduce client
    details for an expired day. Expired partitions are hidden from readers but may remain in storage until the
    owner deletes them. Summaries are stored in ``expired_root`` if set, otherwise under the archive root.
    """

    expired_root: str | None = None

    @classmethod
    def in_bucket(
        cls, spark: SparkSession, bucket_uri: str, expired_root: str | None = None
    ) -> "RawArchive":
        """Return the archive in the object store bucket at ``bucket_uri``, with directory renames disabled."""
        return cls(
            spark,
            f"{bucket_uri.rstrip('/')}/{BUCKET_PREFIX}",
            renames_folders=False,
            expired_root=expired_root,
        )

    @property
    def summaries(self) -> Archive:
        summary_archive = open_summary_archive(
            self.spark, self.expired_root or f"{self.root}/_expired"
        )
        return replace(
            summary_archive,
            schema=build_schema(SUMMARY_SCHEMA, GRADE_SCHEMA),
            renames_folders=self.renames_folders,
        )

    def with_origins(self) -> "RawArchive":
        """Return the archive with its ``ORIGIN_SCHEMA`` columns, which readers skip but rewrites must preserve."""
        return replace(self, schema=build_schema(REQUEST_SCHEMA, ORIGIN_SCHEMA))

    def with_lingering_days(self) -> Archive:
        """Return a view of all partitions in storage, including expired ones."""
        return Archive(
            self.spark,
            self.root,
            self.schema,
            self.order,
            self.max_rows_per_file,
            self.renames_folders,
        )

    def cutoff(self) -> date:
        """Return the first day that has not expired."""
        markers = files.glob_paths(
            self.spark, f"{self.summaries.root}/{_CUTOFF_MARKER_PREFIX}*"
        )
        return max(
            (
                date.fromisoformat(marker.rpartition(_CUTOFF_MARKER_PREFIX)[2])
                for marker in markers
            ),
            default=date.min,
        )

    def expired_days(self) -> list[date]:
        return self._split(self.summaries.days())[0]

    def read_expired(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the quality-graded summaries of expired partitions, optionally limited to ``days``."""
        return self.summaries.read(
            self.expired_days() if days is None else self._split(days)[0]
        )

    def size_of(self, day: date) -> int:
        """Return the row count of the ``day`` partition, using its summary if it has expired."""
        if day >= self.cutoff():
            return self.read([day]).count()
        return (
            filter_single_grain(self.read_expired([day]))
            .agg(F.sum("requests"))
            .first()[0]
            or 0
        )

    def locate_id_range(self, df: DataFrame) -> DataFrame:
        """Read the rows whose id is between the minimum and maximum id in ``df``, with row location columns.

        The range predicate is pushed down to the scan, so Parquet statistics skip files outside it.
        """
        min_id, max_id = df.agg(F.min("id"), F.max("id")).first()
        return self.locate().filter(col("id").between(min_id, max_id))

    def expire(self, cutoff: date) -> None:
        """Summarise the partitions before ``cutoff``, and only then advance the cutoff. It never moves backwards."""
        self.finish_pending()
        if cutoff <= self.cutoff():
            return
        if expiring_days := [day for day in self.days() if day < cutoff]:
            with Workspace(self.spark, "expiry") as workspace:
                requests_df = _select_with_partition_day(self.read())
                is_expiring = is_in_days(col("partition_day"), expiring_days)
                summary_df = _build_graded_summary(
                    requests_df.filter(is_expiring),
                    requests_df.filter(~is_expiring),
                    workspace,
                )
                self.summaries.replace_days(
                    expiring_days, summary_df, col("partition_day")
                )
        files.write_text(
            self.spark, f"{self.summaries.root}/{_CUTOFF_MARKER_PREFIX}{cutoff}"
        )

    def days(self) -> list[date]:
        return self._split(super().days())[1]

    def load(self, df: DataFrame, partition_day: Column) -> None:
        if self.cutoff() == date.min:
            super().load(df, partition_day)
        else:
            self.replace_days(
                collect_distinct_days(df, partition_day), df, partition_day
            )

    def replace_days(
        self, days: Collection[Day], df: DataFrame, partition_day: Column
    ) -> None:
        """Overwrite each partition in ``days`` with its rows from ``df``, or with their summary if it has expired."""
        expired_days, retained_days = self._split(days)
        if not expired_days:
            super().replace_days(retained_days, df, partition_day)
            return
        self.finish_pending()
        with Workspace(self.spark, "expiry") as workspace:
            materialized_df, summary_df = self._summarise_expired(
                days, df, partition_day, self._filed_outside(days), workspace
            )
            self.summaries.replace_days(expired_days, summary_df, col("partition_day"))
            super().replace_days(retained_days, materialized_df, col("partition_day"))

    def refile(
        self,
        days: Collection[Day],
        get_rows_for_days: Callable[[list[Day]], DataFrame],
        partition_day: Column,
    ) -> None:
        """Redistribute all rows in ``days`` among those partitions, using a single write-ahead log.

        ``get_rows_for_days`` returns the rows assigned to a subset of ``days``. Rows assigned to an expired
        day are appended to its summary.
        """
        expired_days, retained_days = self._split(days)
        with Workspace(self.spark, "expiry") as workspace, self.journal() as wal:
            self.stage_days(
                wal, retained_days, get_rows_for_days(retained_days), partition_day
            )
            if expired_days:
                staged_df = Archive(self.spark, wal.folder.path("rows")).read()
                other_days_df = self._filed_outside(days).union(
                    _select_with_partition_day(staged_df)
                )
                _, summary_df = self._summarise_expired(
                    expired_days,
                    get_rows_for_days(expired_days),
                    partition_day,
                    other_days_df,
                    workspace,
                )
                self.summaries.stage_additions(wal, summary_df, col("partition_day"))

    def finish_pending(self) -> None:
        self.summaries.finish_pending()
        super().finish_pending()

    def _split(self, days: Iterable[Day]) -> tuple[list[date], list[Day]]:
        """Split ``days`` into expired and retained days."""
        days, cutoff = list(days), self.cutoff()
        return [day for day in days if day and day < cutoff], [
            day for day in days if not day or day >= cutoff
        ]

    def _folders(self, days: Iterable[Day] | None) -> list[str]:
        if days is None and self.cutoff() == date.min:
            return super()._folders(None)
        return super()._folders(
            [None, *self.days()] if days is None else self._split(days)[1]
        )

    def _filed_outside(self, days: Collection[Day]) -> DataFrame:
        return _select_with_partition_day(
            self.read().filter(~is_in_days(partition_date(), days))
        )

    def _summarise_expired(
        self,
        days: Collection[Day],
        df: DataFrame,
        partition_day: Column,
        other_days_df: DataFrame,
        workspace: Workspace,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of ``df`` for ``days``, materialized in ``workspace``, and a summary of the expired ones.

        ``other_days_df`` holds the rows of all other unexpired partitions, with their ``partition_day``.
        """
        filtered_df = df.filter(is_in_days(partition_day, days))
        materialized_df = workspace.materialize(
            filtered_df.select(
                *self._typed_columns(), partition_day.alias("partition_day")
            )
        )
        requests_df = materialized_df.select(*REQUEST_COLUMNS, "partition_day")
        expiring_df, retained_df = (
            requests_df.filter(is_in_days(col("partition_day"), day_group))
            for day_group in self._split(days)
        )
        return materialized_df, _build_graded_summary(
            expiring_df, retained_df.union(other_days_df), workspace
        )


def _select_with_partition_day(archive_df: DataFrame) -> DataFrame:
    return archive_df.select(*REQUEST_COLUMNS, partition_date().alias("partition_day"))


def _build_graded_summary(
    expiring_df: DataFrame, retained_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Summarise ``expiring_df``, grading each row's quality against the other expiring rows and ``retained_df``."""
    return summarise(
        stage_requests(grade_expiring_rows(expiring_df, retained_df, workspace)),
        ["partition_day", *GRADE_SCHEMA.names],
        times=col("times"),
    )
