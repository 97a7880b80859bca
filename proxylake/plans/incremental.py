"""Incremental mart updates that read raw rows only from the replaced daily partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from proxylake.functions.clock import date_of, partition_date
from proxylake.intervals import Interval, merge_days_into_intervals
from proxylake.operators.joins import join_groups
from proxylake.plans.marts import (
    ERROR_RATE,
    LATENCY_PERCENTILES,
    MARTS,
    TRAFFIC_BY_UPSTREAM,
    Mart,
    write_marts,
)
from proxylake.plans.summary import summarise_partitions
from proxylake.schemas import SUMMARY_SCHEMA
from proxylake.session import cached, run_concurrently
from proxylake.sources.archive import (
    Archive,
    Day,
    is_in_days,
    collect_distinct_days,
    open_summary_archive,
)
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.raw import RawArchive
from proxylake.sources.stores import TableStore
from proxylake.sources.tables import open_source
from proxylake.workspace import Workspace, materialize


@dataclass(frozen=True)
class IncrementalMarts:
    """Maintains the ``marts`` in ``store`` using one stored summary per partition of ``archive``.

    A partition may contain rows from any day and every upstream spans all days, so a mart row depends
    on many partitions. Reading their summaries avoids rescanning the raw data.
    """

    archive: RawArchive
    summaries: Archive
    store: TableStore
    marts: Sequence[Mart] = MARTS

    def rebuild(self) -> None:
        """Summarise the whole archive and build the marts. Only needed for the initial load."""
        days = {
            *self.archive.days(),
            *self.archive.expired_days(),
            *self.summaries.days(),
        }
        self.summaries.replace_days(days, self._summarise(None), col("partition_day"))
        write_marts(self.summaries.read(), self.store, self.marts)

    def refresh(self, replaced_days: Collection[date]) -> list[Day]:
        """Update the marts for the replaced partitions and return the request days that were recomputed.

        Only mart rows affected by the old or new contents of those partitions are recomputed. The
        summaries are overwritten last, so an interrupted refresh is safe to retry.
        """
        with cached(self._summarise(replaced_days)) as new_df:
            changed_df = new_df.select(SUMMARY_SCHEMA.names).union(
                self.summaries.read(replaced_days).select(SUMMARY_SCHEMA.names)
            )
            unchanged_df = self.summaries.read().filter(
                ~is_in_days(partition_date(), replaced_days)
            )
            current_df = new_df.select(SUMMARY_SCHEMA.names).union(
                unchanged_df.select(SUMMARY_SCHEMA.names)
            )

            def update_mart(mart: Mart) -> None:
                stale_keys_df = mart.inputs(changed_df).select(mart.key).distinct()
                updates_df = mart.aggregate(
                    join_groups(
                        mart.inputs(current_df), stale_keys_df, [mart.key], "semi"
                    )
                )
                self.store.merge(
                    mart.name, updates_df, [mart.key], withdrawn=stale_keys_df
                )

            refreshed_days = collect_distinct_days(changed_df, date_of("requested_at"))
            run_concurrently(self.archive.spark, self.marts, update_mart)
            self.summaries.replace_days(replaced_days, new_df, col("partition_day"))
        return refreshed_days

    def _summarise(self, days: Collection[date] | None) -> DataFrame:
        """Summarise the partitions for ``days``, or all if None. Expired partitions reuse their stored summary."""
        grains = {mart.grain for mart in self.marts}
        expired_df = self.archive.read_expired(days).filter(col("grain").isin(*grains))
        active_df = summarise_partitions(self.archive.read(days), grains)
        return active_df.union(
            expired_df.select(partition_date(), *SUMMARY_SCHEMA.names)
        )


def _init_incremental_marts(
    spark: SparkSession, data_dir: str, *marts: Mart
) -> IncrementalMarts:
    lake = create_scratch_lakehouse(spark, archive_from=data_dir)
    summaries = open_summary_archive(spark, Workspace(spark, "summaries").path())
    incremental = IncrementalMarts(lake.archive, summaries, lake.marts, marts)
    incremental.rebuild()
    return incremental


def incremental_day_marts(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2026, 8, 25), date(2026, 8, 27), date(2026, 9, 8)),
) -> DataFrame:
    """Re-extract ``days`` into a copy of the archive and update the error and latency marts."""
    marts = _init_incremental_marts(spark, data_dir, ERROR_RATE, LATENCY_PERCENTILES)
    marts.archive.replace_days(
        days,
        open_source(spark, data_dir).read(*merge_days_into_intervals(days)),
        date_of("created_at"),
    )
    refreshed_days = marts.refresh(days)
    latency_df = LATENCY_PERCENTILES.read(marts.store).drop("total_requests")
    joined_df = join_groups(ERROR_RATE.read(marts.store), latency_df, ["day"])
    return joined_df.withColumn("refreshed", is_in_days(date_of("day"), refreshed_days))


def incremental_upstream_mart(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2026, 9, 7), date(2026, 9, 8), date(2026, 9, 7)),
) -> DataFrame:
    """Extract ``days`` one at a time into a copy of the archive, updating the upstream mart after each."""
    source = open_source(spark, data_dir)
    marts = _init_incremental_marts(spark, data_dir, TRAFFIC_BY_UPSTREAM)
    initial_df = TRAFFIC_BY_UPSTREAM.read(marts.store)
    before_df = materialize(
        initial_df.select("upstream", col("total_requests").alias("requests_before"))
    )
    for day in days:
        marts.archive.replace_day(day, source.read(Interval.of_days(day)))
        marts.refresh([day])
    after_df = TRAFFIC_BY_UPSTREAM.read(marts.store)
    return join_groups(after_df, before_df, ["upstream"], "left").fillna(
        0, "requests_before"
    )
