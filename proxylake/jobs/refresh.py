"""Full and incremental refresh strategies for the marts and their data quality verdict. Both give identical results."""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql.functions import col

from proxylake.jobs.retention import read_full_history_summary
from proxylake.plans.marts import write_marts
from proxylake.plans.staging import create_staging_view
from proxylake.plans.summary import merge_summaries, summarise_partitions
from proxylake.quality.ledger import FindingsLedger
from proxylake.quality.suite import Verdict, run_suite, with_mart_results
from proxylake.sources.archive import Archive, open_summary_archive
from proxylake.sources.changes import changed_days
from proxylake.sources.lakehouse import Lakehouse
from proxylake.sources.stores import ParquetStore


class RefreshStrategy(Protocol):
    def build(self, lake: Lakehouse) -> None:
        """Rebuild the four marts from the current archive, including its expired partitions."""

    def test(self, lake: Lakehouse) -> Verdict:
        """Evaluate the 17 data quality assertions on the full archive and the built marts."""


class FullRefresh:
    """Stateless refresh that scans the full archive on every run."""

    def build(self, lake: Lakehouse) -> None:
        write_marts(read_full_history_summary(lake), lake.marts)

    def test(self, lake: Lakehouse) -> Verdict:
        return run_suite(create_staging_view(lake.archive), lake.marts)


@dataclass(frozen=True)
class IncrementalRefresh:
    """Refresh that reads only changed partitions, so a run scans about one day of data regardless of history size.

    ``folder`` stores each partition's summary and assertion failures, which are used instead of its raw rows.
    Changes are detected from the archive's files, regardless of which job wrote them.
    """

    folder: str

    def take_in(self, lake: Lakehouse) -> None:
        """Update the state in ``folder`` ahead of a run, e.g. to bootstrap the first run on a large archive."""
        self._summaries(lake.archive)
        self._ledger(lake.archive)

    def build(self, lake: Lakehouse) -> None:
        write_marts(
            merge_summaries(
                self._summaries(lake.archive).read(), lake.archive.read_expired()
            ),
            lake.marts,
        )

    def test(self, lake: Lakehouse) -> Verdict:
        return Verdict.of(
            with_mart_results(self._ledger(lake.archive).results(), lake.marts)
        )

    def _summaries(self, archive: Archive) -> Archive:
        summaries = open_summary_archive(archive.spark, f"{self.folder}/summaries")
        summaries = replace(summaries, renames_folders=archive.renames_folders)
        with changed_days(
            archive, ParquetStore(archive.spark, self.folder), "summarised_days"
        ) as days:
            summaries.replace_days(
                days, summarise_partitions(archive.read(days)), col("partition_day")
            )
        return summaries

    def _ledger(self, archive: Archive) -> FindingsLedger:
        ledger = FindingsLedger(archive, ParquetStore(archive.spark, self.folder))
        with changed_days(archive, ledger.store, "tested_days") as days:
            ledger.refresh(days)
        return ledger
