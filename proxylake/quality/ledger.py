"""Incrementally update staging assertion results as partitions are replaced, without retesting the rest."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from proxylake.functions.clock import date_of, partition_date
from proxylake.intervals import merge_days_into_intervals
from proxylake.operators.idsets import find_duplicate_keys
from proxylake.operators.joins import skew_aware_left_join
from proxylake.plans.staging import STAGING_COLUMN_RENAMES, stage_requests
from proxylake.quality.checks import (
    VALUE_COUNTED_CHECK_TYPES,
    UNIQUE,
    Check,
    find_violations,
)
from proxylake.quality.suite import STAGING_CHECKS
from proxylake.schemas import BIGINT, DATE, TEXT, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.archive import Archive, Day, is_in_days
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.stores import TableStore
from proxylake.sources.tables import open_source
from proxylake.workspace import materialize

LEDGER_TABLE = "staging_findings"
CHECK_KEY_SCHEMA = build_schema(column_name=TEXT, check_type=TEXT)
FINDING_KEY_SCHEMA = build_schema(CHECK_KEY_SCHEMA, bad_value=TEXT, partition_day=DATE)
FINDING_SCHEMA = build_schema(FINDING_KEY_SCHEMA, rows=BIGINT)
ID_RANGES_TABLE = "id_ranges"
ID_RANGE_SCHEMA = build_schema(partition_day=DATE, lowest=BIGINT, highest=BIGINT)


def _compute_row_findings(archived: DataFrame) -> DataFrame:
    """Count row-level violations per partition, keeping ``bad_value`` only for checks that count distinct values."""
    staged = stage_requests(archived.withColumn("partition_day", partition_date()))
    violations = find_violations(
        staged, [check for check in STAGING_CHECKS if check.kind != UNIQUE]
    )
    bad_value = when(
        col("check_type").isin(*VALUE_COUNTED_CHECK_TYPES), col("bad_value")
    )
    return violations.groupBy(
        *CHECK_KEY_SCHEMA.names, bad_value, "partition_day"
    ).count()


def _compute_duplicate_id_findings(archived: DataFrame) -> DataFrame:
    """Count the rows of each duplicate id per partition."""
    rows_with_id = archived.dropna(subset="id")
    labels = Check("id", UNIQUE).renamed(STAGING_COLUMN_RENAMES).labels()
    return (
        skew_aware_left_join(
            rows_with_id, materialize(find_duplicate_keys(rows_with_id, "id")), "id"
        )
        .dropna(subset="count")
        .groupBy(*labels, col("id").cast(TEXT), partition_date())
        .count()
    )


def _compute_findings(
    rows_to_check: DataFrame, duplicate_candidates: DataFrame
) -> DataFrame:
    return (
        _compute_row_findings(rows_to_check)
        .union(_compute_duplicate_id_findings(duplicate_candidates))
        .toDF(*FINDING_SCHEMA.names)
    )


def _compute_id_ranges(archived: DataFrame) -> DataFrame:
    return (
        archived.dropna(subset="id")
        .groupBy(partition_date())
        .agg(F.min("id"), F.max("id"))
        .toDF(*ID_RANGE_SCHEMA.names)
    )


@dataclass(frozen=True)
class FindingsLedger:
    """Violation counts per assertion and ``archive`` partition, persisted as tables in ``store``."""

    archive: Archive
    store: TableStore

    def rebuild(self) -> None:
        """Recompute the ledger from the full archive."""
        archived = self.archive.read()
        self.store.replace(ID_RANGES_TABLE, _compute_id_ranges(archived))
        self.store.replace(LEDGER_TABLE, _compute_findings(archived, archived))

    def refresh(self, replaced_days: Collection[Day]) -> None:
        """Revalidate the ``replaced_days`` partitions. A missing or partially written ledger is rebuilt.

        Other partitions are read only if their id range overlaps a new one, and then only for the id column.
        """
        if not self.store.exists(LEDGER_TABLE):
            self.rebuild()
            return
        new_rows = self.archive.read(replaced_days)
        is_replaced = is_in_days(col("partition_day"), replaced_days)
        new_ranges = _compute_id_ranges(new_rows).collect()
        unchanged_ranges = (
            self.store.read(ID_RANGES_TABLE, ID_RANGE_SCHEMA)
            .filter(~is_replaced)
            .collect()
        )
        overlapping_days = [
            day
            for day, min_id, max_id in unchanged_ranges
            if any(
                min_id <= new_max and new_min <= max_id
                for _, new_min, new_max in new_ranges
            )
        ]

        findings = _compute_findings(
            new_rows, self.archive.read([*replaced_days, *overlapping_days])
        )
        stale_findings = self.store.read(LEDGER_TABLE, FINDING_SCHEMA).filter(
            is_replaced
        )
        self.store.merge(
            LEDGER_TABLE, findings, FINDING_KEY_SCHEMA.names, stale_findings
        )
        self.store.replace(
            ID_RANGES_TABLE,
            create_local_dataframe(
                self.archive.spark, ID_RANGE_SCHEMA, new_ranges + unchanged_ranges
            ),
        )

    def results(self) -> DataFrame:
        """Return ``violating_rows`` and ``failures`` per check, matching a full validation of the archive."""
        check_type = col("check_type")
        row_count = col("rows")
        counts = (
            self.store.read(LEDGER_TABLE, FINDING_SCHEMA)
            .groupBy(*CHECK_KEY_SCHEMA.names, "bad_value")
            .agg(F.sum(row_count).alias("rows"))
            # Skip ids that are unique again: an entry remains after the partition with its duplicate is replaced.
            .filter((check_type != UNIQUE) | (row_count > 1))
            .groupBy(*CHECK_KEY_SCHEMA.names)
            .agg(
                F.sum(row_count).alias("violating_rows"),
                F.sum(
                    when(check_type.isin(*VALUE_COUNTED_CHECK_TYPES), 1).otherwise(
                        row_count
                    )
                ).alias("failures"),
            )
        )
        checks = create_local_dataframe(
            self.archive.spark,
            CHECK_KEY_SCHEMA,
            [(check.column, check.kind) for check in STAGING_CHECKS],
        )
        return checks.join(counts, CHECK_KEY_SCHEMA.names, "left").fillna(0)


def incremental_staging_checks(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2026, 8, 25), date(2026, 8, 27), date(2026, 9, 8)),
) -> DataFrame:
    """Re-extract ``days`` into a validated copy of the archive and update the ten staging assertion results."""
    lake = create_scratch_lakehouse(spark, archive_from=data_dir)
    ledger = FindingsLedger(lake.archive, lake.marts)
    ledger.rebuild()
    lake.archive.replace_days(
        days,
        open_source(spark, data_dir).read(*merge_days_into_intervals(days)),
        date_of("created_at"),
    )
    ledger.refresh(days)
    return ledger.results()
