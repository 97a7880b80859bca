"""The 17 assertions that staging and the marts must pass before they are published."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, format_string, lit

from proxylake.functions.clock import partition_date
from proxylake.plans.marts import (
    ERROR_RATE,
    LATENCY_PERCENTILES,
    TRAFFIC_BY_HOUR,
    TRAFFIC_BY_UPSTREAM,
    build_marts,
)
from proxylake.plans.staging import STAGING_COLUMN_RENAMES, STAGING_VIEW, stage_requests
from proxylake.quality.checks import (
    NOT_NULL,
    REQUEST_CHECKS,
    UNIQUE,
    Check,
    evaluate_checks,
    find_violations,
)
from proxylake.schemas import BIGINT, BOOLEAN, TEXT, build_schema
from proxylake.sources.failure_log import FailureLog, JobRun, with_day_interval
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.stores import TableStore
from proxylake.sources.tables import read_table

STAGING_CHECKS = tuple(
    check.renamed(STAGING_COLUMN_RENAMES) for check in REQUEST_CHECKS
)

# The columns of each mart that must not be null.
REQUIRED_MART_COLUMNS = (
    (TRAFFIC_BY_HOUR, ("hour", "total_requests")),
    (LATENCY_PERCENTILES, ("day", "p50_duration_ms")),
    (ERROR_RATE, ("day", "error_rate")),
    (TRAFFIC_BY_UPSTREAM, ("upstream",)),
)

ASSERTION_RESULT_SCHEMA = build_schema(
    relation=TEXT,
    column_name=TEXT,
    check_type=TEXT,
    violating_rows=BIGINT,
    failures=BIGINT,
    passed=BOOLEAN,
)


@dataclass(frozen=True)
class Verdict:
    """The outcome of the suite: one ``ASSERTION_RESULT_SCHEMA`` row per assertion."""

    results: tuple[Row, ...]

    @classmethod
    def of(cls, results: DataFrame) -> "Verdict":
        return cls(tuple(results.collect()))

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.results)

    def __str__(self) -> str:
        failure_messages = [
            f"{result.check_type}({result.relation}.{result.column_name}): {result.failures}"
            for result in self.results
            if not result.passed
        ]
        return "; ".join(
            [
                f"{len(failure_messages)} of {len(self.results)} assertions failed",
                *failure_messages,
            ]
        )


def with_mart_results(staging_results: DataFrame, marts: TableStore) -> DataFrame:
    """Check the stored marts and union with ``staging_results``, one ``ASSERTION_RESULT_SCHEMA`` row per assertion."""
    counts_by_relation = {STAGING_VIEW: staging_results} | {
        mart.name: evaluate_checks(
            mart.read(marts), [Check(column, NOT_NULL) for column in columns]
        )
        for mart, columns in REQUIRED_MART_COLUMNS
    }
    relation_results = (
        counts.withColumns(
            {"relation": lit(relation), "passed": col("failures") == 0}
        ).select(ASSERTION_RESULT_SCHEMA.names)
        for relation, counts in counts_by_relation.items()
    )
    return reduce(DataFrame.union, relation_results)


def evaluate_assertions(staged: DataFrame, marts: TableStore) -> DataFrame:
    """Return one ``ASSERTION_RESULT_SCHEMA`` row for each assertion on staging and the stored marts."""
    return with_mart_results(evaluate_checks(staged, STAGING_CHECKS), marts)


def run_suite(staged: DataFrame, marts: TableStore) -> Verdict:
    """Run every assertion without stopping at failures, and return the overall verdict."""
    return Verdict.of(evaluate_assertions(staged, marts))


def log_failed_days(archived: DataFrame, failure_log: FailureLog, run: JobRun) -> None:
    """Validate each daily partition independently and log one record per failed assertion."""
    with_partition_day = archived.withColumn("partition_day", partition_date())
    failed_checks = evaluate_checks(
        with_partition_day, REQUEST_CHECKS, by=["partition_day"]
    ).filter("failures > 0")
    message = format_string(
        "%s(%s) is broken by %d rows filed under %s",
        "check_type",
        "column_name",
        "violating_rows",
        col("partition_day").cast("string"),
    )
    failure_log.append(
        run,
        "test",
        with_day_interval(failed_checks, "partition_day").withColumn(
            "message", message
        ),
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the archive in ``data_dir`` and return the results of all 17 assertions."""
    staged = stage_requests(read_table(spark, data_dir, "raw_requests"))
    marts = create_scratch_lakehouse(spark).marts
    build_marts(staged, marts)
    return evaluate_assertions(staged, marts)


def quality_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the failed assertions of every archived day, then read back and return the log."""
    failure_log = create_scratch_lakehouse(spark).failures
    log_failed_days(
        read_table(spark, data_dir, "raw_requests"), failure_log, JobRun("test_days")
    )
    return failure_log.read().select(
        "data_interval_start",
        "data_interval_end",
        "column_name",
        "check_type",
        "failures",
        "run_id",
        col("exception").alias("message"),
    )


def violating_requests(archived: DataFrame) -> DataFrame:
    """Return the staged rows that violate each row-level assertion, with their partition day."""
    staged = stage_requests(archived.withColumn("partition_day", partition_date()))
    return find_violations(
        staged, [check for check in STAGING_CHECKS if check.kind != UNIQUE]
    ).select(
        "column_name",
        "check_type",
        "bad_value",
        "request_id",
        "requested_at",
        "partition_day",
    )


def assertion_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows in ``data_dir`` that violate a row-level assertion, so failures can be traced."""
    return violating_requests(read_table(spark, data_dir, "raw_requests"))
