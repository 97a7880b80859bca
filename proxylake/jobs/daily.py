"""Daily pipeline: extract, build, test, and publish if all data quality assertions pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from proxylake.functions.numbers import total
from proxylake.intervals import Interval
from proxylake.jobs.extract import extract
from proxylake.jobs.refresh import FullRefresh, IncrementalRefresh, RefreshStrategy
from proxylake.outcomes import JobOutcome
from proxylake.plans.marts import TRAFFIC_BY_HOUR, read_daily_metrics
from proxylake.plans.publishing import (
    find_pending_changes,
    publish,
    report_skipped_publish,
)
from proxylake.quality.suite import Verdict
from proxylake.schemas import BIGINT, BOOLEAN, DATE, TEXT, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.failure_log import JobRun
from proxylake.sources.lakehouse import Lakehouse, create_scratch_lakehouse
from proxylake.sources.requests import RequestSource
from proxylake.sources.stores import TableStore
from proxylake.sources.tables import copy_to_archive, open_source
from proxylake.workspace import Workspace

GATED_RUN_SCHEMA = build_schema(
    run_day=DATE,
    extracted_rows=BIGINT,
    built_requests=BIGINT,
    passed=BOOLEAN,
    published_requests=BIGINT,
)
RUN_OUTCOME_SCHEMA = build_schema(
    run_day=DATE,
    target=TEXT,
    state=TEXT,
    rows_before=BIGINT,
    rows_after=BIGINT,
    emptied=BOOLEAN,
)


@dataclass(frozen=True)
class RunReport:
    """Result of a daily run: the extract outcome, the data quality verdict, and the completed or skipped exports."""

    extracted: JobOutcome
    verdict: Verdict
    exported: Sequence[JobOutcome]

    @property
    def passed(self) -> bool:
        return self.verdict.passed

    def __str__(self) -> str:
        return "\n".join(map(str, [self.extracted, self.verdict, *self.exported]))


def run_day(
    source: RequestSource,
    lake: Lakehouse,
    interval: Interval,
    run: JobRun | None = None,
    refresh: RefreshStrategy | None = None,
) -> RunReport:
    """Run the pipeline for one full UTC day. The marts were published if the report's ``passed`` is true.

    An exception or a failed assertion is recorded in the failure log and ends the run, leaving the
    dashboard on the last successfully published data. Every stage overwrites its output, so a run
    that fails at any point can be recovered by retrying it with the same arguments.
    """
    run = run or JobRun("daily")
    refresh = refresh or FullRefresh()
    with lake.failures.watching(run, "extract", interval):
        extract_outcome = extract(source, lake.archive, interval)
    with lake.failures.watching(run, "build", interval):
        refresh.build(lake)
    with lake.failures.watching(run, "test", interval):
        verdict = refresh.test(lake)
    if not verdict.passed:
        lake.failures.record(run, "test", interval, str(verdict))
    with lake.failures.watching(run, "publish", interval):
        return RunReport(
            extract_outcome,
            verdict,
            publish(lake) if verdict.passed else report_skipped_publish(lake),
        )


def _count_mart_requests(store: TableStore) -> int | None:
    if not store.exists(TRAFFIC_BY_HOUR.name):
        return None
    return TRAFFIC_BY_HOUR.read(store).agg(total("total_requests")).first()[0]


def daily_run(
    spark: SparkSession, data_dir: str, day: date = date(2026, 9, 7)
) -> DataFrame:
    """Run the daily pipeline on a copy of the archive in ``data_dir`` and return daily metrics from the rebuilt marts."""
    lake = create_scratch_lakehouse(spark, archive_from=data_dir)
    report = run_day(open_source(spark, data_dir), lake, Interval.of_days(day))
    return read_daily_metrics(lake.marts).withColumn("published", lit(report.passed))


def incremental_daily_run(
    spark: SparkSession, data_dir: str, day: date = date(2026, 9, 7)
) -> DataFrame:
    """Like ``daily_run``, but initialize the incremental refresh state first so the run reads only ``day``."""
    lake = create_scratch_lakehouse(spark, archive_from=data_dir)
    refresh = IncrementalRefresh(Workspace(spark, "state").path())
    refresh.take_in(lake)
    report = run_day(
        open_source(spark, data_dir), lake, Interval.of_days(day), refresh=refresh
    )
    return read_daily_metrics(lake.marts).withColumn("published", lit(report.passed))


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 8, 2),
    last: date = date(2026, 8, 5),
) -> DataFrame:
    """Run consecutive days starting from an empty archive and report built and published request counts per run."""
    source = open_source(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    runs = []
    for day in Interval.of_days(first, last).days():
        report = run_day(source, lake, Interval.of_days(day))
        built_count = _count_mart_requests(lake.marts)
        published_count = _count_mart_requests(lake.serving)
        runs.append(
            (
                day,
                report.extracted.rows_after,
                built_count,
                report.passed,
                published_count,
            )
        )
    return create_local_dataframe(spark, GATED_RUN_SCHEMA, runs)


def run_report(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2026, 9, 8), date(2026, 7, 14), date(2026, 9, 7)),
) -> DataFrame:
    """Run ``days`` sequentially on a copy of ``clean_archive`` in ``data_dir`` and return each run's outcomes."""
    source = open_source(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    copy_to_archive(spark, data_dir, lake.archive.root, "clean_archive")
    rows = []
    for day in days:
        report = run_day(source, lake, Interval.of_days(day))
        for outcome in (report.extracted, *report.exported):
            rows.append(
                (
                    day,
                    outcome.target,
                    outcome.state,
                    outcome.rows_before,
                    outcome.rows_after,
                    outcome.emptied,
                )
            )
    return create_local_dataframe(spark, RUN_OUTCOME_SCHEMA, rows)


def unpublished_changes(
    spark: SparkSession, data_dir: str, day: date = date(2026, 8, 25)
) -> DataFrame:
    """Publish marts from a copy of the archive, re-extract ``day``, and return the mart rows pending publication."""
    lake = create_scratch_lakehouse(spark, archive_from=data_dir)
    refresh = FullRefresh()
    refresh.build(lake)
    publish(lake)
    extract(open_source(spark, data_dir), lake.archive, Interval.of_days(day))
    refresh.build(lake)
    return find_pending_changes(lake)
