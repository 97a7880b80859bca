"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, substring

from proxylake.analytics import approximate, clients, latency, reliability, traffic
from proxylake.intervals import MAX_SPANS, DaySpans, Interval
from proxylake.plans.marts import (
    ERROR_RATE,
    LATENCY_PERCENTILES,
    TRAFFIC_BY_HOUR,
    TRAFFIC_BY_UPSTREAM,
)
from proxylake.plans.staging import one_row_per_id, stage_requests
from proxylake.plans.summary import summarise
from proxylake.quality import alerts, audits, profile, suite
from proxylake.quality.checks import evaluate_checks
from proxylake.sources.tables import open_source, read_table
from tests.rows import august, day, populate_archive, make_request, table


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def steps(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[set[str]]:
    """Return the set of columns read by each file scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.fixture(scope="module")
def archived(spark, sample_dir) -> DataFrame:
    return read_table(spark, sample_dir, "raw_requests")


@pytest.mark.parametrize(
    ("mart", "columns", "shuffles"),
    [
        (TRAFFIC_BY_HOUR, {"created_at", "response_size"}, 1),
        (LATENCY_PERCENTILES, {"created_at", "duration_ms"}, 2),
        (ERROR_RATE, {"created_at", "status_code"}, 1),
        (TRAFFIC_BY_UPSTREAM, {"upstream", "duration_ms", "status_code"}, 1),
    ],
)
def test_mart_scans_only_required_columns(archived, mart, columns, shuffles):
    plan = explain_plan(mart.build(stage_requests(archived)))
    assert get_scanned_columns(plan) == [columns]
    assert steps(plan, "Exchange") == shuffles


def test_all_marts_share_one_scan_that_prunes_long_string_columns(archived):
    plan = explain_plan(summarise(stage_requests(archived)))
    assert get_scanned_columns(plan) == [
        {"created_at", "duration_ms", "response_size", "status_code", "upstream"}
    ]
    assert steps(plan, "Exchange") == 1


def test_summary_has_only_the_rows_required_by_marts(archived):
    day_col, hour_col = (
        substring(col("created_at").cast("string"), 1, length) for length in (10, 13)
    )
    latency_row_count = archived.select(day_col, "duration_ms").distinct().count()
    assert (
        summarise(stage_requests(archived)).count()
        == latency_row_count + archived.select(hour_col, "upstream").distinct().count()
    )


def test_staging_checks_use_two_scans_with_one_reading_only_ids(archived):
    scans = get_scanned_columns(
        explain_plan(evaluate_checks(stage_requests(archived), suite.STAGING_CHECKS))
    )
    assert scans == [
        {"id"},
        {"id", "method", "status_code", "duration_ms", "response_size", "created_at"},
    ]


@pytest.mark.parametrize("audit", [audits.audit_extract_runs, alerts.alert_impact])
def test_audit_pushes_down_date_filter_to_source_scan(spark, sample_dir, audit):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at,2026",
        explain_plan(audit(spark, sample_dir)),
    )


def test_sparse_days_are_covered_by_max_spans(spark):
    days_df = spark.range(100).select(
        date_from_unix_date((col("id") * col("id")).cast("int")).alias("day")
    )
    day_spans = DaySpans.of(days_df, col("day"))
    assert len(day_spans.spans) == MAX_SPANS and day_spans.spans[-1] == (
        99 * 99,
        99 * 99,
    )
    assert (
        days_df.select(col("day").cast("timestamp_ntz"))
        .where(day_spans.contain("day"))
        .count()
        == 100
    )


def test_deduplication_shuffles_only_rows_with_duplicate_ids(archived):
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|\w+Join|Union)\b",
        explain_plan(one_row_per_id(archived)),
        re.MULTILINE,
    )
    assert plan_nodes == [
        *["BroadcastHashJoin"] * 2,
        "Exchange",
        *["BroadcastHashJoin"] * 2,
        "Union",
    ]


def test_reconciliation_finds_mismatched_ids_without_shuffling_long_string_columns(
    spark, sample_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        audits, "materialize", lambda df: plans.append(explain_plan(df)) or df
    )
    audits.reconcile_source_archive(spark, sample_dir)
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", *plans, re.MULTILINE)
    assert (
        len(exchanges) == 2
        and not re.search("path|user_agent", str(exchanges))
        and "SortAggregate" not in plans[0]
    )


def test_extract_pushes_down_both_interval_bounds(spark, sample_dir):
    plan = explain_plan(open_source(spark, sample_dir).read(Interval.of_days(day(18))))
    assert (
        "GreaterThanOrEqual(created_at,2026-08-18T00:00), LessThan(created_at,2026-08-19T00:00)"
        in plan
    )


def test_id_range_filter_is_pushed_down(spark, lake):
    populate_archive(lake.archive, make_request(1, august(3)))
    plan = explain_plan(
        lake.archive.locate_id_range(
            table(spark, "requests", [make_request(5, None), make_request(9, None)])
        )
    )
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,9)" in plan


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (suite.violating_requests, 0),
        (approximate.weighted_sample, 0),
        (latency.histogram, 1),
        (latency.slowest, 1),
        (approximate.frequent_values, 2),
        (clients.sessions, 2),
        (profile.profile_days, 2),
        (reliability.budget_burn, 2),
        (traffic.leading_paths, 2),
        (clients.peak_rates, 3),
        (latency.distribution_shifts, 3),
        (latency.hourly_health, 3),
        (latency.trailing_percentiles, 3),
        (reliability.daily_peak_load, 3),
        (traffic.cube, 3),
        (clients.weekly_cohorts, 4),
    ],
)
def test_report_scans_once_and_avoids_python_udfs(archived, report, shuffles):
    plan = explain_plan(report(archived))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, shuffles)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize("report", [latency.slowest, traffic.leading_paths])
def test_top_n_limit_is_applied_before_and_after_shuffle(archived, report):
    assert steps(explain_plan(report(archived)), "WindowGroupLimit") == 2


def test_retry_detection_sorts_only_requests_near_a_failure(archived):
    plan = explain_plan(reliability.retries(archived))
    plan_nodes = re.findall(r"^\(\d+\) (Exchange|\w+Join)\b", plan, re.MULTILINE)
    assert plan_nodes[:3] == ["BroadcastHashJoin", "BroadcastHashJoin", "Exchange"]
