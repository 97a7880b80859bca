"""Tests for data quality checks and the quality gates that publish valid data when some rows or days fail."""

import pytest

from proxylake.plans.marts import ERROR_RATE
from proxylake.quality.alerts import (
    ALERT_SCHEMA,
    ALERTS_TABLE,
    INVALID_LINES_TABLE,
    load_alerts,
)
from proxylake.quality.checks import (
    ACCEPTED_VALUES,
    NON_NEGATIVE,
    NOT_NULL,
    UNIQUE,
    Check,
    evaluate_checks,
)
from proxylake.quality.declared import run_rules
from proxylake.quality.gates import (
    QUARANTINE_SCHEMA,
    QUARANTINE_TABLE,
    publish_clean_rows,
    publish_passing_days,
)
from proxylake.schemas import BIGINT, REQUEST_SCHEMA, TABLE_SCHEMAS, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.failure_log import JobRun
from tests.comparing import assert_same_rows
from tests.rows import august, filed, make_request, table


def test_violating_rows_and_failures_are_counted_separately_and_nulls_fail_only_not_null(
    spark,
):
    df = create_local_dataframe(
        spark,
        build_schema(value=BIGINT),
        [(value,) for value in (None, None, -1, -1, -1, 0, 2, 2, 7)],
    )
    checks = [
        Check("value", check_type) for check_type in (NOT_NULL, UNIQUE, NON_NEGATIVE)
    ]
    results_df = evaluate_checks(
        df, [*checks, Check("value", ACCEPTED_VALUES, ("0", "2"))]
    )
    assert_same_rows(
        results_df.select("check_type", "violating_rows", "failures"),
        [
            (NOT_NULL, 2, 2),
            (UNIQUE, 5, 2),
            (NON_NEGATIVE, 3, 3),
            (ACCEPTED_VALUES, 4, 2),
        ],
    )


@pytest.mark.parametrize(
    "check",
    [
        Check("ID", NOT_NULL),
        Check("id", "positive"),
        Check("path", NON_NEGATIVE),
        Check("method", ACCEPTED_VALUES),
        Check("created_at", ACCEPTED_VALUES, ("2026",)),
    ],
    ids=lambda check: check.name,
)
def test_invalid_check_fails_schema_validation(check):
    assert not check.fits(REQUEST_SCHEMA)


def test_invalid_rule_does_not_block_other_rules(spark):
    rules = [
        {"rule_id": 1, "column_name": "nothing", "check_type": NOT_NULL},
        {
            "rule_id": 2,
            "column_name": "method",
            "check_type": ACCEPTED_VALUES,
            "accepted_values": [],
        },
        {
            "rule_id": 3,
            "column_name": "status_code",
            "check_type": ACCEPTED_VALUES,
            "accepted_values": ["200", None],
        },
    ]
    results_df = run_rules(
        table(spark, "requests", [make_request(1, august(3))] * 2),
        table(spark, "check_rules", rules),
    )
    assert_same_rows(
        results_df, [(1, "invalid", None, None), (2, "fail", 2, 1), (3, "pass", 0, 0)]
    )


def test_invalid_rows_are_quarantined_intact_with_failure_reasons(spark, lake):
    rows = [
        *[make_request(1, august(3), path="/copied")] * 3,
        make_request(2, august(3), path="/rival"),
        make_request(2, august(3), path="/other-rival"),
        make_request(3, august(3), path="/survivor"),
        make_request(3, august(3), path="/faulty", method=None, duration_ms=-1),
        *[make_request(None, august(3), path="/nameless")] * 2,
    ]
    report_df = publish_clean_rows(table(spark, "raw_requests", map(filed, rows)), lake)
    assert report_df.collect() == [(august(3, "00:00"), 9, 3, 4)]
    assert_same_rows(
        lake.quarantine.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA).select(
            "path", "copies", "reasons"
        ),
        [
            ("/rival", 1, ["unique(id)"]),
            ("/other-rival", 1, ["unique(id)"]),
            ("/faulty", 1, ["not_null(method)", "non_negative(duration_ms)"]),
            ("/nameless", 2, ["not_null(id)"]),
        ],
    )
    assert ERROR_RATE.read(lake.serving).first().total_requests == 2


def test_failing_days_are_logged_and_passing_days_are_published(spark, lake):
    rows = [
        make_request(1, august(2)),
        make_request(2, august(3)),
        make_request(2, august(4)),
        make_request(3, august(5), upstream=None),
    ]
    publish_passing_days(
        table(spark, "raw_requests", map(filed, rows)), lake, JobRun("publish")
    )
    assert [row.day.day for row in ERROR_RATE.read(lake.serving).collect()] == [2]
    assert sorted(
        row.data_interval_start.day for row in lake.failures.read().collect()
    ) == [3, 4, 5]


def test_malformed_alert_lines_are_quarantined_unchanged(spark, lake):
    # The alert is synthetic, and its second copy is deliberately truncated.
    valid_line = '{"alerted_at": "2026-08-03T14:00:00+02:00", "dag_id": "load", "task_id": "t\\u00e9st", "try_number": "x"}'
    load_alerts(
        table(
            spark,
            "alert_log",
            [
                {"line_no": 1, "line": valid_line},
                {"line_no": 2, "line": valid_line[:-1]},
            ],
        ),
        lake,
    )
    alerts_df = lake.marts.read(ALERTS_TABLE, ALERT_SCHEMA).select(
        "alerted_at", "task_id", "try_number"
    )
    assert alerts_df.collect() == [(august(3), "tést", None)]
    assert lake.quarantine.read(
        INVALID_LINES_TABLE, TABLE_SCHEMAS["alert_log"]
    ).collect() == [(2, valid_line[:-1])]
