"""Tests for the four marts and the dashboard against hand-calculated expected values."""

import pytest

from proxylake.intervals import Interval
from proxylake.jobs.extract import extract
from proxylake.plans import marts
from proxylake.plans.incremental import IncrementalMarts
from proxylake.plans.marts import build_marts, union_marts
from proxylake.plans.publishing import build_dashboard_widgets
from proxylake.plans.staging import stage_requests
from proxylake.sources.archive import open_summary_archive
from tests.comparing import assert_same_rows
from tests.rows import (
    august,
    day,
    filed,
    populate_archive,
    make_request,
    make_source,
    corrupt_partitions,
    table,
    write_tables,
)

THIRD = august(3, "00:00")
FOURTH = august(4, "00:00")
ARCHIVED_REQUESTS = [
    filed(
        make_request(
            1, august(3, "10:00"), duration_ms=10, response_size=2**33, status_code=302
        )
    ),
    filed(
        make_request(
            1,
            august(3, "10:59:59.999999"),
            duration_ms=20,
            response_size=-5,
            status_code=400,
        ),
        day(9),
    ),
    filed(
        make_request(
            2, august(3, "11:00"), duration_ms=121, response_size=None, status_code=None
        )
    ),
    filed(make_request(3, FOURTH, duration_ms=None, status_code=999, upstream=None)),
    filed(make_request(None, None, duration_ms=-4, upstream=None), day(4)),
]
EXPECTED_MART_ROWS = {
    marts.mart_traffic_by_hour: [
        (august(3, "10:00"), 2, 2**33 - 5),
        (august(3, "11:00"), 1, None),
        (FOURTH, 1, 100),
        (None, 1, 100),
    ],
    marts.mart_latency_percentiles: [
        (THIRD, 3, 20.0, 110.9, 118.98),
        (FOURTH, 1, None, None, None),
        (None, 1, -4.0, -4.0, -4.0),
    ],
    marts.mart_error_rate: [
        (THIRD, 3, 1, 0.3333),
        (FOURTH, 1, 1, 1.0),
        (None, 1, 0, 0.0),
    ],
    marts.mart_traffic_by_upstream: [("api", 3, 50.33, 1), (None, 2, -4.0, 1)],
}


@pytest.mark.parametrize("mart", EXPECTED_MART_ROWS)
def test_mart_returns_expected_rows_in_order(spark, tmp_path, mart):
    assert (
        mart(spark, write_tables(tmp_path, raw_requests=ARCHIVED_REQUESTS)).collect()
        == EXPECTED_MART_ROWS[mart]
    )


def test_overall_error_rate_is_weighted_by_request_count(spark, lake):
    build_marts(
        stage_requests(table(spark, "raw_requests", ARCHIVED_REQUESTS)), lake.serving
    )
    totals_df = build_dashboard_widgets(lake.serving).filter(
        "widget IN ('overall_error_rate', 'total_requests')"
    )
    assert_same_rows(
        totals_df.select("widget", "value"),
        [("overall_error_rate", 0.4), ("total_requests", 5.0)],
    )


def test_incremental_refresh_matches_full_rebuild_without_reading_other_partitions(
    spark, lake, tmp_path
):
    populate_archive(lake.archive, *ARCHIVED_REQUESTS)
    incremental = IncrementalMarts(
        lake.archive, open_summary_archive(spark, f"{tmp_path}/summaries"), lake.marts
    )
    incremental.rebuild()
    new_request = make_request(8, august(4), upstream="new")
    extract(make_source(spark, new_request), lake.archive, Interval.of_days(day(4)))
    corrupt_partitions(lake.archive, day(3), day(9))

    assert set(incremental.refresh([day(4)])) == {day(4), None}
    assert incremental.refresh([day(4)]) == [day(4)]
    build_marts(
        stage_requests(
            table(spark, "raw_requests", [*ARCHIVED_REQUESTS[:3], filed(new_request)])
        ),
        lake.serving,
    )
    assert_same_rows(union_marts(lake.marts), union_marts(lake.serving))
