"""Tests for peak load shuffle volume and sweep-line boundary cases. All requests are synthetic."""

from datetime import datetime, timedelta

from proxylake.analytics.reliability import daily_peak_load, peak_concurrency
from tests.comparing import assert_matches_sql, read_query_sql
from tests.metrics import measure_shuffle_rows
from tests.rows import august, make_request, table, write_tables


def test_request_is_shuffled_as_one_row_unless_it_crosses_minute_boundary(spark):
    short_requests = [
        make_request(second, august(3) + timedelta(seconds=second))
        for second in range(50)
    ]
    requests_df = table(
        spark,
        "requests",
        [*short_requests, make_request(99, august(3), duration_ms=90_000)],
    )
    assert (
        measure_shuffle_rows(daily_peak_load(requests_df))[:2]
        == [len(short_requests) + 2] * 2
    )


def test_requests_with_same_timestamp_are_aggregated_before_shuffle(spark):
    requests_df = table(
        spark,
        "requests",
        [make_request(request_id, august(3)) for request_id in range(1000)],
    )
    assert max(measure_shuffle_rows(daily_peak_load(requests_df))) <= 4


def test_peak_concurrency_matches_sql_for_ties_duplicates_edge_values_and_minute_boundaries(
    spark, tmp_path
):
    offsets = [
        timedelta(microseconds=micros)
        for micros in (-60_000_000, -2000, -1001, -1000, -999, -1, 0, 1000)
    ]
    timestamps = [
        midnight + offset
        for midnight in (august(4, "00:00"), datetime(1970, 1, 1))
        for offset in offsets
    ]
    records = [
        make_request(1, created_at, upstream=upstream, duration_ms=duration)
        for created_at in (*timestamps, None)
        for duration in (
            None,
            -5,
            0,
            1,
            1,
            2,
            59_999,
            60_000,
            60_001,
            200_000_000,
            2**63 - 1,
        )
        for upstream in ("", None, f"takes {duration}")
    ]
    data_dir = write_tables(tmp_path, requests=records)
    assert_matches_sql(
        peak_concurrency(spark, data_dir), read_query_sql(peak_concurrency), data_dir
    )
