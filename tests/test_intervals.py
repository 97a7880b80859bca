"""Tests for half-open UTC intervals."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import concat, lit

from proxylake.intervals import Interval, merge_days_into_intervals
from proxylake.sources.requests import TableSource
from tests.rows import august, day, make_request, make_source, table


def test_bounds_with_offset_are_converted_to_utc():
    start, end = (
        datetime.fromisoformat(f"2026-08-0{day_of_month} 02:00+02:00")
        for day_of_month in (3, 4)
    )
    assert Interval(start, end).whole_day() == day(3)


def test_interval_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before it starts"):
        Interval(august(2), august(1))


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (august(3), august(4)),
        (august(3, "00:00"), august(3)),
        (august(3, "00:00"), august(3, "00:00")),
        (august(3, "00:00"), august(5, "00:00")),
    ],
)
def test_whole_day_requires_exactly_one_calendar_day(start, end):
    with pytest.raises(ValueError, match="not one whole UTC day"):
        Interval(start, end).whole_day()


def test_days_excludes_end_date_when_interval_ends_at_midnight():
    assert Interval(august(3), august(5, "00:00")).days() == [day(3), day(4)]
    assert Interval(august(3), august(5, "00:00:00.000001")).days() == [
        day(3),
        day(4),
        day(5),
    ]
    assert Interval(august(3), august(3)).days() == []


def test_split_covers_interval_without_overlap():
    chunks = Interval(august(3, "10:00"), august(3, "11:10")).split(
        timedelta(minutes=30)
    )
    assert [f"{chunk.start:%H:%M}-{chunk.end:%H:%M}" for chunk in chunks] == [
        "10:00-10:30",
        "10:30-11:00",
        "11:00-11:10",
    ]


def test_adjacent_days_merge_into_one_interval():
    assert merge_days_into_intervals([day(7), day(2), day(3), day(2)]) == [
        Interval.of_days(day(2), day(3)),
        Interval.of_days(day(7)),
    ]


def test_read_includes_start_and_excludes_end_and_null_timestamps(spark):
    timestamps = [
        august(2, "23:59:59.999999"),
        august(3, "00:00"),
        august(3, "23:59:59.999999"),
        august(4, "00:00"),
        None,
    ]
    source = make_source(
        spark,
        *(make_request(request_id, ts) for request_id, ts in enumerate(timestamps)),
    )
    assert [row.id for row in source.read(Interval.of_days(day(3))).collect()] == [1, 2]


def test_time_zone_aware_source_is_filtered_at_utc_midnight(spark):
    df = table(
        spark,
        "requests",
        [make_request(1, august(3, "01:59")), make_request(2, august(3, "02:00"))],
    )
    tz_aware_df = df.withColumn(
        "created_at", concat("created_at", lit("+02:00")).cast("timestamp_ltz")
    )
    assert TableSource(tz_aware_df).read(Interval.of_days(day(3))).select(
        "id", "created_at"
    ).collect() == [(2, august(3, "00:00"))]
