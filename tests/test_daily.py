"""Tests for the daily job: quality gate, failure logging and restart recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from proxylake.intervals import Interval
from proxylake.jobs.daily import run_day
from proxylake.jobs.extract import extract
from proxylake.jobs.refresh import FullRefresh, IncrementalRefresh, RefreshStrategy
from proxylake.jobs.retention import expire
from proxylake.plans.marts import ERROR_RATE, MARTS, union_marts
from proxylake.quality.alerts import parse_alerts
from proxylake.sources.failure_log import JobRun
from proxylake.sources.stores import ParquetStore
from tests.comparing import assert_same_rows
from tests.rows import (
    august,
    data_files,
    day,
    filed,
    populate_archive,
    make_request,
    count_requests_per_mart,
    make_source,
    corrupt_partitions,
)


class InterruptedStore(ParquetStore):
    def replace(self, name: str, df: DataFrame) -> None:
        if name == ERROR_RATE.name:
            raise InterruptedError("stopped between marts")
        super().replace(name, df)


@pytest.fixture(params=["full", "incremental"])
def refresh(request, tmp_path) -> RefreshStrategy:
    return (
        FullRefresh()
        if request.param == "full"
        else IncrementalRefresh(f"{tmp_path}/state")
    )


def test_published_marts_are_unchanged_until_invalid_day_is_fixed(spark, lake, refresh):
    valid = make_request(1, august(3))
    invalid = make_request(2, august(4), method="TRACE")
    corrected = make_request(2, august(4))
    assert run_day(
        make_source(spark, valid, invalid),
        lake,
        Interval.of_days(day(3)),
        refresh=refresh,
    ).passed
    published_files = data_files(lake.serving.root)

    report = run_day(
        make_source(spark, valid, invalid),
        lake,
        Interval.of_days(day(4)),
        JobRun("daily", "second"),
        refresh,
    )
    assert report.extracted == ("archive", True, 0, 1)
    assert report.exported == [(mart.name, False, 1, 1) for mart in MARTS]
    validation_result = report.verdict
    assert (
        str(validation_result)
        == "1 of 17 assertions failed; accepted_values(stg_requests.http_method): 1"
    )
    assert count_requests_per_mart(lake.marts) == [2] * 4
    assert data_files(lake.serving.root) == published_files

    assert run_day(
        make_source(spark, valid, corrected),
        lake,
        Interval.of_days(day(4)),
        refresh=refresh,
    ).passed
    assert count_requests_per_mart(lake.serving) == [2] * 4
    failures_df = lake.failures.read().select(
        "run_id", "task_id", "data_interval_start", "exception"
    )
    assert failures_df.collect() == [
        ("second", "test", august(4, "00:00"), str(validation_result))
    ]


def test_interrupted_run_publishes_nothing_and_recovers_on_rerun(spark, lake, refresh):
    populate_archive(
        lake.archive, make_request(1, august(3)), make_request(2, august(4))
    )
    source = make_source(spark, make_request(3, august(4)), make_request(4, august(4)))
    interval = Interval.of_days(day(4))
    stale_staging_dir = (
        f"{lake.archive.root}/.spark-staging-stopped/year=2026/month=08/day=04"
    )
    source.rows.write.parquet(stale_staging_dir)
    with pytest.raises(InterruptedError):
        run_day(
            source,
            replace(lake, marts=InterruptedStore(spark, lake.marts.root)),
            interval,
            refresh=refresh,
        )
    assert not any(lake.serving.exists(mart.name) for mart in MARTS)
    assert lake.failures.read().select("task_id", "exception").collect() == [
        ("build", "InterruptedError: stopped between marts")
    ]

    assert run_day(source, lake, interval, refresh=refresh).passed
    assert count_requests_per_mart(lake.serving) == [3] * 4


def test_failures_are_appended_as_json_lines_parsable_as_alerts(spark, lake):
    for run_id in ("first", "second"):
        with pytest.raises(ValueError, match="not one whole UTC day"):
            run_day(
                make_source(spark),
                lake,
                Interval(august(4), august(5)),
                JobRun("daily", run_id),
            )
    lines = [
        line
        for file in Path(lake.failures.folder).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["run_id"] for line in lines) == ["first", "second"]
    alerts_df = parse_alerts(spark.read.text(lake.failures.folder).toDF("line"))
    assert (
        alerts_df.select("valid", "task_id", "data_interval_end").collect()
        == [(True, "extract", august(5))] * 2
    )
    assert lake.archive.days() == []


def test_incremental_validation_matches_full_refresh_for_duplicate_ids_across_days(
    spark, lake, tmp_path
):
    incremental = IncrementalRefresh(f"{tmp_path}/state")
    populate_archive(
        lake.archive,
        make_request(1, august(2), method="get"),
        make_request(5, august(3)),
        filed(make_request(9, None), day(3)),
    )
    for batch in (
        [
            make_request(5, august(4), method="get"),
            make_request(5, august(4), method="x"),
        ],
        [make_request(6, august(4))],
    ):
        incremental.take_in(lake)
        extract(make_source(spark, *batch), lake.archive, Interval.of_days(day(4)))
        incremental.build(lake)
        assert_same_rows(
            incremental.test(lake).results, FullRefresh().test(lake).results
        )


def test_incremental_run_skips_unaffected_partitions(spark, lake, tmp_path):
    incremental = IncrementalRefresh(f"{tmp_path}/state")
    populate_archive(
        lake.archive, make_request(1, august(3)), make_request(2, august(4))
    )
    incremental.take_in(lake)
    corrupt_partitions(lake.archive, day(3))
    populate_archive(
        lake.archive, make_request(3, august(4)), make_request(4, august(4))
    )
    assert run_day(
        make_source(spark, make_request(5, august(5))),
        lake,
        Interval.of_days(day(5)),
        refresh=incremental,
    ).passed
    assert count_requests_per_mart(lake.serving) == [4] * 4


def test_marts_count_expired_days_once_before_and_after_file_deletion(lake, refresh):
    cross_cutoff_row = filed(make_request(2, august(4), duration_ms=5), day(3))
    populate_archive(
        lake.archive,
        make_request(1, august(3)),
        cross_cutoff_row,
        make_request(3, august(4)),
    )
    refresh.build(lake)
    rows_before_expiry = union_marts(lake.marts).collect()
    assert expire(lake, day(4)) == [day(3)]
    refresh.build(lake)
    assert_same_rows(union_marts(lake.marts), rows_before_expiry)

    for file in data_files(lake.archive.folder(day(3))):
        file.unlink()
    expire(lake, day(4))
    refresh.build(lake)
    assert_same_rows(union_marts(lake.marts), rows_before_expiry)
