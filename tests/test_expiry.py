"""Tests that jobs writing to a lakehouse with expired partitions either count or quarantine every row."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from proxylake.functions.clock import date_of
from proxylake.intervals import Interval
from proxylake.jobs.backfill import backfill, catch_up
from proxylake.jobs.daily import run_day
from proxylake.jobs.history import EXPIRED_DAY_REASON, REJECTED_TABLE, load_dump
from proxylake.jobs.masking import mask_clients
from proxylake.jobs.refresh import FullRefresh, IncrementalRefresh
from proxylake.jobs.retention import expire
from proxylake.jobs.upkeep import compact
from proxylake.jobs.upsert import DEAD_LETTER_TABLE, merge_feed
from proxylake.plans.incremental import IncrementalMarts
from proxylake.plans.marts import ERROR_RATE, union_marts
from proxylake.plans.summary import filter_single_grain
from proxylake.quality.gates import publish_clean_rows, publish_passing_days
from proxylake.sources import files
from proxylake.sources.archive import open_summary_archive
from proxylake.sources.failure_log import JobRun
from proxylake.sources.lakehouse import Lakehouse
from proxylake.streaming.ingest import ArchiveIngest
from tests.comparing import assert_same_rows
from tests.rows import (
    august,
    data_files,
    day,
    filed,
    populate_archive,
    get_ids_by_day,
    make_message,
    make_request,
    count_requests_per_mart,
    make_source,
    table,
)


@pytest.fixture
def aged(lake) -> Lakehouse:
    """Return a lakehouse with one request on August 3 (expired but not yet deleted) and one on August 5."""
    populate_archive(
        lake.archive, make_request(1, august(3)), make_request(2, august(5))
    )
    expire(lake, day(4))
    return lake


@pytest.mark.parametrize("incremental", [False, True])
def test_rerunning_expired_day_replaces_its_summary(spark, aged, tmp_path, incremental):
    refresh = IncrementalRefresh(f"{tmp_path}/state") if incremental else FullRefresh()
    source = make_source(
        spark, *(make_request(request_id, august(3)) for request_id in (1, 7, 8))
    )
    raw_files = data_files(aged.archive.root)
    report = run_day(source, aged, Interval.of_days(day(3)), refresh=refresh)
    assert report.passed and report.extracted == ("archive", True, 1, 3)
    assert count_requests_per_mart(aged.serving) == [4] * 4
    assert data_files(aged.archive.root) == raw_files


def test_incremental_marts_use_latest_extract_of_expired_day(spark, aged, tmp_path):
    marts = IncrementalMarts(
        aged.archive,
        open_summary_archive(spark, f"{tmp_path}/summaries"),
        aged.marts,
        [ERROR_RATE],
    )
    marts.rebuild()
    aged.archive.replace_day(
        day(3),
        table(
            spark, "requests", [make_request(7, august(3)), make_request(8, august(3))]
        ),
    )
    marts.refresh([day(3)])
    assert_same_rows(ERROR_RATE.read(aged.marts).select("total_requests"), [(2,), (1,)])


def test_catch_up_skips_expired_days_and_backfill_verifies_their_summaries(spark, aged):
    source = make_source(
        spark,
        make_request(6, august(2)),
        make_request(7, august(3)),
        make_request(8, august(3)),
    )
    report_df = catch_up(source, aged.archive, refresh_latest=0).select(
        "day", "action", "rows_after"
    )
    assert_same_rows(
        report_df, [(day(2), "filled", 1), (day(3), "expired", 1), (day(5), "kept", 1)]
    )
    report_df = backfill(source, aged.archive, day(3), day(4)).select(
        "day", "archived_rows", "verified"
    )
    assert_same_rows(report_df, [(day(3), 2, True), (day(4), 0, True)])
    assert get_ids_by_day(aged.archive.with_lingering_days()) == {3: [1], 5: [2]}


def test_row_level_writes_to_expired_day_are_quarantined(spark, aged):
    merge_feed(
        aged,
        table(spark, "request_feed", [make_message(1, make_request(2, august(3)))]),
    )
    late_df = table(
        spark, "request_feed", [make_message(2, make_request(9, august(1)))]
    )
    ArchiveIngest(aged.archive, aged.quarantine).write(late_df, 0)
    load_dump(
        aged,
        table(
            spark,
            "request_history",
            [{"line_no": 1, "id": "7", "created_at": "2026-08-03 10:00:00"}],
        ),
    )
    assert_same_rows(aged.quarantine.read(DEAD_LETTER_TABLE).select("id"), [(2,), (9,)])
    assert aged.quarantine.read(REJECTED_TABLE).select(
        "id", "rejected_for"
    ).collect() == [("7", EXPIRED_DAY_REASON)]
    assert get_ids_by_day(aged.archive.with_lingering_days()) == {3: [1], 5: [2]}


def test_row_moved_across_cutoff_counts_once_after_interrupted_compaction(
    aged, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    populate_archive(aged.archive, *[filed(make_request(3, august(3)), day(4))] * 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "install", raise_interrupted)
        compact(aged.archive)
    compact(aged.archive)
    assert aged.archive.size_of(day(3)) == 2 and get_ids_by_day(aged.archive) == {
        5: [2]
    }


def test_masking_includes_expired_partitions_not_yet_deleted(aged):
    mask_clients(aged.archive, day(4))
    (file,) = data_files(aged.archive.folder(day(3)))
    assert pq.ParquetFile(file).read()["client_ip"].to_pylist() == ["192.0.2.0"]


@pytest.mark.parametrize("by_day", [False, True])
def test_quality_gate_reports_and_marts_are_unchanged_by_expiry(lake, by_day):
    def publish_and_collect() -> tuple[list, list]:
        requests_df = lake.archive.read()
        report_df = (
            publish_passing_days(requests_df, lake, JobRun("gate"))
            if by_day
            else publish_clean_rows(requests_df, lake)
        )
        return report_df.collect(), union_marts(lake.serving).collect()

    duplicate_row = make_request(3, august(2))
    cross_day_row = make_request(6, august(3))
    invalid_rows = [
        make_request(2, august(2), method="get"),
        *[make_request(None, august(2))] * 2,
    ]
    conflicting_rows = [
        make_request(4, august(2)),
        make_request(4, august(2), path="/other"),
    ]
    valid_rows = [make_request(1, august(1)), make_request(9, august(6))]
    # A retained day passes once the other copy of its id expires, so only the row-level case duplicates across the cutoff.
    populate_archive(
        lake.archive,
        *valid_rows,
        *invalid_rows,
        *conflicting_rows,
        duplicate_row,
        duplicate_row,
        cross_day_row,
        filed(cross_day_row, day(2 if by_day else 4)),
    )
    results_before_expiry = publish_and_collect()
    expire(lake, day(4))
    for actual, expected in zip(
        publish_and_collect(), results_before_expiry, strict=True
    ):
        assert_same_rows(actual, expected)


def get_expired_request_counts(lake: Lakehouse) -> list[tuple]:
    """Return expired request counts grouped by day of month, ``faulty``, ``repeated_id`` and ``fate``."""
    grouped = filter_single_grain(lake.archive.read_expired()).groupBy(
        "day", "faulty", "repeated_id", "fate"
    )
    return grouped.sum("requests").collect()


def corrupt_text_columns(lake: Lakehouse, day_of_month: int) -> None:
    """Simulate corruption by overwriting a partition's ``method`` and ``path`` with floats, so reading them fails."""
    for file in data_files(lake.archive.folder(day(day_of_month))):
        arrow_table = pq.ParquetFile(file).read()
        for name in ("method", "path"):
            arrow_table = arrow_table.set_column(
                arrow_table.schema.get_field_index(name),
                name,
                pa.array([0.5] * len(arrow_table)),
            )
        pq.write_table(arrow_table, file)
        file.with_name(f".{file.name}.crc").unlink()


def test_expiry_and_rerun_read_only_ids_from_partition_with_no_shared_ids(spark, lake):
    cross_day_row = make_request(1, august(3))
    populate_archive(
        lake.archive,
        cross_day_row,
        filed(cross_day_row, day(4)),
        make_request(50, august(6)),
        make_request(50, august(6), path="/other"),
    )
    corrupt_text_columns(lake, 6)
    expire(lake, day(4))
    assert_same_rows(get_expired_request_counts(lake), [(3, False, True, "copy", 1)])
    lake.archive.replace_day(
        day(3),
        table(
            spark, "requests", [make_request(7, august(3)), make_request(99, august(3))]
        ),
    )
    assert_same_rows(get_expired_request_counts(lake), [(3, False, False, "clean", 2)])


def test_compaction_across_cutoff_skips_text_columns_of_already_compact_partition(aged):
    populate_archive(
        aged.archive,
        filed(make_request(3, august(3)), day(4)),
        *[make_request(4, august(4))] * 2,
    )
    corrupt_text_columns(aged, 5)
    compact(aged.archive)
    assert aged.archive.size_of(day(3)) == 2 and get_ids_by_day(aged.archive) == {
        4: [4],
        5: [2],
    }


@pytest.mark.parametrize("number", [None, 0, -(2**63)])
def test_expiring_row_identical_to_retained_row_is_marked_duplicate_for_any_id(
    lake, number
):
    duplicate_row = make_request(number, august(3))
    populate_archive(lake.archive, duplicate_row, filed(duplicate_row, day(6)))
    expire(lake, day(4))
    assert_same_rows(
        get_expired_request_counts(lake),
        [(3, number is None, number is not None, "copy", 1)],
    )


def test_write_to_expired_day_detects_id_conflicts_in_null_partition_and_same_batch(
    spark, aged
):
    aged.archive.replace_days(
        [None],
        table(spark, "requests", [make_request(7, august(9))]),
        lit(None).cast("date"),
    )
    conflicting_rows = [
        make_request(7, august(2)),
        make_request(8, august(2)),
        make_request(8, august(5)),
    ]
    batch_df = table(
        spark,
        "requests",
        [
            *conflicting_rows,
            make_request(2, august(2)),
            make_request(None, august(2), path=None),
        ],
    )
    aged.archive.replace_days([day(2), day(3), day(5)], batch_df, date_of("created_at"))
    expected = [
        (2, False, True, "quarantined", 2),
        (2, False, False, "clean", 1),
        (2, True, False, "quarantined", 1),
    ]
    assert_same_rows(get_expired_request_counts(aged), expected)
    aged.archive.replace_day(day(2), table(spark, "requests", []))
    assert get_expired_request_counts(aged) == []


def test_compaction_across_cutoff_detects_id_conflicts_in_rewritten_and_untouched_partitions(
    aged,
):
    mispartitioned_rows = [
        filed(make_request(request_id, august(2)), day(4))
        for request_id in (2, 3, 4, 4, None)
    ]
    populate_archive(
        aged.archive,
        *mispartitioned_rows,
        filed(make_request(3, august(6)), day(4)),
        filed(make_request(None, None), day(4)),
    )
    compact(aged.archive)
    moved_counts = [
        (2, False, True, "quarantined", 2),
        (2, False, False, "clean", 1),
        (2, True, False, "quarantined", 1),
    ]
    assert_same_rows(
        get_expired_request_counts(aged), [*moved_counts, (3, False, False, "clean", 1)]
    )
    assert get_ids_by_day(aged.archive) == {4: [None], 5: [2], 6: [3]}
