"""Tests for archive maintenance jobs: rewrite scope, idempotency and recovery from interruption."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trim

from proxylake.jobs.backfill import ArchiveMismatchError, backfill, catch_up
from proxylake.jobs.history import REJECTED_LINE_SCHEMA, REJECTED_TABLE, load_dump
from proxylake.jobs.masking import mask_clients
from proxylake.jobs.reruns import apply_runs
from proxylake.jobs.retention import expire
from proxylake.jobs.upkeep import compact
from proxylake.jobs.upsert import DEAD_LETTER_TABLE, merge_feed
from proxylake.schemas import TABLE_SCHEMAS
from proxylake.sources import files
from proxylake.sources.archive import IncompleteRewriteError
from proxylake.sources.raw import RawArchive
from proxylake.streaming.ingest import ArchiveIngest
from tests.comparing import assert_same_rows
from tests.rows import (
    august,
    data_files,
    day,
    get_file_mtimes,
    filed,
    populate_archive,
    get_ids_by_day,
    make_message,
    make_request,
    make_source,
    table,
)


class InterruptedArchive(RawArchive):
    """Archive that commits only the day=03 partition, then raises to simulate an interrupted rewrite."""

    def _commit(self, partitioned_df: DataFrame) -> None:
        super()._commit(partitioned_df.filter("day = '03'"))
        raise InterruptedError


class TrimmingArchive(RawArchive):
    def _write(self, df: DataFrame, partition_date: Column) -> None:
        super()._write(df.withColumn("method", trim("method")), partition_date)


def test_backfill_is_idempotent_and_covers_empty_days(spark, lake):
    source = make_source(
        spark,
        make_request(1, august(3)),
        make_request(2, august(5)),
        make_request(3, august(6)),
        make_request(4, None),
    )
    for _ in range(2):
        report_df = backfill(source, lake.archive, day(3), day(5)).select(
            "day", "archived_rows", "verified"
        )
        assert_same_rows(
            report_df, [(day(3), 1, True), (day(4), 0, True), (day(5), 1, True)]
        )
    assert lake.archive.days() == [day(3), day(4), day(5)]


def test_backfill_fails_on_content_mismatch_with_equal_row_counts(spark, tmp_path):
    source = make_source(
        spark, make_request(1, august(3)), make_request(2, august(4), method="GET ")
    )
    with pytest.raises(ArchiveMismatchError, match="on 2026-08-04$"):
        backfill(source, TrimmingArchive(spark, str(tmp_path)), day(3), day(4))


def test_catch_up_writes_only_missing_and_recent_partitions(spark, lake):
    populate_archive(
        lake.archive,
        make_request(1, august(2)),
        make_request(2, august(4)),
        make_request(3, august(5)),
    )
    original_files = data_files(lake.archive.folder(day(2)))
    source = make_source(
        spark,
        *(
            make_request(10 + day_of_month, august(day_of_month))
            for day_of_month in (2, 3, 5, 6)
        )
    )
    report_df = catch_up(source, lake.archive, refresh_latest=2).orderBy("day")
    assert [row.action for row in report_df.collect()] == [
        "kept",
        "filled",
        "refreshed",
        "refreshed",
        "filled",
    ]
    assert get_ids_by_day(lake.archive) == {2: [1], 3: [13], 5: [15], 6: [16]}
    assert data_files(lake.archive.folder(day(2))) == original_files


def test_apply_runs_uses_only_latest_successful_full_day_run(spark, lake):
    populate_archive(
        lake.archive,
        *(
            make_request(day_of_month, august(day_of_month))
            for day_of_month in (3, 4, 5)
        )
    )
    original_files = data_files(lake.archive.folder(day(5)))
    runs = [
        {
            "run_seq": seq,
            "data_interval_start": august(start_day, "00:00"),
            "data_interval_end": august(end_day, "00:00"),
            "state": state,
        }
        for seq, (start_day, end_day, state) in enumerate(
            [
                (3, 4, "success"),
                (3, 4, "success"),
                (3, 4, "failed"),
                (5, 7, "success"),
                (4, 5, "success"),
            ]
        )
    ]
    extracted_rows = [
        {"run_seq": seq, **make_request(10 + seq, august(20))}
        for seq in (0, 1, 1, 2, 3, 99)
    ]
    for _ in range(2):
        apply_runs(
            lake.archive,
            table(spark, "extract_runs", runs),
            table(spark, "extract_rows", extracted_rows),
        )
        assert get_ids_by_day(lake.archive) == {3: [11, 11], 5: [5]}
    assert data_files(lake.archive.folder(day(5))) == original_files


def test_merge_moves_ids_across_partitions_and_dead_letters_undated_latest_records(
    spark, lake
):
    existing_rows = [
        make_request(1, august(3)),
        make_request(1, august(4)),
        make_request(None, august(4)),
        make_request(2, august(9)),
    ]
    populate_archive(lake.archive, *existing_rows)
    original_files = data_files(lake.archive.folder(day(9)))
    feed = [
        make_message(5, make_request(1, august(5))),
        make_message(4, make_request(1, august(6))),
        make_message(6, make_request(2, august(7))),
        make_message(7, make_request(2, None)),
    ]
    for _ in range(2):
        merge_feed(lake, table(spark, "request_feed", feed * 2))
        assert get_ids_by_day(lake.archive) == {4: [None], 5: [1], 9: [2]}
        assert lake.quarantine.read(
            DEAD_LETTER_TABLE, TABLE_SCHEMAS["request_feed"]
        ).select("feed_seq").collect() == [(7,)]
    assert data_files(lake.archive.folder(day(9))) == original_files


@pytest.mark.parametrize("streamed", [False, True])
def test_late_insert_rewrites_no_files_and_update_rewrites_only_affected_file(
    spark, lake, streamed
):
    def upsert_and_count_rewritten_files(*messages: dict) -> int:
        mtimes_before = get_file_mtimes(lake.archive.root)
        feed_df = table(spark, "request_feed", messages)
        if streamed:
            ArchiveIngest(lake.archive, lake.quarantine).write(feed_df, 0)
        else:
            merge_feed(lake, feed_df)
        return len(mtimes_before.items() - get_file_mtimes(lake.archive.root).items())

    populate_archive(
        replace(lake.archive, max_rows_per_file=2),
        *(make_request(request_id, august(3)) for request_id in range(1, 7))
    )
    assert (
        upsert_and_count_rewritten_files(make_message(1, make_request(7, august(3))))
        == 0
    )
    assert (
        upsert_and_count_rewritten_files(make_message(2, make_request(1, august(4))))
        == 1
    )
    assert get_ids_by_day(lake.archive) == {3: [2, 3, 4, 5, 6, 7], 4: [1]}


def test_merge_interrupted_between_files_is_completed_by_next_writer(
    spark, lake, monkeypatch
):
    populate_archive(
        lake.archive, make_request(1, august(3)), make_request(2, august(3))
    )
    remaining_installs = [files.install]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "install", lambda *args: remaining_installs.pop()(*args))
        merge_feed(
            lake,
            table(spark, "request_feed", [make_message(1, make_request(1, august(4)))]),
        )
    with pytest.raises(IncompleteRewriteError):
        lake.archive.read()
    populate_archive(lake.archive, make_request(3, august(5)))
    assert get_ids_by_day(lake.archive) == {3: [2], 4: [1], 5: [3]}


def test_compaction_skips_already_compacted_partitions_and_is_idempotent(lake):
    archive = lake.archive
    populate_archive(
        archive,
        make_request(1, august(2)),
        make_request(1, august(2, "13:00")),
        *[make_request(None, august(3))] * 2
    )
    populate_archive(
        replace(archive, max_rows_per_file=1),
        make_request(3, august(4)),
        make_request(4, august(4)),
    )
    populate_archive(
        replace(archive, order=("id",)),
        make_request(5, august(5, "20:00")),
        make_request(6, august(5, "10:00")),
    )
    mtimes_before = get_file_mtimes(archive.root)
    report_df = compact(archive).select("day", "dropped_copies", "files_after")
    assert_same_rows(
        report_df, [(day(2), 0, 1), (day(3), 1, 1), (day(4), 0, 1), (day(5), 0, 1)]
    )
    assert [row.id for row in archive.read([day(5)]).collect()] == [6, 5]

    mtimes_after = get_file_mtimes(archive.root)
    assert mtimes_before.keys() & mtimes_after.keys() == data_files(
        archive.folder(day(2))
    )
    compact(archive)
    assert get_file_mtimes(archive.root) == mtimes_after


def test_compaction_interrupted_between_partitions_loses_no_rows(spark, lake):
    mispartitioned_row = filed(make_request(2, august(4)), day(3))
    populate_archive(
        lake.archive,
        make_request(1, august(3)),
        make_request(1, august(3)),
        mispartitioned_row,
        make_request(3, august(4)),
    )
    with pytest.raises(InterruptedError):
        compact(InterruptedArchive(spark, lake.archive.root))
    assert_same_rows(
        spark.read.parquet(lake.archive.root).select("day", "id"), [(3, 1), (4, 3)]
    )
    with pytest.raises(IncompleteRewriteError):
        lake.archive.read([day(4)])

    report_df = compact(lake.archive).select(
        "day", "moved_out", "dropped_copies", "rows_after", "files_after"
    )
    assert_same_rows(report_df, [(day(3), 0, 0, 1, 1), (day(4), 0, 0, 2, 1)])
    assert get_ids_by_day(lake.archive) == {3: [1], 4: [2, 3]}

    assert len(lake.archive.leftovers()) == 1
    mask_clients(lake.archive, day(9))
    client_ips_per_file = (
        pq.ParquetFile(file).read()["client_ip"]
        for file in data_files(lake.archive.root)
    )
    assert {
        address
        for addresses in client_ips_per_file
        for address in addresses.to_pylist()
    } == {"192.0.2.0"}


def test_partial_compaction_rewrites_only_selected_and_destination_partitions(lake):
    mispartitioned_rows = [
        filed(make_request(1, august(4)), day(3)),
        filed(make_request(2, august(5)), day(4)),
    ]
    populate_archive(
        lake.archive,
        *mispartitioned_rows,
        make_request(3, august(5)),
        make_request(3, august(5))
    )
    compact(lake.archive, [day(3)])
    assert get_ids_by_day(lake.archive) == {4: [1, 2], 5: [3, 3]}


def test_reloading_dump_replaces_its_rows_and_preserves_extracted_rows(spark, lake):
    populate_archive(lake.archive, make_request(1, august(4)))
    dump = [
        {
            "line_no": 1,
            "id": "7",
            "created_at": "2026-08-03 23:30:00-01:00",
            "status_code": " 200.0 ",
        },
        {
            "line_no": 2,
            "id": "7",
            "created_at": "2026-08-03T10:00:00Z",
            "status_code": "NaN",
        },
        {"line_no": 3, "id": "8", "created_at": "yesterday", "status_code": "200.5"},
    ]
    for _ in range(2):
        load_dump(lake, table(spark, "request_history", dump))
        assert get_ids_by_day(lake.archive) == {3: [7], 4: [1, 7]}
    rejected_df = lake.quarantine.read(REJECTED_TABLE, REJECTED_LINE_SCHEMA).select(
        "line_no", "created_at", "rejected_for"
    )
    assert rejected_df.collect() == [(3, "yesterday", "status_code")]


def test_overlapping_dumps_coexist_and_corrected_dump_replaces_only_its_rows(
    spark, lake
):
    def load_and_get_rejected_timestamps(
        dump_name: str | None, *lines: tuple[str, str]
    ) -> list[str]:
        dump = [
            {"line_no": line_no, "id": id_, "created_at": created_at}
            for line_no, (id_, created_at) in enumerate(lines)
        ]
        load_dump(lake, table(spark, "request_history", dump), dump_name)
        return sorted(
            row.created_at
            for row in lake.quarantine.read(
                REJECTED_TABLE, REJECTED_LINE_SCHEMA
            ).collect()
        )

    load_and_get_rejected_timestamps(None, ("1", "2026-08-03 10:00:00"), ("2", "noon"))
    assert load_and_get_rejected_timestamps(
        "next", ("3", "2026-08-04 00:30:00+02:00"), ("4", "dusk")
    ) == ["dusk", "noon"]
    assert get_ids_by_day(lake.archive) == {3: [1, 3]}
    assert load_and_get_rejected_timestamps(
        "next", ("3", "2026-08-04 00:30:00"), ("4", "2026-08-04 20:00:00")
    ) == ["noon"]
    assert get_ids_by_day(lake.archive) == {3: [1], 4: [3, 4]}


def test_rewrite_preserves_row_lineage(spark, lake):
    dump_df = table(
        spark,
        "request_history",
        [{"line_no": 1, "id": "7", "created_at": "2026-08-03 10:00:00"}],
    )
    load_dump(lake, dump_df)
    merge_feed(
        lake,
        table(spark, "request_feed", [make_message(5, make_request(1, august(3)))]),
    )
    with pytest.raises(InterruptedError):
        compact(InterruptedArchive(spark, lake.archive.root))
    lake.archive.finish_pending()

    load_dump(lake, dump_df)
    stale_feed_df = table(
        spark, "request_feed", [make_message(4, make_request(1, august(9)))]
    )
    ArchiveIngest(lake.archive, lake.quarantine).write(stale_feed_df, 0)
    assert get_ids_by_day(lake.archive) == {3: [1, 7]}


def test_masking_skips_recent_partitions_and_is_idempotent(lake):
    masked_by_address = {
        "192.0.2.77": "192.0.2.0",
        "2001:db8:1:2::9": "2001:db8:1::",
        "::1": "::",
        "192.0.2.1:80": None,
    }
    old_requests = [
        make_request(1, august(3), client_ip=address, path="/find?name=me")
        for address in masked_by_address
    ]
    populate_archive(lake.archive, *old_requests, make_request(2, august(4)))
    assert mask_clients(lake.archive, day(4)) == [day(3)]
    assert mask_clients(lake.archive, day(4)) == []
    assert_same_rows(
        lake.archive.read().select("client_ip", "path", "user_agent"),
        [
            *((network, "/find", "tester") for network in masked_by_address.values()),
            ("192.0.2.1", "/", "tester/1.0"),
        ],
    )


def test_expired_partition_summary_contains_no_client_details(spark, lake):
    populate_archive(lake.archive, make_request(1, august(3)))
    expire(lake, day(4))
    summary_columns = spark.read.parquet(lake.archive.summaries.root).columns
    assert not {
        "id",
        "request_id",
        "path",
        "request_path",
        "client_ip",
        "user_agent",
    } & set(summary_columns)
