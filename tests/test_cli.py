"""Tests for the CLI, invoked as a scheduler would invoke it."""

import json
from collections.abc import Callable
from inspect import signature

import pytest

from proxylake.cli.catalog import REPORTS, STREAMS, read_stream_input, build_stream_job
from proxylake.cli.main import EXIT_ASSERTIONS_FAILED, build_parser, main
from proxylake.cli.options import CommandContext
from proxylake.plans.marts import ERROR_RATE
from proxylake.quality.alerts import ALERT_SCHEMA, ALERTS_TABLE
from proxylake.sources.archive import Archive
from proxylake.streaming.digest import NOTIFICATION_SCHEMA, OUTBOX_TABLE
from tests.rows import (
    august,
    day,
    populate_archive,
    get_ids_by_day,
    make_message,
    make_request,
    write_tables,
)

RERUN_FIELDS = {
    "data_interval_start": august(6, "00:00"),
    "data_interval_end": august(7, "00:00"),
    "state": "success",
}


@pytest.fixture
def run(spark, lake, tmp_path) -> Callable[..., int]:
    """Return a CLI runner that expands ``{data}`` to the data directory and ``{lake}`` and ``{source}`` to options."""
    data_dir = write_tables(
        tmp_path,
        requests=[
            make_request(1, august(3)),
            make_request(2, august(4), duration_ms=-1),
            make_request(3, august(5), path="/last"),
        ],
        request_feed=[make_message(1, make_request(2, august(4)))],
        request_history=[
            {"line_no": 1, "id": "9", "created_at": "2026-08-01 10:00:00"}
        ],
        extract_runs=[{"run_seq": 1, **RERUN_FIELDS}],
        extract_rows=[{"run_seq": 1, **make_request(6, august(6))}] * 2,
        check_rules=[
            {"rule_id": 1, "column_name": "duration_ms", "check_type": "non_negative"}
        ],
    )
    placeholders = {
        "data": data_dir,
        "lake": f"--lake {tmp_path}/lake",
        "source": f"--source {data_dir}/requests.parquet",
    }
    return lambda command: main(command.format(**placeholders).split(), spark)


def get_served_days(lake) -> list[int]:
    return sorted(row.day.day for row in ERROR_RATE.read(lake.serving).collect())


def test_exit_code_indicates_whether_day_was_published(run, lake, capsys):
    assert run("daily {source} {lake} --start 2026-08-03") == 0
    assert (
        run("daily {source} {lake} --start 2026-08-04T02:00+02:00 --run-id nightly")
        == EXIT_ASSERTIONS_FAILED
    )
    assert "non_negative(stg_requests.duration_ms): 1" in capsys.readouterr().out
    assert lake.failures.read().select("dag_id", "run_id").collect() == [
        ("daily", "nightly")
    ]
    assert get_served_days(lake) == [3]
    run("pending {lake}")
    assert capsys.readouterr().out.count("added") == 3


def test_stages_can_run_individually(run, lake, capsys):
    run("extract {source} {lake} --start 2026-08-05 --end 2026-08-06")
    run("build {lake} --incremental")
    assert run("test {lake} --incremental") == 0
    run("publish {lake}")
    run("dashboard {lake}")
    assert get_served_days(lake) == [5]
    stdout = capsys.readouterr().out
    assert "overall_error_rate" in stdout
    assert all(
        f"{target}: written, 0 rows before, 1 after\n" in stdout
        for target in ("archive", ERROR_RATE.name)
    )


def test_extract_reports_emptied_partition(spark, run, tmp_path, capsys):
    populate_archive(
        Archive(spark, f"{tmp_path}/bucket/raw/requests"), make_request(8, august(9))
    )
    assert (
        run("extract {source} {lake} --bucket file://{data}/bucket --start 2026-08-09")
        == 0
    )
    assert (
        capsys.readouterr().out
        == "archive: written, 1 rows before, 0 after (EMPTIED)\n"
    )


def test_ingestion_and_maintenance_commands_update_archive(
    spark, run, lake, tmp_path, capsys
):
    populate_archive(
        Archive(spark, f"{tmp_path}/inherited"), make_request(8, august(2))
    )
    run("backfill {source} {lake} --first 2026-08-03")
    run("catch-up {source} {lake}")
    run(
        "apply-reruns {lake} --runs {data}/extract_runs.parquet --input {data}/extract_rows.parquet"
    )
    run("merge-feed {lake} --input {data}/request_feed.parquet")
    run("load-dump {lake} --input {data}/request_history.parquet")
    run("import-archive {lake} --input {data}/inherited")
    run("compact {lake} --first 2026-08-06")
    assert get_ids_by_day(lake.archive) == {
        1: [9],
        2: [8],
        3: [1],
        4: [2],
        5: [3],
        6: [6],
    }
    assert lake.archive.read([day(4)]).first().duration_ms == 10

    run("mask {lake} --before 2026-08-03")
    assert lake.archive.read([day(2)]).first().client_ip == "192.0.2.0"

    capsys.readouterr()
    run("expire {lake} --before 2026-08-02")
    assert capsys.readouterr().out.split() == [lake.archive.folder(day(1))]


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("probe {source}", "id", [1, 2, 3]),
        ("preview {source} --start 2026-08-05", "path", ["/last"]),
        ("inventory {lake}", "row_count", [1, 1]),
        ("read {lake} --start 2026-08-03T13:00 --end 2026-08-09", "request_id", [2]),
        (
            "reconcile {source} {lake} --first 2026-08-04 --last 2026-08-05",
            "finding",
            ["not_archived"],
        ),
        ("test-rules {lake} --input {data}/check_rules.parquet", "status", ["fail"]),
        ("report slowest {lake} --last 2026-08-03", "id", [1]),
        (
            "restatement {source} {lake} --first 2026-08-03 --last 2026-08-05",
            "change",
            ["added"],
        ),
        ("arrivals --input {data}/request_feed.parquet", "lookback_days", [0]),
        ("anomalies {lake} --first 2026-08-03", "requests", [0] * 23 + [1]),
        (
            "forecast {lake} --first 2026-08-03 --last 2026-08-04",
            "upstream",
            ["api"] * 168,
        ),
        ("publish-clean-rows {lake}", "quarantined_rows", [0, 1]),
        ("publish-clean-days {lake}", "published", [False, True]),
    ],
)
def test_output_option_writes_full_result(
    spark, run, lake, tmp_path, line, column, expected
):
    populate_archive(
        lake.archive,
        make_request(1, august(3)),
        make_request(2, august(4), duration_ms=-1),
    )
    assert run(line + " --output {data}/result") == 0
    assert (
        sorted(
            row[column] for row in spark.read.parquet(f"{tmp_path}/result").collect()
        )
        == expected
    )


def test_train_and_score_run_as_separate_commands(spark, run, lake, tmp_path):
    populate_archive(
        lake.archive,
        *[make_request(1, august(3), duration_ms=99)] * 20,
        make_request(2, august(4)),
    )
    run("train latency {lake} --model {data}/model --last 2026-08-03")
    run(
        "score latency {lake} --model {data}/model --first 2026-08-04 --output {data}/result"
    )
    scored_df = spark.read.parquet(f"{tmp_path}/result").select("id", "expected_ms")
    assert scored_df.collect() == [(2, pytest.approx(99, rel=0.01))]


def test_logged_failures_are_written_to_alerts_table_and_outbox(run, lake):
    populate_archive(
        lake.archive, make_request(2, august(4), duration_ms=-1, method=None)
    )
    run("test-days {lake}")
    run("load-alerts {lake} --input {data}/lake/failures")
    run("stream alert-digest {lake} --input {data}/lake/failures")
    assert lake.marts.read(ALERTS_TABLE, ALERT_SCHEMA).count() == 2
    assert lake.serving.read(OUTBOX_TABLE, NOTIFICATION_SCHEMA).select(
        "dag_id", "alerts"
    ).collect() == [("test-days", 2)]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_job_accepts_its_input_schema(lake, tmp_path, name):
    assert (
        build_stream_job(name, lake, f"{tmp_path}/state")
        .transform(read_stream_input(name, lake, str(tmp_path)))
        .isStreaming
    )


def test_additive_stream_rejects_archive_as_input(lake):
    populate_archive(lake.archive, make_request(1, august(3)))
    with pytest.raises(ValueError, match="count twice"):
        read_stream_input("latency", lake, lake.archive.root)


def test_reports_require_only_archived_rows():
    for report in REPORTS.values():
        signature(report).bind("archived rows")


def test_credentials_are_loaded_from_file_and_omitted_from_repr(spark, tmp_path):
    # Dummy password, used only in this test.
    (tmp_path / "options.json").write_text(
        json.dumps({"password": "not-a-real-one", "fetchsize": 50})
    )
    command = (
        f"daily --start 2026-08-03 --lake /lake --archive /elsewhere --source jdbc:postgresql://proxy.example/logs "
        f"--source-options {tmp_path}/options.json --serving jdbc:postgresql://marts.example/marts "
        f"--serving-options {tmp_path}/options.json"
    )
    ctx = CommandContext(spark, build_parser().parse_args(command.split()))
    assert (
        ctx.source.properties
        == ctx.lake.serving.properties
        == {"password": "not-a-real-one", "fetchsize": "50"}
    )
    assert ctx.lake.archive.root == "/elsewhere"
    assert "not-a-real-one" not in repr((ctx.source, ctx.lake))
