"""Streaming job tests, including recovery from a failure between the batch write and the checkpoint commit."""

import json
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from proxylake.intervals import Interval
from proxylake.jobs.extract import extract
from proxylake.jobs.upkeep import compact
from proxylake.jobs.upsert import merge_feed
from proxylake.plans.marts import (
    ERROR_RATE,
    LATENCY_PERCENTILES,
    TRAFFIC_BY_HOUR,
    TRAFFIC_BY_UPSTREAM,
)
from proxylake.plans.staging import stage_requests
from proxylake.schemas import REQUEST_SCHEMA, TABLE_SCHEMAS
from proxylake.streaming.digest import (
    STORED_ALERT_SCHEMA,
    NOTIFICATION_SCHEMA,
    OUTBOX_TABLE,
    AlertDigest,
)
from proxylake.streaming.feed import (
    CLOSED_HOUR_SCHEMA,
    CLOSED_HOURS_TABLE,
    MESSAGE_SCHEMA,
    ClosedHours,
    LiveErrorRate,
)
from proxylake.streaming.ingest import ArchiveIngest
from proxylake.streaming.marts import LIVE_LATENCY_TABLE, LiveLatency, LiveMart
from proxylake.streaming.monitors import (
    ERROR_ALERT_SCHEMA,
    ERROR_ALERTS_TABLE,
    HOURLY_QUALITY_SCHEMA,
    HOURLY_QUALITY_TABLE,
    QUARANTINED_REQUEST_SCHEMA,
    ErrorAlerts,
    QualityMonitor,
)
from proxylake.streaming.replay import read_parquet_stream, replay
from proxylake.streaming.runtime import BatchLog, StreamJob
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
    make_source,
    table,
)


class FailBeforeCommitJob(StreamJob):
    def __init__(self, job: StreamJob) -> None:
        self.job, self.transform = job, job.transform
        self.output_mode = job.output_mode
        self.settings = job.settings

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.job.write(batch, batch_id)
        raise InterruptedError("stopped before the commit")


class StreamJobHarness:
    """Append rows to one input table and run a job on them, resuming from the same checkpoint each time."""

    def __init__(
        self, spark: SparkSession, folder: Path, name: str, job: StreamJob
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.name = name
        self.job = job

    def deliver(self, *records: Mapping, with_a_stop: bool = False) -> None:
        table(self.spark, self.name, records).write.parquet(
            f"{self.folder}/landed", mode="append"
        )
        if with_a_stop:
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                self._run(FailBeforeCommitJob(self.job))
        self._run(self.job)

    def _run(self, job: StreamJob) -> None:
        stream = read_parquet_stream(
            self.spark, f"{self.folder}/landed", TABLE_SCHEMAS[self.name]
        )
        job.start(stream, f"{self.folder}/checkpoint").awaitTermination()


class BatchRecorder(StreamJob):
    def __init__(self) -> None:
        self.starts, self.batches = 0, {}

    def transform(self, stream: DataFrame) -> DataFrame:
        self.starts += 1
        return stream

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.batches[self.starts, batch_id] = sorted(row.id for row in batch.collect())


def test_replay_is_independent_of_file_count_and_restarts_after_each_batch(
    spark, tmp_path
):
    requests_df = table(
        spark,
        "requests",
        [make_request(request_id, august(3)) for request_id in range(70)],
    )
    recorders = {1: BatchRecorder(), 7: BatchRecorder()}
    for num_files, recorder in recorders.items():
        requests_df.repartition(num_files).write.parquet(
            f"{tmp_path}/{num_files}/requests.parquet"
        )
        replay(spark, f"{tmp_path}/{num_files}", "requests", recorder)
    batches = recorders[1].batches
    assert batches == recorders[7].batches and list(batches) == [(1, 0), (2, 1), (3, 2)]
    assert sorted(
        request_id for batch in batches.values() for request_id in batch
    ) == list(range(70))


def test_live_mart_matches_batch_mart_after_archive_rewrites(spark, lake, tmp_path):
    archive = lake.archive
    job = LiveMart(TRAFFIC_BY_HOUR, lake.marts, f"{tmp_path}/shares")

    def refresh_live_mart() -> DataFrame:
        job.start(
            read_parquet_stream(spark, archive.root, REQUEST_SCHEMA),
            f"{tmp_path}/checkpoint",
        ).awaitTermination()
        return TRAFFIC_BY_HOUR.read(lake.marts)

    mispartitioned = filed(make_request(3, august(5)), day(4))
    populate_archive(
        archive,
        make_request(1, august(2)),
        make_request(2, august(3, "09:00")),
        mispartitioned,
        mispartitioned,
    )
    assert_same_rows(
        refresh_live_mart(), TRAFFIC_BY_HOUR.build(stage_requests(archive.read()))
    )
    for day_of_month in (2, 3):
        extract(
            make_source(spark, make_request(7, august(3)), make_request(8, august(3))),
            archive,
            Interval.of_days(day(day_of_month)),
        )
    compact(archive)
    assert_same_rows(
        refresh_live_mart(), TRAFFIC_BY_HOUR.build(stage_requests(archive.read()))
    )

    merge_feed(
        lake,
        table(spark, "request_feed", [make_message(1, make_request(8, august(6)))]),
    )
    rows_before_expiry = TRAFFIC_BY_HOUR.build(stage_requests(archive.read())).collect()
    for file in data_files(archive.folder(day(5))):
        file.unlink()
    assert_same_rows(refresh_live_mart(), rows_before_expiry)


def test_late_row_updates_its_event_time_hour(spark, lake, tmp_path):
    harness = StreamJobHarness(
        spark,
        tmp_path,
        "requests",
        LiveMart(TRAFFIC_BY_HOUR, lake.marts, f"{tmp_path}/shares"),
    )
    harness.deliver(
        make_request(1, august(3)), make_request(2, august(30), response_size=None)
    )
    harness.deliver(
        make_request(1, august(3, "12:59")), make_request(3, None), with_a_stop=True
    )
    assert_same_rows(
        TRAFFIC_BY_HOUR.read(lake.marts),
        [(august(3), 2, 200), (august(30), 1, None), (None, 1, 100)],
    )


def test_mean_is_updated_incrementally_across_batches(spark, lake, tmp_path):
    harness = StreamJobHarness(
        spark,
        tmp_path,
        "requests",
        LiveMart(TRAFFIC_BY_UPSTREAM, lake.serving, f"{tmp_path}/shares"),
    )
    harness.deliver(
        *(make_request(i, august(3), upstream=None, duration_ms=i) for i in (1, 2))
    )
    assert_same_rows(TRAFFIC_BY_UPSTREAM.read(lake.serving), [(None, 2, 1.5, 0)])
    harness.deliver(
        make_request(3, None, upstream=None, duration_ms=5, status_code=500),
        with_a_stop=True,
    )
    assert_same_rows(TRAFFIC_BY_UPSTREAM.read(lake.serving), [(None, 3, 2.67, 1)])


def test_live_latency_counts_all_rows_but_excludes_invalid_durations_from_percentiles(
    spark, lake, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, "requests", LiveLatency(lake.marts))
    harness.deliver(
        make_request(1, august(3), duration_ms=0),
        make_request(2, august(3), duration_ms=-9),
    )
    harness.deliver(
        make_request(3, august(3), duration_ms=1000),
        make_request(4, None, duration_ms=None),
        with_a_stop=True,
    )
    tail_latency = pytest.approx(1000, rel=0.01)
    assert lake.marts.read(LIVE_LATENCY_TABLE, LATENCY_PERCENTILES.schema).orderBy(
        "day"
    ).collect() == [
        (None, 1, None, None, None),
        (august(3, "00:00"), 3, 0.0, tail_latency, tail_latency),
    ]


def test_correction_retracts_counts_of_previous_version(spark, lake, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, "request_feed", LiveErrorRate(lake.marts, f"{tmp_path}/totals")
    )
    harness.deliver(
        make_message(1, make_request(-1, august(3), status_code=500)),
        make_message(9, make_request(2, None, status_code=404)),
    )
    assert_same_rows(
        ERROR_RATE.read(lake.marts),
        [(august(3, "00:00"), 1, 1, 1.0), (None, 1, 1, 1.0)],
    )
    correction = make_message(2, make_request(-1, august(4)))
    stale_message = make_message(8, make_request(2, august(5)))
    harness.deliver(correction, correction, stale_message, with_a_stop=True)
    assert_same_rows(
        ERROR_RATE.read(lake.marts),
        [(august(4, "00:00"), 1, 0, 0.0), (None, 1, 1, 1.0)],
    )


def test_archive_ingest_keeps_latest_version_across_partitions(spark, lake, tmp_path):
    archive = lake.archive
    harness = StreamJobHarness(
        spark, tmp_path, "request_feed", ArchiveIngest(archive, lake.quarantine)
    )
    harness.deliver(
        make_message(1, make_request(1, august(3))),
        make_message(2, make_request(2, None)),
        make_message(9, make_request(3, august(9))),
    )
    files_before = data_files(archive.folder(day(9)))
    updates = [
        make_message(3, make_request(1, None)),
        make_message(4, make_request(2, august(4))),
    ]
    harness.deliver(
        *updates,
        make_message(8, make_request(3, august(8))),
        make_message(9, make_request(3, august(9))),
        with_a_stop=True,
    )
    assert get_ids_by_day(archive) == {None: [1], 4: [2], 9: [3]}
    assert data_files(archive.folder(day(9))) == files_before


def test_request_counts_as_missed_until_on_time_message_arrives(spark, lake, tmp_path):
    job = ClosedHours(
        lake.marts,
        BatchLog(spark, f"{tmp_path}/late", MESSAGE_SCHEMA),
        f"{tmp_path}/totals",
    )
    harness = StreamJobHarness(spark, tmp_path, "request_feed", job)
    late = make_message(2, make_request(1, august(3, "12:30")), august(3, "15:00"))
    harness.deliver(late, late, make_message(5, make_request(9, None)))
    assert_same_rows(
        lake.marts.read(CLOSED_HOURS_TABLE, CLOSED_HOUR_SCHEMA), [(august(3), 0, 1, 1)]
    )
    on_time = make_message(
        1, make_request(1, august(3, "12:30")), august(3, "14:59:59.999999")
    )
    also_late = make_message(3, make_request(2, august(3)), august(9))
    harness.deliver(late, on_time, also_late, with_a_stop=True)
    assert_same_rows(
        lake.marts.read(CLOSED_HOURS_TABLE, CLOSED_HOUR_SCHEMA), [(august(3), 1, 2, 1)]
    )
    assert_same_rows(
        job.late_messages.read(), table(spark, "request_feed", [late, also_late])
    )


def test_alert_is_retracted_when_late_rows_lower_error_rate(spark, lake, tmp_path):
    def read_alerts() -> DataFrame:
        return lake.marts.read(ERROR_ALERTS_TABLE, ERROR_ALERT_SCHEMA).select(
            "window_start", "requests"
        )

    harness = StreamJobHarness(spark, tmp_path, "requests", ErrorAlerts(lake.marts))
    harness.deliver(
        *[make_request(1, august(3, "12:00"), status_code=503)] * 3,
        *[make_request(2, august(3, "12:01"))] * 12,
    )
    assert_same_rows(
        read_alerts(), [(august(3, start), 15) for start in ("11:50", "11:55", "12:00")]
    )
    harness.deliver(make_request(3, august(3, "11:59")), with_a_stop=True)
    assert_same_rows(read_alerts(), [(august(3, "12:00"), 15)])


def test_each_request_is_routed_to_clean_or_quarantine_exactly_once(
    spark, lake, tmp_path
):
    job = QualityMonitor(
        lake.marts,
        clean=BatchLog(spark, f"{tmp_path}/clean", REQUEST_SCHEMA),
        quarantine=BatchLog(
            spark, f"{tmp_path}/quarantine", QUARANTINED_REQUEST_SCHEMA
        ),
        folder=f"{tmp_path}/totals",
    )
    harness = StreamJobHarness(spark, tmp_path, "requests", job)
    harness.deliver(
        make_request(1, august(3)), make_request(2, august(3), upstream=None)
    )
    harness.deliver(
        make_request(3, august(3)),
        make_request(4, august(3), method="get", response_size=-1),
        with_a_stop=True,
    )
    assert_same_rows(job.clean.read().select("id"), [(1,), (3,)])
    assert_same_rows(
        job.quarantine.read().select("id", "reasons"),
        [
            (2, ["not_null(upstream)"]),
            (4, ["accepted_values(method)", "non_negative(response_size)"]),
        ],
    )
    assert_same_rows(
        lake.marts.read(HOURLY_QUALITY_TABLE, HOURLY_QUALITY_SCHEMA),
        [(august(3), 4, 1, 1, 1, 2, 2)],
    )


def test_late_alert_merges_two_notifications(spark, lake, tmp_path):
    def make_alert(alerted_at: datetime, run_id: str | None) -> dict:
        fields = {
            "alerted_at": f"{alerted_at}+00:00",
            "dag_id": "load",
            "task_id": "extract",
            "run_id": run_id,
        }
        return {"line": json.dumps(fields)}

    def read_outbox() -> DataFrame:
        return lake.marts.read(OUTBOX_TABLE, NOTIFICATION_SCHEMA).select(
            "first_alerted_at", "alerts", "runs"
        )

    job = AlertDigest(
        lake.marts, BatchLog(spark, f"{tmp_path}/alerts", STORED_ALERT_SCHEMA)
    )
    harness = StreamJobHarness(spark, tmp_path, "alert_log", job)
    first_batch = [
        make_alert(august(1), "a"),
        make_alert(august(3, "20:00"), "a"),
        make_alert(august(4, "08:00"), "b"),
    ]
    harness.deliver(*first_batch)
    assert_same_rows(
        read_outbox(),
        [(august(1), 1, 1), (august(3, "20:00"), 1, 1), (august(4, "08:00"), 1, 1)],
    )
    harness.deliver(
        make_alert(august(4, "02:00"), None),
        first_batch[2],
        {"line": "not an alert"},
        with_a_stop=True,
    )
    assert_same_rows(read_outbox(), [(august(1), 1, 1), (august(3, "20:00"), 3, 2)])
