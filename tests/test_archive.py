"""Tests for the storage layout of the day-partitioned archive."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from proxylake.functions.clock import date_of
from proxylake.intervals import Interval
from proxylake.jobs.daily import run_day
from proxylake.jobs.extract import extract
from proxylake.jobs.inventory import build_inventory
from proxylake.plans.staging import STAGING_VIEW, read_range, create_staging_view
from proxylake.schemas import REQUEST_SCHEMA, TABLE_SCHEMAS
from proxylake.sources.archive import INPUTS_PER_WRITER, Archive
from proxylake.sources.changes import changed_days
from proxylake.sources.inherited import read_legacy_archive
from proxylake.sources.raw import RawArchive
from proxylake.sources.tables import open_archive
from tests.comparing import assert_same_rows
from tests.rows import (
    august,
    data_files,
    day,
    filed,
    populate_archive,
    get_ids_by_day,
    make_request,
    make_source,
    table,
)

STORED_REQUESTS = (
    make_request(1, august(3)),
    make_request(2, august(4)),
    make_request(3, august(4)),
)


@pytest.fixture(params=["folders", "objects"])
def archive(request, lake) -> RawArchive:
    archive = replace(lake.archive, renames_folders=request.param == "folders")
    populate_archive(archive, *STORED_REQUESTS)
    return archive


def test_daily_job_runs_on_bucket_without_partitioned_overwrite(
    spark, lake, tmp_path, monkeypatch
):
    def record_overwrites(
        writer,
        path,
        mode=None,
        partitionBy=None,
        original_write=DataFrameWriter.parquet,
    ):
        if mode == "overwrite" and path.startswith(bucket.root):
            overwritten_paths.append(path)
        original_write(writer, path, mode, partitionBy)

    bucket = RawArchive.in_bucket(spark, f"file://{tmp_path}/bucket/")
    overwritten_paths = []
    monkeypatch.setattr(DataFrameWriter, "parquet", record_overwrites)
    populate_archive(bucket, *STORED_REQUESTS)
    report = run_day(
        make_source(spark, make_request(8, august(4))),
        replace(lake, archive=bucket),
        Interval.of_days(day(4)),
    )
    assert report.passed and get_ids_by_day(bucket) == {3: [1], 4: [8]}
    assert overwritten_paths == [
        f"file://{tmp_path}/bucket/raw/requests/year=2026/month=08/day=04"
    ]


def test_extract_overwrites_only_target_partition(spark, archive):
    original_files = data_files(archive.folder(day(3)))
    source = make_source(spark, make_request(7, august(3)), make_request(8, august(4)))
    for _ in range(2):
        extract(source, archive, Interval.of_days(day(4)))
        assert get_ids_by_day(archive) == {3: [1], 4: [8]}
    assert data_files(f"{archive.root}/year=2026/month=08/day=03") == original_files


@pytest.mark.parametrize("number", [4, 9])
def test_empty_day_writes_empty_file_with_schema(spark, archive, number):
    extract(make_source(spark), archive, Interval.of_days(day(number)))
    (file,) = data_files(archive.folder(day(number)))
    assert pq.read_metadata(file).num_rows == 0
    assert pq.read_schema(file).types == to_arrow_schema(REQUEST_SCHEMA).types


def test_extract_rejects_partial_day(spark, archive):
    with pytest.raises(ValueError, match="not one whole UTC day"):
        extract(make_source(spark), archive, Interval(august(4, "00:00"), august(4)))
    assert get_ids_by_day(archive) == {3: [1], 4: [2, 3]}


def test_source_failure_during_write_leaves_partition_unchanged(spark, archive):
    failing_column = when(col("id") == 9, raise_error("connection lost")).otherwise(
        col("path")
    )
    df = table(
        spark, "requests", [make_request(8, august(4)), make_request(9, august(4))]
    ).repartition(2)
    with pytest.raises(PySparkException, match="connection lost"):
        archive.replace_day(day(4), df.withColumn("path", failing_column))
    assert get_ids_by_day(archive) == {3: [1], 4: [2, 3]}


@pytest.mark.parametrize("one_day_at_a_time", [True, False])
def test_files_respect_row_limit_and_are_sorted_by_timestamp(
    spark, tmp_path, one_day_at_a_time
):
    archive = Archive(spark, str(tmp_path), max_rows_per_file=40)
    seconds = Random(2).sample(range(3600), 100)
    df = table(
        spark,
        "requests",
        [
            make_request(second, august(4) + timedelta(seconds=second))
            for second in seconds
        ],
    )
    if one_day_at_a_time:
        archive.replace_day(day(4), df)
    else:
        archive.load(df, date_of("created_at"))
    timestamps_per_file = [
        pq.ParquetFile(file).read()["created_at"].to_pylist()
        for file in data_files(archive.root)
    ]
    assert sorted(map(len, timestamps_per_file)) == [20, 40, 40]
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)


def test_large_partition_is_written_in_parallel_without_aqe(
    spark, tmp_path, large_sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    archive = Archive(session, str(tmp_path))
    df = session.read.parquet(f"{large_sample_dir}/requests.parquet")
    archive.replace_day(day(4), df.repartition(10 * INPUTS_PER_WRITER))
    row_counts = [pq.read_metadata(file).num_rows for file in data_files(archive.root)]
    assert max(row_counts) < sum(row_counts) / 4


def test_read_range_prunes_partitions_outside_interval(archive):
    df = read_range(archive, Interval(august(3, "06:00"), august(4, "00:00")))
    assert [row.request_id for row in df.collect()] == [1]
    assert [Path(file).parent.name for file in df.inputFiles()] == ["day=03"]


def test_staging_is_a_view_over_the_archive(spark, archive):
    create_staging_view(archive)
    view = spark.table(STAGING_VIEW)
    assert view.count() == 3
    assert all(archive.root in file for file in view.inputFiles())


def test_partitioned_data_directory_is_read_in_place(spark, tmp_path):
    partitioned_archive = Archive(spark, f"{tmp_path}/raw_requests.parquet")
    populate_archive(partitioned_archive, make_request(1, august(3)))
    assert open_archive(spark, str(tmp_path)).root == partitioned_archive.root


def test_inventory_counts_only_data_files(archive):
    Path(archive.folder(day(4)), "_SUCCESS").write_text("marker")
    (file,) = data_files(archive.folder(day(4)))
    inventory_row = (
        build_inventory(archive).where("folder = 'year=2026/month=08/day=04'").first()
    )
    assert (
        inventory_row.row_count,
        inventory_row.file_count,
        inventory_row.total_bytes,
    ) == (2, 1, file.stat().st_size)


def test_changed_days_are_reported_until_successfully_consumed(spark, lake, archive):
    def consume_changes() -> set:
        with changed_days(archive, lake.marts, "bookmark") as days:
            return days

    assert consume_changes() == {day(3), day(4)}
    assert consume_changes() == set()
    extract(make_source(spark), archive, Interval.of_days(day(4)))
    with pytest.raises(InterruptedError), changed_days(archive, lake.marts, "bookmark"):
        raise InterruptedError
    assert consume_changes() == {day(4)}


def write_partition_file(
    archive: Archive, day_of_month: int, name: str = "data", **columns: pa.Array
) -> None:
    partition_dir = Path(archive.folder(day(day_of_month)))
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), partition_dir / f"{name}.parquet")


def test_legacy_archive_is_cast_to_declared_schema(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/an old archive")
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    write_partition_file(archive, 1, **dict.fromkeys(REQUEST_SCHEMA.names, pa.nulls(0)))
    write_partition_file(
        archive,
        2,
        id=pa.array([1, 2, 3]),
        status_code=pa.array([200.0, None, float("nan")]),
        upstream=pa.nulls(3),
        created_at=pa.array([timestamp, None, -1], pa.timestamp("ns")),
    )
    write_partition_file(
        archive,
        3,
        id=pa.array([4], pa.int32()),
        created_at=pa.array([timestamp], pa.timestamp("us", "UTC")),
    )
    write_partition_file(
        archive,
        3,
        "more",
        id=pa.array([5]),
        method=pa.array(["GET"]).dictionary_encode(),
    )

    expected = [
        filed({"id": 1, "status_code": 200, "created_at": timestamp}, day(2)),
        filed({"id": 2}, day(2)),
        filed(
            {"id": 3, "created_at": datetime(1969, 12, 31, 23, 59, 59, 999999)}, day(2)
        ),
        filed({"id": 4, "created_at": timestamp}, day(3)),
        filed({"id": 5, "method": "GET"}, day(3)),
    ]
    df = read_legacy_archive(archive)
    assert df.schema == TABLE_SCHEMAS["raw_requests"]
    assert_same_rows(df, table(spark, "raw_requests", expected))


def test_legacy_archive_rejects_incompatible_column_type(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    write_partition_file(archive, 2, id=pa.array([[1]]))
    with pytest.raises(ValueError, match="id is stored as list"):
        read_legacy_archive(archive)
