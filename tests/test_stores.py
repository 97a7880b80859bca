"""Tests for Parquet and JDBC sources and stores. JDBC tests use Spark's bundled Derby as an embedded in-memory database."""

from dataclasses import replace
from datetime import timedelta
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from proxylake.intervals import Interval
from proxylake.jobs.daily import run_day
from proxylake.jobs.extract import preview_source_rows, probe_source
from proxylake.plans.marts import union_marts
from proxylake.schemas import BIGINT, DOUBLE, REQUEST_SCHEMA, TEXT, TIME, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources import files
from proxylake.sources.requests import JdbcSource
from proxylake.sources.stores import ParquetStore, JdbcStore, TableStore
from tests.comparing import assert_same_rows
from tests.rows import august, day, make_request, make_source, table

METRICS_SCHEMA = build_schema(key=TEXT, at=TIME, rows=BIGINT, share=DOUBLE)
INITIAL_ROWS = [
    ("a", august(3, "10:00:00.000001"), 2**40, 0.25),
    (None, None, 2, None),
    ("", None, 3, 1.0),
]
REQUESTS = [
    make_request(1, august(2, "23:59:59.999999")),
    make_request(2, august(3, "00:00"), path="/é?q='"),
    make_request(4, august(3, "06:00"), response_size=2**40),
    make_request(3, august(3, "06:00"), client_ip=None),
    make_request(5, august(3, "23:59:59.999999")),
    make_request(6, august(4, "00:00")),
    make_request(7, None),
]


@pytest.fixture
def database_url() -> str:
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def database(spark, database_url) -> JdbcStore:
    return JdbcStore(spark, database_url, text_type="VARCHAR(200)")


@pytest.fixture(params=["folders", "database"])
def store(request, spark, tmp_path, database) -> TableStore:
    return (
        database if request.param == "database" else ParquetStore(spark, str(tmp_path))
    )


@pytest.fixture
def relational_source(spark, database_url) -> JdbcSource:
    table(spark, "requests", REQUESTS).toDF(
        *map(str.upper, REQUEST_SCHEMA.names)
    ).write.jdbc(database_url, "requests")
    return JdbcSource(spark, database_url, slice_length=timedelta(hours=6))


def test_replace_overwrites_table_and_preserves_column_types(spark, store):
    assert not store.exists("figures")
    for rows in (INITIAL_ROWS, INITIAL_ROWS[1:], []):
        store.replace("figures", create_local_dataframe(spark, METRICS_SCHEMA, rows))
        assert store.exists("figures")
        assert (
            store.read("figures", METRICS_SCHEMA).dtypes
            == create_local_dataframe(spark, METRICS_SCHEMA).dtypes
        )
        assert_same_rows(store.read("figures", METRICS_SCHEMA), rows)


def test_multi_table_replace_leaves_all_tables_unchanged_when_one_write_fails(
    spark, store
):
    df = create_local_dataframe(spark, METRICS_SCHEMA, INITIAL_ROWS)
    store.replace_together({"first": df, "second": df})
    failing_col = when(col("rows") == 3, raise_error("executor lost")).otherwise(0.0)
    with pytest.raises((PySparkException, Py4JJavaError), match="executor lost"):
        store.replace_together(
            {
                "first": df.limit(1),
                "second": df.repartition(3).withColumn("share", failing_col),
            }
        )
    for table_name in ("first", "second"):
        assert_same_rows(store.read(table_name, METRICS_SCHEMA), INITIAL_ROWS)


def test_merge_is_idempotent(spark, store):
    store.merge(
        "figures", create_local_dataframe(spark, METRICS_SCHEMA, INITIAL_ROWS), ["key"]
    )
    upserts = [(None, None, 20, None), ("new", None, 1, None)]
    delete_keys_df = create_local_dataframe(
        spark, build_schema(key=TEXT), [("",), ("new",), ("absent",)]
    )
    for _ in range(2):
        store.merge(
            "figures",
            create_local_dataframe(spark, METRICS_SCHEMA, upserts),
            ["key"],
            delete_keys_df,
        )
        assert_same_rows(
            store.read("figures", METRICS_SCHEMA), [INITIAL_ROWS[0], *upserts]
        )


@pytest.mark.parametrize(
    ("switched", "readable"), [(False, INITIAL_ROWS[:1]), (True, INITIAL_ROWS[:2])]
)
def test_multi_table_replace_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, switched, readable
):
    def interrupt_first_move(*args, original_move=files.move):
        if switched:
            original_move(*args)
        raise InterruptedError

    store = ParquetStore(spark, str(tmp_path))
    table_names = ("figures", "second", "third", "fourth")
    store.replace_together(
        dict.fromkeys(
            table_names, create_local_dataframe(spark, METRICS_SCHEMA, INITIAL_ROWS[:1])
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", interrupt_first_move)
        store.replace_together(
            dict.fromkeys(
                table_names,
                create_local_dataframe(spark, METRICS_SCHEMA, INITIAL_ROWS[:2]),
            )
        )
    for table_name in table_names:
        assert_same_rows(store.read(table_name, METRICS_SCHEMA), readable)
    store.merge(
        "figures",
        create_local_dataframe(spark, METRICS_SCHEMA, INITIAL_ROWS[1:]),
        ["key"],
    )
    assert_same_rows(store.read("figures", METRICS_SCHEMA), INITIAL_ROWS)
    assert_same_rows(store.read("second", METRICS_SCHEMA), readable)


@pytest.mark.parametrize(
    "outdated",
    [
        build_schema(rows=TEXT, note=TEXT),
        build_schema(key=TEXT, at=TIME, rows=TEXT, share=DOUBLE),
    ],
)
def test_replace_overwrites_outdated_schema(spark, store, outdated):
    store.replace(
        "figures", create_local_dataframe(spark, outdated, [[None] * len(outdated)])
    )
    store.replace(
        "figures", create_local_dataframe(spark, METRICS_SCHEMA, INITIAL_ROWS)
    )
    assert (
        store.read("figures").dtypes
        == create_local_dataframe(spark, METRICS_SCHEMA).dtypes
    )
    assert_same_rows(store.read("figures"), INITIAL_ROWS)


def test_merge_preserves_existing_rows_when_success_markers_are_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    store = ParquetStore(session, str(tmp_path))
    for row in INITIAL_ROWS:
        store.merge(
            "figures", create_local_dataframe(session, METRICS_SCHEMA, [row]), ["key"]
        )
    assert_same_rows(store.read("figures", METRICS_SCHEMA), INITIAL_ROWS)


def test_jdbc_store_deduplicates_rows_inserted_by_retried_task(spark, database):
    database.replace(
        "figures", create_local_dataframe(spark, METRICS_SCHEMA, INITIAL_ROWS * 2)
    )
    assert_same_rows(database.read("figures", METRICS_SCHEMA), INITIAL_ROWS)


def test_partitioned_jdbc_read_has_no_missing_or_duplicate_rows(
    spark, relational_source
):
    df = relational_source.read(Interval.of_days(day(3)))
    assert df.rdd.getNumPartitions() == 4
    assert_same_rows(df, table(spark, "requests", REQUESTS[1:5]))
    assert relational_source.read().isEmpty()
    assert relational_source.days() == [day(2), day(3), day(4)]


@pytest.mark.parametrize("relational", [True, False])
def test_preview_sorts_by_timestamp_and_probe_returns_null_timestamps_first(
    spark, relational_source, relational
):
    source = relational_source if relational else make_source(spark, *REQUESTS)
    preview_df = preview_source_rows(source, Interval.of_days(day(3))).select(
        "id", "rows_matched"
    )
    assert preview_df.collect() == [(2, 4), (3, 4), (4, 4), (5, 4)]
    probe_df = probe_source(source).select("position", "id", "total_rows")
    assert probe_df.collect() == [(1, 7, 7), (2, 6, 7), (3, 5, 7), (4, 3, 7), (5, 4, 7)]


def test_daily_job_runs_from_jdbc_source_to_jdbc_store(
    lake, relational_source, database
):
    assert run_day(
        relational_source, replace(lake, serving=database), Interval.of_days(day(3))
    ).passed
    assert union_marts(database).count() == 6
    assert_same_rows(union_marts(database), union_marts(lake.marts))
