"""Tests for partitioning and skew handling in the traffic cube. All requests are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from proxylake.analytics import traffic
from tests.comparing import assert_matches_sql, read_query_sql
from tests.metrics import measure_shuffle_rows
from tests.rows import august, filed, make_request, table, write_tables
from tests.test_plans import explain_plan


@pytest.mark.parametrize("size", [2_000_000, 20_000_000])
def test_cube_rows_per_partition_stay_bounded_as_input_grows(spark, size):
    clients_df = spark.range(size).select(col("id").cast("string").alias("client_ip"))
    requests_df = clients_df.crossJoin(
        table(spark, "requests", [make_request(1, august(3))]).drop("client_ip")
    )
    shuffle_pattern = r"hashpartitioning\(client_ip#\d+, day#\d+, (\d+)\), (\w+)"
    [(num_partitions, shuffle_origin)] = re.findall(
        shuffle_pattern, explain_plan(traffic.cube(requests_df))
    )
    assert size / int(num_partitions) <= 125_000
    # AQE would coalesce the partitions of a shuffle with any other origin.
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_cube_counts_each_client_once_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(traffic, "CUBE_REQUESTS_PER_TASK", 4)
    records = [
        filed(
            make_request(
                1, created_at, client_ip=client, upstream=upstream, status_code=status
            ),
            august(3),
        )
        for created_at in (august(3), august(4), None)
        for client in ("192.0.2.1", "192.0.2.2", "", None)
        for upstream in ("api", None)
        for status in (200, 204, 500, None)
    ]
    data_dir = write_tables(tmp_path, raw_requests=records)
    assert_matches_sql(
        traffic.traffic_cube(spark, data_dir),
        read_query_sql(traffic.traffic_cube),
        data_dir,
    )


def test_only_skewed_clients_are_reshuffled_without_day_key(spark, monkeypatch):
    monkeypatch.setattr(traffic, "CUBE_REQUESTS_PER_TASK", 100)
    regular_requests = [
        make_request(i, august(3), client_ip=f"192.0.2.{i}") for i in range(50)
    ]
    skewed_requests = [
        make_request(99, august(day_of_month), client_ip="198.51.100.1")
        for day_of_month in range(1, 21)
    ] * 10
    reduced_rows, repartitioned_rows, _ = measure_shuffle_rows(
        traffic.cube(table(spark, "requests", regular_requests + skewed_requests))
    )
    assert repartitioned_rows == len(
        regular_requests
    ) + 20 + 1 and reduced_rows < 2 * len(regular_requests)


@pytest.mark.parametrize("busy", ["192.0.2.1", "", None])
def test_cube_matches_sql_with_skewed_and_regular_clients(
    spark, tmp_path, monkeypatch, busy
):
    monkeypatch.setattr(traffic, "CUBE_REQUESTS_PER_TASK", 200)
    records = [
        filed(
            make_request(
                None, created_at, client_ip=client, method=method, response_size=size
            ),
            august(3),
        )
        for created_at in (august(3), august(4), None)
        for client in ("192.0.2.1", "192.0.2.2", "", None, busy)
        for method, size in (("GET", 7), ("GET", None), ("", -1), (None, None))
    ]
    data_dir = write_tables(tmp_path, raw_requests=records)
    assert_matches_sql(
        traffic.traffic_cube(spark, data_dir),
        read_query_sql(traffic.traffic_cube),
        data_dir,
    )
