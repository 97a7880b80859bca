"""Tests that approximate aggregates and samples stay within their error bounds of the exact results."""

from collections.abc import Sequence
from math import ceil, floor, sqrt

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, when

from proxylake.analytics import approximate
from proxylake.operators.percentiles import REPORTED_PERCENTILES
from proxylake.sources.tables import read_table
from proxylake.streaming.marts import stream_latency_percentiles
from tests.comparing import run_reference_sql, assert_same_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_percentiles_near(
    row: Row, values: Sequence[int] | None, rank_error: float, value_error: float
) -> None:
    estimates = [row[name] for name in REPORTED_PERCENTILES]
    if not values:
        assert estimates == [None] * 3
        return
    sorted_values = sorted(values)

    def get_value_at_rank(rank: int) -> int:
        return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]

    assert estimates == sorted(estimates)
    for estimate, percentile in zip(
        estimates, REPORTED_PERCENTILES.values(), strict=True
    ):
        lower_bound = get_value_at_rank(
            floor((percentile / 100 - rank_error) * len(sorted_values))
        )
        upper_bound = get_value_at_rank(
            ceil((percentile / 100 + rank_error) * len(sorted_values)) + 1
        )
        assert (
            lower_bound * (1 - value_error)
            <= estimate
            <= upper_bound * (1 + value_error)
        )


@pytest.mark.parametrize(
    ("job", "counted", "rank_error", "value_error"),
    [
        (approximate.approx_latency_percentiles, "duration_ms IS NOT NULL", 0.001, 0),
        (stream_latency_percentiles, "duration_ms >= 0", 0, 0.01),
    ],
)
def test_daily_percentiles(spark, data_dir, job, counted, rank_error, value_error):
    exact_rows = run_reference_sql(
        f"SELECT created_at::DATE::TIMESTAMP, count(*), list(duration_ms) FILTER ({counted}) "
        f"FROM {'requests' if job is stream_latency_percentiles else 'raw_requests'} GROUP BY 1",
        data_dir,
    )
    estimates_by_day = {row.day: row for row in job(spark, data_dir).collect()}
    assert len(estimates_by_day) == len(exact_rows)
    for day, request_count, durations in exact_rows:
        assert estimates_by_day[day].total_requests == request_count
        assert_percentiles_near(
            estimates_by_day[day], durations, rank_error, value_error
        )


def test_weekly_and_monthly_percentiles_from_daily_summaries(spark, data_dir):
    exact_rows = run_reference_sql(
        """
        SELECT grain, date_trunc(grain, created_at)::DATE, upstream, list(duration_ms)
        FROM (SELECT *, unnest(['week', 'month']) AS grain FROM raw_requests)
        WHERE created_at IS NOT NULL AND duration_ms >= 0 GROUP BY ALL
        """,
        data_dir,
    )
    estimates_by_key = {
        row[:3]: row
        for row in approximate.latency_summary_rollup(spark, data_dir).collect()
    }
    assert len(estimates_by_key) == len(exact_rows)
    for *group_key, durations in exact_rows:
        assert estimates_by_key[tuple(group_key)].requests == len(durations)
        assert_percentiles_near(estimates_by_key[tuple(group_key)], durations, 0, 0.01)


def test_distinct_clients_from_daily_summaries(spark, data_dir):
    exact_rows = run_reference_sql(
        """
        WITH visits AS (
            SELECT created_at::DATE AS day, client_ip, count(*) AS requests
            FROM raw_requests WHERE created_at IS NOT NULL AND client_ip <> '' GROUP BY ALL
        )
        SELECT DISTINCT day,
               sum(requests) OVER (PARTITION BY day),
               count(*) OVER (PARTITION BY day),
               count(DISTINCT client_ip) OVER (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
               count(DISTINCT client_ip) OVER (ORDER BY day)
        FROM visits ORDER BY day
        """,
        data_dir,
    )
    estimates = (
        approximate.approx_distinct_clients(spark, data_dir).orderBy("day").collect()
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.02)


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    exact_rows = run_reference_sql(
        """
        SELECT dimension, value, count(*), sum(count(*)) OVER (PARTITION BY dimension)
        FROM raw_requests UNPIVOT (value FOR dimension IN (client_ip, path, user_agent)) GROUP BY 1, 2
        """,
        data_dir,
    )
    hitters_by_key = {
        row[:2]: row for row in approximate.heavy_hitters(spark, data_dir).collect()
    }
    for dimension, value, row_count, total in exact_rows:
        if hitter := hitters_by_key.pop((dimension, value), None):
            assert row_count >= total * 0.009 and hitter.total_rows == total
            assert (
                abs(hitter.estimated_requests - row_count)
                <= total * approximate.COUNT_RELATIVE_ERROR
            )
        else:
            assert row_count < total * 0.01
    assert not hitters_by_key


def test_frequent_values_finds_value_at_exactly_one_percent_among_unique_values(spark):
    path_col = when(col("id") % 100 == 0, "").otherwise(col("id").cast("string"))
    df = spark.range(200_000, numPartitions=7).select(path_col.alias("path"))
    assert [
        row.value for row in approximate.frequent_values(df, ["path"]).collect()
    ] == [""]


def test_sample_keeps_all_slow_or_5xx_requests_and_five_percent_of_others_per_group(
    spark, data_dir
):
    group_counts = run_reference_sql(
        """
        SELECT count(*) FILTER (notable), count(*) FILTER (notable AND weight = 1),
               count(*) FILTER (NOT notable), count(*) FILTER (NOT notable AND weight = 20), count(weight)
        FROM (SELECT *, coalesce(status_code >= 500 OR duration_ms >= 5000, false) AS notable FROM requests)
        LEFT JOIN (SELECT id, weight FROM drawn) USING (id)
        GROUP BY GROUPING SETS ((), (created_at::DATE), (upstream))
        """,
        data_dir,
        drawn=approximate.weighted_request_sample(spark, data_dir),
    )
    for (
        notable_count,
        notable_sampled,
        normal_count,
        normal_sampled,
        total_sampled,
    ) in group_counts:
        assert (
            notable_sampled == notable_count
            and total_sampled == notable_sampled + normal_sampled
        )
        assert (
            abs(normal_sampled - normal_count / 20) <= 5 * sqrt(normal_count / 20) + 3
        )


def test_sample_is_independent_of_partitioning(spark, odd_dir):
    requests_df = read_table(spark, odd_dir, "requests")
    assert_same_rows(
        approximate.weighted_sample(requests_df.repartition(5)),
        approximate.weighted_sample(requests_df),
    )
