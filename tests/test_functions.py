"""Tests for column expressions against hand-computed expected values."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from proxylake.functions import clock, http
from proxylake.functions.numbers import rounded_ratio
from proxylake.functions.parsing import (
    parse_dump_timestamp,
    parse_integer,
    parse_json_object,
    parse_zoned_timestamp,
)
from proxylake.schemas import BIGINT, INT, TEXT, TIME, build_schema
from proxylake.session import create_local_dataframe


def assert_expression_results(
    spark: SparkSession, expression: Column, cases: Mapping, **column_types: DataType
) -> None:
    df = create_local_dataframe(
        spark, build_schema(**column_types), [(value,) for value in cases]
    )
    assert dict(df.select(*column_types, expression).collect()) == cases


def test_hour_truncation_ignores_session_time_zone(spark):
    cases = {
        datetime(2026, 3, 8, 2, 45): datetime(2026, 3, 8, 2),
        datetime(2026, 8, 1, 23, 59, 59, 999999): datetime(2026, 8, 1, 23),
        datetime(1969, 12, 31, 23, 59, 59, 1): datetime(1969, 12, 31, 23),
        None: None,
    }
    assert_expression_results(spark, clock.hour_of("at"), cases, at=TIME)


def test_weeks_start_on_monday(spark):
    cases = {
        datetime(2026, 8, 2, 23, 59): date(2026, 7, 27),
        datetime(2026, 8, 3): date(2026, 8, 3),
    }
    assert_expression_results(spark, clock.truncate_to_week("at"), cases, at=TIME)


def test_timestamps_round_trip_through_microseconds(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 3, 8, 2, 30),
        datetime.max,
    ]
    assert_expression_results(
        spark,
        clock.from_micros(clock.to_micros("at")),
        {ts: ts for ts in timestamps},
        at=TIME,
    )


def test_is_error_matches_status_400_and_above(spark):
    cases = {101: False, 302: False, 399: False, 400: True, 999: True, None: None}
    assert_expression_results(spark, http.is_error(), cases, status_code=INT)


def test_status_classes(spark):
    cases = {
        99: "other",
        100: "1xx",
        599: "5xx",
        600: "other",
        -200: "other",
        None: None,
    }
    assert_expression_results(spark, http.status_class(), cases, status_code=INT)


def test_normalize_route_replaces_only_whole_id_segments(spark):
    cases = {
        "/users/17/orders/8/?page=/2": "/users/:id/orders/:id/",
        "1//2": ":id//:id",
        "/v2/item-17/１７": "/v2/item-17/１７",
        "/0123456789abcdeF/0123456789abcde": "/:id/0123456789abcde",
        "/123e4567-e89b-12d3-a456-426614174000": "/:id",
        "/17\n": "/17\n",
        None: None,
    }
    assert_expression_results(spark, http.normalize_route(), cases, path=TEXT)


def test_agent_product_lowercases_ascii_only(spark):
    cases = {
        "  Tester/1.0 (x)": "tester",
        "A b/c": "a",
        "ÉCLAIR": "Éclair",
        "\tA": "\ta",
        "/1": None,
        " ": None,
    }
    assert_expression_results(spark, http.agent_product(), cases, user_agent=TEXT)


def test_rounded_ratio_rounds_half_away_from_zero_without_float_error(spark):
    cases = {
        201: 1.01,
        -201: -1.01,
        1: 0.01,
        200: 1.0,
        2 * 10**13 + 1: 10**11 + 0.01,
        None: None,
    }
    assert_expression_results(
        spark, rounded_ratio(col("total"), lit(200), 2), cases, total=BIGINT
    )


def test_rounded_ratio_is_null_for_zero_or_null_denominator(spark):
    assert_expression_results(
        spark,
        rounded_ratio(lit(1), col("rows"), 4),
        {0: None, 3: 0.3333, None: None},
        rows=BIGINT,
    )


def test_integers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["200.5", "200.", "+1", "1e3", "７", "7\n", "", "2147483648"]
    )
    assert_expression_results(
        spark,
        parse_integer(col("text"), INT),
        {"200.00": 200, "-007": -7, **invalid_cases},
        text=TEXT,
    )


def test_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    cases = {
        "2026-07-16T00:30:00+02": datetime(2026, 7, 15, 22, 30),
        "2026-07-15 23:00:00-01:30": datetime(2026, 7, 16, 0, 30),
        "2026-07-15 23:59:59.999999999Z": datetime(2026, 7, 15, 23, 59, 59, 999999),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            ["2026", "2026-07-15", "2026-02-29 10:00:00", "2026-07-15 10:00:00+18:01"]
        ),
    }
    assert_expression_results(
        spark, parse_dump_timestamp(col("text")), cases, text=TEXT
    )


def test_parse_zoned_timestamp_requires_utc_offset(spark):
    cases = {
        "2026-07-15 10:00:00": None,
        "2026-07-15 10:00:00+0200": datetime(2026, 7, 15, 8),
    }
    assert_expression_results(
        spark, parse_zoned_timestamp(col("text")), cases, text=TEXT
    )


def test_parse_json_object_accepts_only_single_complete_object(spark):
    # Synthetic inputs that are intentionally invalid.
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": 1} x',
        '[{"a": 1}]',
        "{'a': 1}",
        "",
        "1",
    ]
    cases = {
        ' {"b": [], "a": 1} ': 1,
        '{"b": "wrong type", "a": 2}': 2,
        **dict.fromkeys(invalid_inputs),
    }
    assert_expression_results(
        spark,
        parse_json_object(col("text"), build_schema(b=INT, a=INT))["a"],
        cases,
        text=TEXT,
    )
