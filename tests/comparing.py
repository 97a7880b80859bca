"""Helpers for comparing Spark results with each other and with each query's reference SQL."""

import inspect
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from proxylake.schemas import TABLE_SCHEMAS

# Maps each DuckDB result type to its Spark type name.
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(name)
    return connection


def run_reference_sql(sql: str, data_dir: str, **dataframes: DataFrame) -> list[tuple]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and the named ``dataframes``, and return the rows."""
    with connect(data_dir) as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()


def read_query_sql(query: Callable, name: str | None = None) -> str:
    return (
        Path(inspect.getfile(query))
        .with_name(f"{name or query.__name__}.sql")
        .read_text(encoding="utf-8")
    )


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types, strict=True)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"got {result_df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result_df, expected.fetchall())
