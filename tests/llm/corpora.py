"""Helpers for building small test corpora. All texts, hosts and pages are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from proxylake.llm.tables import SCHEMAS
from proxylake.session import create_local_dataframe
from tests.comparing import SPARK_TYPES, assert_same_rows, read_query_sql

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row",
    "count",
    "address",
    "text_hash",
    "digest",
    "size",
    "spans",
    "cut",
    "found",
    "lowest",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÄB Straße \U0001f600 a\u00a0b\x1cc\x00d",
    "x" * 70_000,
)


def generate_text(seed: object, length: int, vocabulary: int = 10**6) -> str:
    """Generate random words. With a large vocabulary, texts from different seeds share no phrases."""
    rng = random.Random(repr(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Return ``text`` with the words at ``positions`` replaced by new words containing ``tag``."""
    position_set = set(positions)
    return " ".join(
        f"new{tag}x{i}" if i in position_set else word
        for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, StructType.fromDDL(schema), rows)


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES))


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMN_NAMES} == {"mine"}


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_query_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that ``query`` returns the same column names, types and rows as its reference SQL in DuckDB."""
    result_df = query(spark, data_dir)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(read_query_sql(query))
        assert result_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in expected.description
        ]
        assert_same_rows(result_df, expected.fetchall())
