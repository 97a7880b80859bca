"""Sources for the proxy's request table, backed by a relational database or by files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc_nulls_first, lit
from pyspark.sql.types import TimestampType

from proxylake.functions.clock import date_of, to_utc_ntz
from proxylake.intervals import Interval
from proxylake.schemas import REQUEST_SCHEMA
from proxylake.session import create_local_dataframe
from proxylake.sources.archive import collect_distinct_days


def latest_first() -> list[Column]:
    """Return the sort order for newest requests first. Null timestamps sort first, matching PostgreSQL."""
    return [desc_nulls_first("created_at"), asc("id")]


class RequestSource(Protocol):
    def read(self, *intervals: Interval) -> DataFrame:
        """Return the ten request columns for rows created in the given disjoint intervals."""

    def latest(self, limit: int) -> DataFrame:
        """Return the first ``limit`` rows in ``latest_first`` order."""

    def count(self) -> int:
        """Return the total row count, including rows with a null timestamp."""

    def days(self) -> list[date]:
        """Return the distinct dates that have requests."""


@dataclass(frozen=True)
class TableSource:
    """Request source that Spark scans directly, such as Parquet files or a catalog table."""

    rows: DataFrame

    def read(self, *intervals: Interval) -> DataFrame:
        in_intervals = reduce(
            or_, (interval.contains("created_at") for interval in intervals), lit(False)
        )
        return _cast_to_request_schema(self.rows).filter(in_intervals)

    def latest(self, limit: int) -> DataFrame:
        return _cast_to_request_schema(self.rows).orderBy(*latest_first()).limit(limit)

    def count(self) -> int:
        return self.rows.count()

    def days(self) -> list[date]:
        return sorted(
            day
            for day in collect_distinct_days(
                _cast_to_request_schema(self.rows), date_of("created_at")
            )
            if day
        )


@dataclass(frozen=True)
class JdbcSource:
    """JDBC request source that pushes filtering, counting and ordering down to the database.

    Each interval is read with one query per ``slice_length``, with at most ``max_connections`` running concurrently.
    ``properties`` holds the credentials and any other Spark JDBC reader options.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "requests"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    slice_length: timedelta = timedelta(minutes=30)
    max_connections: int = 48

    def read(self, *intervals: Interval) -> DataFrame:
        slices = [
            chunk
            for interval in intervals
            for chunk in interval.split(self.slice_length)
        ]
        if not slices:
            return create_local_dataframe(self.spark, REQUEST_SCHEMA)
        # For a time-zone-aware column, a bound without an offset would be interpreted in the connection's time zone.
        offset = "+00:00" if _has_time_zone(self._relation(self.table)) else ""
        predicates = [
            f"created_at >= '{chunk.start}{offset}' AND created_at < '{chunk.end}{offset}'"
            for chunk in slices
        ]
        return _cast_to_request_schema(self._relation(self.table, predicates)).coalesce(
            self.max_connections
        )

    def latest(self, limit: int) -> DataFrame:
        order_clause = (
            f"ORDER BY created_at DESC NULLS FIRST, id FETCH FIRST {limit:d} ROWS ONLY"
        )
        return _cast_to_request_schema(
            self._query(f"SELECT * FROM {self.table} {order_clause}")
        )

    def count(self) -> int:
        return self._query(f"SELECT count(*) AS total_rows FROM {self.table}").first()[
            0
        ]

    def days(self) -> list[date]:
        # Convert to UTC first, or a time-zone-aware timestamp would be cast to a date in the connection's time zone.
        created_at_utc = (
            "created_at AT TIME ZONE 'UTC'"
            if _has_time_zone(self._relation(self.table))
            else "created_at"
        )
        days_df = self._query(
            f"SELECT DISTINCT CAST({created_at_utc} AS DATE) AS created_on FROM {self.table}"
        )
        return sorted(day for (day,) in days_df.collect() if day)

    def _query(self, sql: str) -> DataFrame:
        return self._relation(f"({sql}) answer")

    def _relation(
        self, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        # Without a fetch size, some databases return the entire result set at once.
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )


def _has_time_zone(df: DataFrame) -> bool:
    return isinstance(df.select("created_at").schema[0].dataType, TimestampType)


def _cast_to_request_schema(df: DataFrame) -> DataFrame:
    """Cast the ten request columns to their declared types, converting time-zone-aware timestamps to UTC."""
    if _has_time_zone(df):
        df = df.withColumn("created_at", to_utc_ntz(col("created_at")))
    return df.select(
        [
            col(column.name).cast(column.dataType).alias(column.name)
            for column in REQUEST_SCHEMA
        ]
    )
