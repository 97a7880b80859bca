"""Helpers for building small test tables. All requests, IP addresses and user agents in the tests are synthetic."""

import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from proxylake.functions.clock import partition_date
from proxylake.plans.marts import union_marts
from proxylake.schemas import TABLE_SCHEMAS
from proxylake.session import create_local_dataframe
from proxylake.sources.archive import Archive
from proxylake.sources.requests import TableSource
from proxylake.sources.stores import TableStore

VALID_REQUEST_FIELDS = {
    "method": "GET",
    "path": "/",
    "status_code": 200,
    "duration_ms": 10,
    "response_size": 100,
    "upstream": "api",
    "client_ip": "192.0.2.1",
    "user_agent": "tester/1.0",
}


def august(day: int, time_of_day: str = "12:00") -> datetime:
    return datetime.fromisoformat(f"2026-08-{day:02} {time_of_day}")


def day(day_of_month: int) -> date:
    return date(2026, 8, day_of_month)


def make_request(
    request_id: int | None, created_at: datetime | None, **overrides: object
) -> dict:
    """Build a request whose default field values pass all data quality assertions."""
    return {
        "id": request_id,
        **VALID_REQUEST_FIELDS,
        "created_at": created_at,
        **overrides,
    }


def filed(record: Mapping, under: date | None = None) -> dict:
    """Return the request with partition columns for the date ``under``, which defaults to its ``created_at``."""
    under = under or record["created_at"]
    return {**record, "year": under.year, "month": under.month, "day": under.day}


def make_message(
    feed_seq: int, record: Mapping, received_at: datetime | None = None
) -> dict:
    return {
        "feed_seq": feed_seq,
        "received_at": received_at or record["created_at"] or august(1),
        **record,
    }


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    return create_local_dataframe(
        spark,
        schema,
        ([record.get(column) for column in schema.names] for record in records),
    )


def make_source(spark: SparkSession, *records: Mapping) -> TableSource:
    return TableSource(table(spark, "requests", records))


def populate_archive(archive: Archive, *records: Mapping) -> None:
    """Load requests into ``archive``, deriving any missing partition columns from ``created_at``."""
    df = table(
        archive.spark,
        "raw_requests",
        (record if "year" in record else filed(record) for record in records),
    )
    archive.load(df, partition_date())


def get_ids_by_day(archive: Archive) -> dict[int | None, list[int | None]]:
    """Return the sorted request IDs in the archive, grouped by day of month."""
    ids_by_day = {}
    for row in sorted(
        archive.read().select("day", "id").collect(), key=lambda row: row.id or 0
    ):
        ids_by_day.setdefault(row.day, []).append(row.id)
    return ids_by_day


def data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each data file, in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in data_files(folder)}


def count_requests_per_mart(store: TableStore) -> list[int]:
    return [
        total
        for _, total in union_marts(store)
        .groupBy("mart")
        .sum("total_requests")
        .collect()
    ]


def corrupt_partitions(archive: Archive, *days: date) -> None:
    """Zero out the data files for ``days`` so that reads fail, preserving file names, sizes and timestamps."""
    for file in (
        file
        for partition_day in days
        for file in data_files(archive.folder(partition_day))
    ):
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
