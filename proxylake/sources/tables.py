"""Readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from proxylake.functions.clock import partition_date
from proxylake.schemas import TABLE_SCHEMAS
from proxylake.sources.archive import Archive
from proxylake.sources.requests import TableSource
from proxylake.workspace import Workspace


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def open_source(spark: SparkSession, data_dir: str) -> TableSource:
    """Open the ``requests`` table in ``data_dir`` as a substitute for the proxy's database."""
    return TableSource(read_table(spark, data_dir, "requests"))


def copy_to_archive(
    spark: SparkSession, data_dir: str, root: str, name: str = "raw_requests"
) -> Archive:
    """Copy an input table to a writable archive at ``root``, without sorting its rows."""
    Archive(spark, root, order=()).load(
        read_table(spark, data_dir, name), partition_date()
    )
    return Archive(spark, root)


def open_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Open ``raw_requests`` as an archive for reading: in place if it is partitioned by day, otherwise as a copy."""
    source_archive = Archive(spark, table_location(data_dir, "raw_requests"))
    if source_archive.days():
        return source_archive
    return copy_to_archive(spark, data_dir, Workspace(spark, "archive").path())
