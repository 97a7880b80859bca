"""Read a legacy archive with schema drift, where column types were inferred separately for each file."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    lit,
    pmod,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import StructField

from proxylake.functions.clock import from_micros
from proxylake.schemas import PARTITION_SCHEMA, PARTITION_COLUMNS, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.archive import Archive
from proxylake.workspace import Workspace

# Maps each supported Arrow type to the Spark type used to read it. Timestamps are read as their
# underlying integers because Spark has no nanosecond timestamp type.
ARROW_TO_SPARK_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "timestamp[ms]": "bigint",
    "timestamp[us]": "bigint",
    "timestamp[ns]": "bigint",
}
ARROW_NULL_TYPE = "null"


def read_file_schemas(archive: Archive) -> DataFrame:
    """Return each file's ``path`` and its Arrow ``types`` for the archive's columns (empty if it has no rows).

    Only the Parquet footers are read, on the executors.
    """
    column_names = archive.schema.names

    def get_arrow_type(schema: pa.Schema, name: str) -> str:
        stored_type = schema.field(name).type if name in schema.names else pa.null()
        if pa.types.is_dictionary(stored_type):
            return str(stored_type.value_type)
        return str(
            pa.timestamp(stored_type.unit)
            if pa.types.is_timestamp(stored_type)
            else stored_type
        )

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_schema = pa.schema({"path": pa.string(), "types": pa.list_(pa.string())})
        for batch in batches:
            records = []
            for path in batch["path"].to_pylist():
                filesystem, location = FileSystem.from_uri(
                    quote(path.replace("s3a://", "s3://", 1), safe="/:")
                )
                with pq.ParquetFile(location, filesystem=filesystem) as file:
                    types = [
                        get_arrow_type(file.schema_arrow, name) for name in column_names
                    ]
                    records.append(
                        {"path": path, "types": types if file.metadata.num_rows else []}
                    )
            yield pa.RecordBatch.from_pylist(records, output_schema)

    return (
        archive.data_files()
        .select("path")
        .mapInArrow(read_footers, "path string, types array<string>")
    )


def _cast_to_declared_type(column: StructField, stored_type: str) -> Column:
    value = col(column.name)
    if stored_type == ARROW_NULL_TYPE:
        value = lit(None)
    elif stored_type not in ARROW_TO_SPARK_TYPES:
        raise ValueError(
            f"{column.name} is stored as {stored_type}, which cannot be read"
        )
    elif stored_type == "timestamp[ns]":
        value = from_micros(call_function("div", value - pmod(value, 1000), lit(1000)))
    elif stored_type == "timestamp[us]":
        value = from_micros(value)
    elif stored_type == "timestamp[ms]":
        value = from_micros(value * 1000)
    return value.cast(column.dataType).alias(column.name)


def _read_with_stored_types(
    archive: Archive, paths: list[str], stored_types: Sequence[str]
) -> DataFrame:
    column_types = list(zip(archive.schema, stored_types, strict=True))
    columns = [
        _cast_to_declared_type(column, stored_type)
        for column, stored_type in column_types
    ]
    ddl_fields = [
        f"{column.name} {ARROW_TO_SPARK_TYPES[stored_type]}"
        for column, stored_type in column_types
        if stored_type != ARROW_NULL_TYPE
    ]
    df = archive.spark.read.load(
        paths,
        "parquet",
        ", ".join([*ddl_fields, PARTITION_SCHEMA.toDDL()]),
        basePath=archive.root,
    )
    return df.replace(float("nan"), None).select(*columns, *PARTITION_COLUMNS)


def _group_paths_by_schema(archive: Archive) -> dict[tuple[str, ...], list[str]]:
    """Group paths by file schema, using directories for single-schema partitions and individual files otherwise."""
    paths_by_schema = defaultdict(list)
    with Workspace(archive.spark, "layouts") as workspace:
        partition_dir = regexp_replace("path", "/[^/]*$", "")
        file_schemas_df = workspace.materialize(read_file_schemas(archive)).withColumn(
            "folder", partition_dir
        )
        schema_counts_df = file_schemas_df.groupBy("folder").agg(
            count_distinct("types").alias("layouts")
        )
        scan_path = when(col("layouts") == 1, col("folder")).otherwise(col("path"))
        non_empty_files_df = file_schemas_df.filter(size("types") > 0).join(
            schema_counts_df, "folder"
        )
        for types, path in (
            non_empty_files_df.select("types", scan_path).distinct().collect()
        ):
            paths_by_schema[tuple(types)].append(path)
    return paths_by_schema


def read_legacy_archive(archive: Archive) -> DataFrame:
    """Read a legacy archive and cast it to its declared schema.

    Handles integers inferred as floats because of nulls, mixed timestamp units, missing or
    null-typed columns and empty files. Partitions with the same schema share one scan, so
    the plan grows with the number of distinct schemas rather than the number of partitions.
    """
    scans = (
        _read_with_stored_types(archive, paths, types)
        for types, paths in _group_paths_by_schema(archive).items()
    )
    return reduce(
        DataFrame.union,
        scans,
        create_local_dataframe(
            archive.spark, build_schema(archive.schema, PARTITION_SCHEMA)
        ),
    )
