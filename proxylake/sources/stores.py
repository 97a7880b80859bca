"""Parquet and JDBC table stores for built and published marts."""

import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from proxylake.operators.joins import join_groups
from proxylake.schemas import TEXT
from proxylake.session import run_concurrently
from proxylake.sources import files


class TableStore(Protocol):
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table with ``schema``, or with its stored schema if none is given."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def replace_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables atomically: if the job fails, either all of them are updated or none are."""

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys`` with null-safe matching, and delete ``withdrawn`` keys that are not in ``df``.

        The merge is idempotent.
        """


def get_stale_keys(
    df: DataFrame, keys: Sequence[str], withdrawn: DataFrame | None
) -> DataFrame:
    """Return the keys whose existing rows a merge must delete."""
    return (
        df.select(*keys)
        if withdrawn is None
        else df.select(*keys).union(withdrawn.select(*keys))
    )


@dataclass(frozen=True)
class ParquetStore:
    """Double-buffered Parquet tables whose versions alternate between two directories. Requires one writer per table.

    Tables that are replaced together share a pointer in ``_current``: an empty file whose name lists
    their versions, such as ``a=3,b=3``. Renaming it after all tables are written commits them atomically,
    so a failure at any step leaves either all old or all new versions. Directories are never renamed.
    """

    spark: SparkSession
    root: str

    def exists(self, name: str) -> bool:
        return _get_latest_version(self._pointers(), name) > 0

    def location(self, name: str) -> str:
        """Return the directory of the table's current version."""
        return self._folder(name, _get_latest_version(self._pointers(), name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.location(name), "parquet", schema)

    def replace(self, name: str, df: DataFrame) -> None:
        self.replace_together({name: df})

    def replace_together(self, tables: Mapping[str, DataFrame]) -> None:
        pointers = self._pointers()
        versions = {
            name: _get_latest_version(pointers, name) + 1 for name in sorted(tables)
        }
        run_concurrently(
            self.spark,
            tables,
            lambda name: self._write(name, versions[name], tables[name]),
        )
        new_pointer = f"{self.root}/_current/" + ",".join(
            f"{name}={version}" for name, version in versions.items()
        )
        if old_pointers := [
            path
            for path, old_versions in pointers.items()
            if old_versions.keys() == versions.keys()
        ]:
            files.move(self.spark, old_pointers[0], new_pointer)
        else:
            files.write_text(self.spark, new_pointer)

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        withdrawn: DataFrame | None = None,
    ) -> None:
        if self.exists(name):
            unchanged_df = join_groups(
                self.read(name, df.schema),
                get_stale_keys(df, keys, withdrawn),
                keys,
                "anti",
            )
            df = unchanged_df.unionByName(df)
        self.replace(name, df.hint("rebalance"))

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{'odd' if version % 2 else 'even'}"

    def _write(self, name: str, version: int, df: DataFrame) -> None:
        # The pointer file marks the write as complete, so no _SUCCESS marker is needed.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(self._folder(name, version), mode="overwrite")

    def _pointers(self) -> dict[str, dict[str, int]]:
        """Map each pointer file's path to the table versions it lists."""
        return {
            path: {
                name: int(version)
                for name, version in re.findall(
                    r"([^,]+)=(\d+)", path.rpartition("/")[2]
                )
            }
            for path in files.glob_paths(self.spark, f"{self.root}/_current/*")
        }


def _get_latest_version(pointers: Mapping[str, Mapping[str, int]], name: str) -> int:
    return max((versions.get(name, 0) for versions in pointers.values()), default=0)


@dataclass(frozen=True)
class JdbcStore:
    """Table store for a relational database with standard SQL identifier quoting, such as PostgreSQL.

    Executors load changes into a staging table in parallel. A single transaction then applies them, so
    readers never see a partial write. ``SELECT DISTINCT`` removes duplicates inserted by task retries,
    which is safe because every stored table has a unique key.

    Set ``text_type``, for example to ``VARCHAR(200)``, for databases where Spark would store strings as
    CLOBs, which cannot be compared.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str | None = None
    max_connections: int = 8

    def exists(self, name: str) -> bool:
        with closing(self._connect()) as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        properties = {"preferTimestampNTZ": "true", **self.properties}
        df = self.spark.read.jdbc(
            self.url, _quote_identifier(name), properties=properties
        )
        return df if schema is None else df.to(schema)

    def replace(self, name: str, df: DataFrame) -> None:
        self.replace_together({name: df})

    def replace_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite tables atomically, preserving grants and views unless a schema change recreates the table."""
        statements = []
        for name, df in tables.items():
            table, (select_body, load_statements) = _quote_identifier(
                name
            ), self._load_aside(name, df)
            create_sql = f"CREATE TABLE {table} AS SELECT {select_body} WITH NO DATA"
            if not self.exists(name):
                statements += [create_sql, *load_statements]
            elif self._layout(f"* FROM {table}") != self._layout(select_body):
                statements += [f"DROP TABLE {table}", create_sql, *load_statements]
            else:
                statements += [f"DELETE FROM {table}", *load_statements]
        self._in_one_transaction(statements)

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        withdrawn: DataFrame | None = None,
    ) -> None:
        if not self.exists(name):
            self.replace(name, df)
            return
        table = _quote_identifier(name)
        stale_table = _quote_identifier(f"{name}_stale")
        self._write(stale_table, get_stale_keys(df, keys, withdrawn))
        key_pairs = [
            (
                f"{table}.{_quote_identifier(key)}",
                self._comparable(stale_table, df.schema[key]),
            )
            for key in keys
        ]
        match_condition = " AND ".join(
            f"({old} = {new} OR {old} IS NULL AND {new} IS NULL)"
            for old, new in key_pairs
        )
        delete_sql = f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {stale_table} WHERE {match_condition})"
        _, load_statements = self._load_aside(name, df)
        self._in_one_transaction(
            [delete_sql, f"DROP TABLE {stale_table}", *load_statements]
        )

    def _load_aside(self, name: str, df: DataFrame) -> tuple[str, list[str]]:
        """Write ``df`` to a staging table. Return its SELECT body and the statements that move it to the target."""
        table = _quote_identifier(name)
        staging_table = _quote_identifier(f"{name}_incoming")
        self._write(staging_table, df)
        columns = ", ".join(map(_quote_identifier, df.columns))
        select_list = ", ".join(
            f"{self._comparable(staging_table, column)} AS {_quote_identifier(column.name)}"
            for column in df.schema
        )
        select_body = f"{select_list} FROM {staging_table}"
        return select_body, [
            f"INSERT INTO {table} ({columns}) SELECT DISTINCT {select_body}",
            f"DROP TABLE {staging_table}",
        ]

    def _layout(self, select_body: str) -> list[tuple[str, str, int]]:
        """Return the name, type and precision of each column of ``SELECT <select_body>``."""
        with closing(self._connect()) as connection:
            metadata = connection.prepareStatement(
                f"SELECT {select_body}"
            ).getMetaData()
            return [
                (
                    metadata.getColumnLabel(index),
                    metadata.getColumnTypeName(index),
                    metadata.getPrecision(index),
                )
                for index in range(1, metadata.getColumnCount() + 1)
            ]

    def _in_one_transaction(self, statements: Sequence[str]) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _comparable(self, table: str, column: StructField) -> str:
        column_ref = f"{table}.{_quote_identifier(column.name)}"
        return (
            f"CAST({column_ref} AS {self.text_type})"
            if self.text_type and column.dataType == TEXT
            else column_ref
        )

    def _write(self, table: str, df: DataFrame) -> None:
        properties = {"numPartitions": str(self.max_connections), **self.properties}
        df.write.jdbc(self.url, table, "overwrite", properties)

    def _connect(self) -> JavaObject:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
