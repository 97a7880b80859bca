"""Corpus tables, scratch tables, and helpers that pass input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from proxylake.session import defaulting
from proxylake.sources.tables import table_location
from proxylake.workspace import Workspace

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Composite key of a document. The text hash matters only when an id is null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


class ScratchSpace(Workspace):
    """A workspace that cleans up a table's shuffle files as soon as the table is written."""

    def materialize(self, df: DataFrame) -> DataFrame:
        with defaulting(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            return super().materialize(df)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in a table in the shared directory until the application ends."""
    return ScratchSpace(df.sparkSession, "corpus").materialize(df)


def identity_columns() -> list[Column]:
    """Return the column expressions for a document's ``IDENTITY_COLUMNS``."""
    return [col("doc_id"), F.hash("text").alias("text_hash")]


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, so their names cannot collide with an operator's."""
    return df.select(struct("*").alias("row"), *columns)


def unnest_row(nested_df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns and add ``results``, replacing any columns of the same name."""
    names = nested_df.schema["row"].dataType.names
    row_columns = [
        results.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return nested_df.select(
        *row_columns, *(result.alias(name) for name, result in results.items())
    )
