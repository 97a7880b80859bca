"""Column profiling for the archive, to detect drift that the fixed assertions do not cover."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    length,
    lit,
    lower,
    rtrim,
    struct,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from proxylake.functions.clock import partition_date, to_micros
from proxylake.functions.numbers import total
from proxylake.schemas import BIGINT, REQUEST_SCHEMA, TEXT, TIME
from proxylake.sources.tables import read_table


def _to_profile_value(column_index: int, field: StructField) -> Column:
    """Encode a value as a struct with ``number`` and ``text`` fields, so all column types share one aggregation."""
    number, text = lit(None), lit(None)
    if field.dataType == TEXT:
        text = col(field.name)
    else:
        number = to_micros(field.name) if field.dataType == TIME else col(field.name)
    return struct(
        lit(column_index).alias("place"),
        number.cast(BIGINT).alias("number"),
        text.cast(TEXT).alias("text"),
    )


def profile_days(archived: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max statistics per request column and partition.

    A single scan computes value counts for every column; all metrics are derived from those counts.
    """
    column_values = array(
        *(_to_profile_value(index, field) for index, field in enumerate(REQUEST_SCHEMA))
    )
    value_counts = (
        archived.withColumn("partition_day", partition_date())
        .select("partition_day", inline(column_values))
        .groupBy("partition_day", "place", "number", "text")
        .count()
    )
    column_index = col("place")
    row_count = col("count")
    is_integer = lit(
        [isinstance(field.dataType, IntegralType) for field in REQUEST_SCHEMA]
    )[column_index]
    is_text = lit([field.dataType == TEXT for field in REQUEST_SCHEMA])[column_index]
    is_null = col("number").isNull() & col("text").isNull()
    profile = value_counts.groupBy("partition_day", "place").agg(
        lit(REQUEST_SCHEMA.names)[column_index].alias("column_name"),
        F.sum(row_count).alias("row_count"),
        total(when(is_null, row_count)).alias("null_rows"),
        count_if(~is_null).alias("distinct_values"),
        when(is_integer, F.min("number")).alias("min_value"),
        when(is_integer, F.max("number")).alias("max_value"),
        when(is_text, total(when(col("text") == "", row_count))).alias("empty_rows"),
        F.max(length("text")).alias("max_length"),
    )
    return profile.drop("place")


def variant_upstreams(requests: DataFrame) -> DataFrame:
    """Find upstreams that differ from a more frequent one only in case, surrounding spaces or trailing slashes.

    Marts compare strings exactly, so each variant splits a server's metrics without failing any assertion.
    """
    normalized_upstream = rtrim(lower(trim("upstream")), lit("/"))
    frequency_window = Window.partitionBy("server").orderBy(
        desc("requests"), "upstream"
    )
    return (
        requests.filter(col("upstream").isNotNull())
        .groupBy("upstream")
        .agg(count("*").alias("requests"), normalized_upstream.alias("server"))
        .select(
            "upstream",
            "requests",
            first("upstream").over(frequency_window).alias("usual_spelling"),
            first("requests").over(frequency_window).alias("usual_requests"),
        )
        .filter(col("upstream") != col("usual_spelling"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily partition of the archive in ``data_dir``."""
    return profile_days(read_table(spark, data_dir, "raw_requests"))


def upstream_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream variants in the archive in ``data_dir``, each with its most frequent spelling."""
    return variant_upstreams(read_table(spark, data_dir, "raw_requests"))
