"""Exact set operations on ids that pack adjacent ids into one row to reduce shuffle size.

Ids are sequential, so this shuffles a small fraction of the rows that grouping by id would. Results
are correct for any 64-bit ids; sparse ids just get no reduction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    shiftright,
)

from proxylake.operators.joins import is_hot_key, skew_aware_left_join
from proxylake.schemas import BIGINT
from proxylake.workspace import Workspace

# Each word is a bitmap of 2**6 consecutive ids.
WORD_BITS = 6
# Counters packed into each row when ids need counts, not just membership. Larger values benchmarked slower.
COUNTERS_PER_ROW = 16


def _word_index() -> Column:
    return shiftright("id", WORD_BITS).alias("word")


def _bit_mask() -> Column:
    bit_index = col("id").bitwiseAND(2**WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast(BIGINT), bit_index)


def build_id_bitmaps(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and ``word``, returning each group's row ``count`` and its bitmap of ``ids``."""
    return df.groupBy(*keys, _word_index()).agg(
        count("*").alias("count"), bit_or(_bit_mask()).alias("ids")
    )


def intersect_bitmaps(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Add a ``shared`` column to the ``left`` bitmaps, holding their intersection with the ``right`` bitmaps."""
    joined = left.join(
        right.select(*keys, "word", col("ids").alias("shared")), [*keys, "word"], "left"
    )
    return joined.withColumn(
        "shared", coalesce(col("shared").bitwiseAND(col("ids")), lit(0))
    )


def count_unmatched_ids() -> Column:
    """Return an aggregate over ``intersect_bitmaps`` output that counts the ids missing from the right side."""
    return F.sum(bit_count("ids") - bit_count("shared"))


def exclude_ids(
    df: DataFrame, excluded_ids: DataFrame, scratch: Workspace
) -> DataFrame:
    """Anti-join ``df`` with ``excluded_ids`` on id, tolerating skewed ids. Rows with a null id are kept.

    A scan of the id column finds the bitmap words that are hot keys or contain an id to remove. There are
    often few enough to broadcast, which avoids shuffling the full rows.
    """
    bitmaps = intersect_bitmaps(
        build_id_bitmaps(df), build_id_bitmaps(excluded_ids)
    ).drop("ids")
    lookup = scratch.materialize(bitmaps.filter((col("shared") != 0) | is_hot_key()))
    is_retained = coalesce(col("shared").bitwiseAND(_bit_mask()), lit(0)) == 0
    return (
        skew_aware_left_join(df.select("*", _word_index()), lookup, "word")
        .filter(is_retained)
        .select(df.columns)
    )


def find_duplicate_keys(
    df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``key`` values, including null, duplicated within a ``group_cols`` group, with their ``count``."""
    if df.schema[key].dataType != BIGINT:
        return df.groupBy(*group_cols, key).count().filter("count > 1")
    offset = coalesce(col(key).bitwiseAND(COUNTERS_PER_ROW - 1), lit(0))
    counts = array(
        *(count_if(col("offset") == slot) for slot in range(COUNTERS_PER_ROW))
    )
    return (
        df.select(
            *group_cols, (col(key) - offset).alias("base"), offset.alias("offset")
        )
        .groupBy(*group_cols, "base")
        .agg(counts.alias("counts"))
        .filter(array_max("counts") > 1)
        .select(*group_cols, "base", posexplode("counts").alias("offset", "count"))
        .filter("count > 1")
        .select(*group_cols, (col("base") + col("offset")).alias(key), "count")
    )
