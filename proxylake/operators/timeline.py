"""Skew-resistant time-series operators that avoid sorting all of a key's rows in one task."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    first,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from proxylake.functions.clock import MICROSECOND, floor_micros, floor_timestamp

# Wider slices duplicate fewer rows (here one in five); narrower ones spread a hot key over more tasks.
SLICE_TO_LOOKAHEAD_RATIO = 5

# Rows with the same key and timestamp are sorted in blocks of 2**14 consecutive ids.
TIE_BLOCK_BITS = 14


def spans(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate rows into one span (``first_at`` to ``last_at``) per key and time ``slot`` of width ``gap``.

    An idle period longer than ``gap`` cannot fit inside a slot, so it always lies between two spans.
    The number of spans per key is bounded by the time range, regardless of the row count.
    """
    return df.groupBy(*keys, floor_timestamp(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *measures
    )


def sessionize_spans(
    spans_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Assign a key's spans at most ``gap`` apart to the same session, identified by ``chain_start``."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    idle_time = col("first_at") - lag("last_at").over(window)
    session_start = when(idle_time.isNull() | (idle_time > lit(gap)), col("first_at"))
    return spans_df.withColumn("chain_start", session_start).withColumn(
        "chain_start", F.max("chain_start").over(window)
    )


def assign_overlapping_slices(
    df: DataFrame, micros_col: str, offset: timedelta
) -> DataFrame:
    """Partition rows into overlapping time slices that can be processed independently.

    Each row is assigned to the ``slice`` containing its timestamp. If its timestamp plus ``offset``
    falls in a different slice, the row is also copied there with ``own`` set to false. A positive
    ``offset`` therefore gives each slice a lookback of that length, and a negative one a lookahead.
    """
    width = abs(offset) * SLICE_TO_LOOKAHEAD_RATIO
    own_slice = floor_micros(col(micros_col), width)
    offset_slice = floor_micros(col(micros_col) + offset // MICROSECOND, width)
    slices = when(own_slice == offset_slice, array(own_slice)).otherwise(
        array(own_slice, offset_slice)
    )
    return df.withColumn("slice", explode(slices)).withColumn(
        "own", col("slice") == own_slice
    )


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    micros_col: str,
    lookahead: timedelta,
    *columns: str
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's next row by time and ``id``, if within ``lookahead``.

    Slicing cannot split rows with the same timestamp, so ties are resolved first, within id blocks.
    Only the last row of each block enters the second window, carrying its block's first row as the
    ``next`` value for the preceding block.
    """
    row_struct = struct(micros_col, *columns)
    block_window = Window.partitionBy(*keys, micros_col, "_block").orderBy("id")
    blocks_df = df.withColumn("_block", shiftright("id", TIE_BLOCK_BITS)).withColumns(
        {
            "next": lead(row_struct).over(block_window),
            "_first": first(row_struct).over(block_window),
        }
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(micros_col, "id")
    within_lookahead = (
        col("next")[micros_col] - col(micros_col) <= lookahead // MICROSECOND
    )
    block_ends_df = (
        assign_overlapping_slices(
            blocks_df.filter(col("next").isNull()), micros_col, -lookahead
        )
        .withColumn("next", lead("_first").over(slice_window))
        .filter("own")
        .select(*df.columns, when(within_lookahead, col("next")).alias("next"))
    )
    return block_ends_df.union(
        blocks_df.filter(col("next").isNotNull()).select(*df.columns, "next")
    )


def expand_to_trailing_windows(
    daily_df: DataFrame, day_col: str, day_offsets: Iterable[int]
) -> DataFrame:
    """Explode each row of a daily aggregate into one row per offset, shifting its date forward by ``age`` days.

    Grouping by ``day_col`` afterwards gives trailing windows without a range join.
    """
    return daily_df.withColumn("age", explode(lit(list(day_offsets)))).withColumn(
        day_col, date_add(day_col, "age")
    )
