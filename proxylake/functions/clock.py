"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    make_date,
    pmod,
    trunc,
    unix_micros,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would interpret the datetime in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_of(time: str) -> Column:
    return col(time).cast("date")


def floor_timestamp(time: str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned window containing ``time``, or null if ``time`` is null.

    A tumbling window uses integer arithmetic and is several times faster than ``date_trunc``, which
    also shifts timestamps that do not exist in the session time zone. Spark allows one window duration
    per ``select`` or ``groupBy``, and would drop rows with null timestamps without the ``coalesce``.
    """
    window = F.window(
        coalesce(time, timestamp_ntz_literal(EPOCH)),
        f"{width // timedelta(seconds=1)} seconds",
    )
    return when(col(time).isNotNull(), window["start"])


def hour_of(time: str) -> Column:
    return floor_timestamp(time, timedelta(hours=1))


def midnight_of(time: str) -> Column:
    return floor_timestamp(time, timedelta(days=1))


def truncate_to_week(time: str) -> Column:
    """Return the date of the Monday on or before ``time``."""
    return trunc(date_of(time), "week")


def is_weekend(time: str) -> Column:
    return weekday(date_of(time)) >= 5


def count_whole_units(duration: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit``s in ``duration``, using integer division."""
    return call_function("div", duration, lit(unit))


def to_micros(time: str) -> Column:
    return count_whole_units(col(time) - timestamp_ntz_literal(EPOCH), MICROSECOND)


def from_micros(micros: Column) -> Column:
    return timestamp_ntz_literal(EPOCH) + micros * lit(MICROSECOND)


def to_utc_ntz(timestamp_ltz: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(timestamp_ltz))


def floor_micros(micros: Column, width: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``width``."""
    return micros - pmod(micros, width // MICROSECOND)


def is_whole_day(start_col: str, end_col: str) -> Column:
    """Check whether an interval runs from one midnight to the next; false if either bound is null."""
    midnight = date_of(start_col).cast("timestamp_ntz")
    covers_day = (col(start_col) == midnight) & (
        col(end_col) == midnight + lit(timedelta(days=1))
    )
    return coalesce(covers_day, lit(False))


def partition_date() -> Column:
    """Return an archived row's partition date, which may differ from its creation date."""
    return make_date("year", "month", "day")
