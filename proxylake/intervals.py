"""Half-open UTC time intervals, the unit of extraction."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from proxylake.functions.clock import timestamp_ntz_literal
from proxylake.schemas import TIME

ONE_DAY = timedelta(days=1)
ONE_HOUR = timedelta(hours=1)

# Maximum number of time ranges per scan, to keep the filter predicate small.
MAX_SPANS = 32


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@dataclass(frozen=True)
class Interval:
    """An interval from ``start`` (inclusive) to ``end`` (exclusive). Naive bounds are treated as UTC."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _to_naive_utc(self.start))
        object.__setattr__(self, "end", _to_naive_utc(self.end))
        if self.end < self.start:
            raise ValueError(f"the interval {self} ends before it starts")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def of_days(cls, first: date, last: date | None = None) -> "Interval":
        """Build an interval of full days from ``first`` through ``last``, which defaults to ``first``."""
        return cls(
            datetime.combine(first, time()),
            datetime.combine(last or first, time()) + ONE_DAY,
        )

    def whole_day(self) -> date:
        """Return the interval's date, or raise if it is not exactly one UTC day.

        An extract overwrites an entire daily partition, so any other interval would lose rows.
        """
        if self != Interval.of_days(self.start.date()):
            raise ValueError(f"the interval {self} is not one whole UTC day")
        return self.start.date()

    def days(self) -> list[date]:
        """Return the days that overlap the interval, in order."""
        if self.start == self.end:
            return []
        first = self.start.date()
        last = (self.end - timedelta.resolution).date()
        return [first + offset * ONE_DAY for offset in range((last - first).days + 1)]

    def split(self, step: timedelta) -> list["Interval"]:
        """Split the interval into contiguous subintervals no longer than ``step``."""
        starts = [
            self.start + index * step
            for index in range(-((self.start - self.end) // step))
        ]
        return [Interval(start, min(start + step, self.end)) for start in starts]

    def hours(self, spark: SparkSession) -> DataFrame:
        """Return one row per full hour of the interval, with its start time in ``hour``."""
        offsets_df = spark.range((self.end - self.start) // ONE_HOUR, numPartitions=1)
        return offsets_df.select(
            (timestamp_ntz_literal(self.start) + col("id") * lit(ONE_HOUR)).alias(
                "hour"
            )
        )

    def contains(self, column: str) -> Column:
        """Return a predicate for timestamps within the interval; nulls never match."""
        return (col(column) >= timestamp_ntz_literal(self.start)) & (
            col(column) < timestamp_ntz_literal(self.end)
        )


@dataclass(frozen=True)
class DaySpans:
    """Epoch-day ranges covering a set of days, used to prune scans. Only the largest gaps are excluded."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: Column) -> "DaySpans":
        days = sorted(
            epoch_day
            for (epoch_day,) in df.select(unix_date(date_col)).distinct().collect()
            if epoch_day is not None
        )
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(days)
            if next_day - prev_day > 1
        ]
        largest_gaps = sorted(
            nlargest(MAX_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [
            *days[:1],
            *(bound for gap in largest_gaps for bound in gap),
            *days[-1:],
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2], strict=True)))

    def contain(self, column: str) -> Column:
        """Return a filter for timestamps within any span, in a form that supports predicate pushdown."""

        def start_of_day(epoch_day: int) -> Column:
            return date_from_unix_date(lit(epoch_day)).cast(TIME)

        timestamp = col(column)
        predicates = (
            (timestamp >= start_of_day(first)) & (timestamp < start_of_day(last + 1))
            for first, last in self.spans
        )
        return reduce(or_, predicates, lit(False))


def merge_days_into_intervals(days: Iterable[date]) -> list[Interval]:
    """Merge consecutive days into the fewest intervals that cover exactly those days."""
    unique_days = set(days)
    start_days = sorted(day for day in unique_days if day - ONE_DAY not in unique_days)
    end_days = sorted(day for day in unique_days if day + ONE_DAY not in unique_days)
    return [
        Interval.of_days(first, last)
        for first, last in zip(start_days, end_days, strict=True)
    ]
