"""Exact percentiles computed from value counts instead of from rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from proxylake.workspace import materialize

# Log-scale bands have a relative width of about 0.1%, so fewer than 90,000 cover all 64-bit integers.
_BANDS_PER_LOG_UNIT = 1024


@dataclass(frozen=True)
class Distribution:
    """Percentile operations on a frequency table, where ``value`` occurs ``weight`` times in its group.

    Spark's ``percentile`` holds a group's values in the memory of one task. Here the caller first
    counts rows per value, which Spark distributes and partially aggregates before the shuffle.
    Ranks are cumulative sums of those counts, so a group needs one sorted, spillable row per distinct
    value regardless of its request count. Null values are excluded from the ranking.
    """

    value: str
    weight: str

    @property
    def _through(self) -> str:
        return f"_{self.weight}_through"

    @property
    def _size(self) -> str:
        return f"_{self.weight}_size"

    def ranked(self, counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add cumulative and total counts per group. Suits low-cardinality values, such as whole milliseconds."""
        weight_sum = F.sum(when(col(self.value).isNotNull(), col(self.weight)))
        window = Window.partitionBy(*keys).orderBy(self.value)
        running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return counts_df.withColumns(
            {
                self._through: weight_sum.over(running),
                self._size: weight_sum.over(unbounded),
            }
        )

    def grouped(self, counts_df: DataFrame, keys: Sequence[str]) -> GroupedData:
        """Rank and group the value counts, ready for ``agg`` with percentiles and any other measure."""
        return self.ranked(counts_df, keys).groupBy(*keys)

    def grouped_near(
        self, counts_df: DataFrame, keys: Sequence[str], percents: Sequence[int]
    ) -> GroupedData:
        """Like ``grouped``, but for high-cardinality values, such as microseconds.

        The first pass ranks narrow bands of values. The second ranks only the values in bands that
        contain one of ``percents``, with one window partition per band. Keys must not be null.
        """
        value = col(self.value).cast("double")
        band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
        banded_df = counts_df.select(
            *keys, band.alias("_band"), self.value, self.weight
        )
        band_totals_df = banded_df.groupBy(*keys, "_band").agg(
            F.sum(self.weight).alias(self.weight)
        )
        cumulative = col(self._through)
        offset = col("_before")
        ranks = [self._position(percent)[0] for percent in percents]
        target_bands_df = materialize(
            Distribution("_band", self.weight)
            .ranked(band_totals_df, keys)
            .withColumn("_before", cumulative - col(self.weight))
            .filter(
                reduce(
                    or_, [(offset <= rank + 1) & (cumulative > rank) for rank in ranks]
                )
            )
            .select(*keys, "_band", "_before", self._size)
        )
        candidates_df = (
            banded_df.join(target_bands_df, [*keys, "_band"])
            .groupBy(*target_bands_df.columns, self.value)
            .agg(F.sum(self.weight).alias(self.weight))
        )
        band_window = Window.partitionBy(*keys, "_band").orderBy(self.value)
        return candidates_df.withColumn(
            self._through, offset + F.sum(self.weight).over(band_window)
        ).groupBy(*keys)

    def cumulative_share(self) -> Column:
        """Return the fraction of a ranked row's group that is at or below its value."""
        return try_divide(self._through, self._size)

    def percentile(self, percent: int) -> Column:
        """Return an aggregate for the linearly interpolated value at position ``percent / 100 * (n - 1)``."""
        rank, hundredths = self._position(percent)
        lower = self._value_at(rank)
        upper = coalesce(self._value_at(rank + 1), lower)
        return (lower * (100 - F.max(hundredths)) + upper * F.max(hundredths)) / 100

    def threshold(self, percent: int) -> Column:
        """Return an aggregate for the smallest value with at least ``percent`` of its group at or below it."""
        meets_threshold = col(self._through) * 100 >= col(self._size) * percent
        return F.min(when(meets_threshold, col(self.value)))

    def _position(self, percent: int) -> tuple[Column, Column]:
        hundredths = (col(self._size) - 1) * percent
        return call_function("div", hundredths, lit(100)), hundredths % 100

    def _value_at(self, rank: Column) -> Column:
        return F.min(when(col(self._through) > rank, col(self.value))).cast("double")


DURATION_DISTRIBUTION = Distribution("duration_ms", "requests")
REPORTED_PERCENTILES = {
    "p50_duration_ms": 50,
    "p95_duration_ms": 95,
    "p99_duration_ms": 99,
}


def latency_percentiles() -> list[Column]:
    """Return the p50, p95 and p99 aggregates for use with ``DURATION_DISTRIBUTION.grouped``."""
    return [
        DURATION_DISTRIBUTION.percentile(percent).alias(name)
        for name, percent in REPORTED_PERCENTILES.items()
    ]
