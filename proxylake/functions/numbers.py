"""Exact rounding of ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide an integer by a count, rounding half away from zero; null if the count is 0.

    Rounding uses integer arithmetic, so floating-point error cannot affect exact ties.
    """
    dividend = numerator.cast("decimal(20,0)")
    divisor = denominator.cast("decimal(20,0)")
    scale = 10**decimals
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    scaled_ratio = call_function(
        "div", dividend * (2 * scale) + rounding_offset, divisor * 2
    )
    return when(denominator > 0, scaled_ratio / scale)


def total(column: Column | str) -> Column:
    """Sum a column of counts, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
