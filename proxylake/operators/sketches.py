"""A mergeable quantile sketch for non-negative values, with bounded relative error.

Values are counted in buckets that grow geometrically (Masson, Rim and Lee, "DDSketch", VLDB 2019).
Sketches merge by adding counts, so the result does not depend on how the rows were partitioned.
Fewer than 2,300 buckets cover all 64-bit integers.
"""

from math import log

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from proxylake.operators.percentiles import REPORTED_PERCENTILES, Distribution

# Each bucket's upper bound is 2% above the previous one, so its midpoint is within 1% of its values.
BUCKET_GROWTH_FACTOR = 1.02
ZERO_BUCKET = -1

BUCKET_DISTRIBUTION = Distribution("bucket", "requests")


def value_to_bucket(value_col: str) -> Column:
    """Return the bucket index of an integer, or null if it is null or negative."""
    value = col(value_col)
    return (
        when(value > 0, ceil(F.log(value) / log(BUCKET_GROWTH_FACTOR)))
        .when(value == 0, ZERO_BUCKET)
        .cast("int")
    )


def bucket_to_value(bucket: Column) -> Column:
    """Return the representative value of a bucket."""
    return when(bucket == ZERO_BUCKET, 0.0).otherwise(
        F.pow(BUCKET_GROWTH_FACTOR, bucket) * (2 / (1 + BUCKET_GROWTH_FACTOR))
    )


def estimated_latency_percentiles() -> list[Column]:
    """Return approximate p50, p95 and p99 aggregates for use with ``BUCKET_DISTRIBUTION.grouped``."""
    return [
        bucket_to_value(BUCKET_DISTRIBUTION.threshold(percent)).alias(name)
        for name, percent in REPORTED_PERCENTILES.items()
    ]
