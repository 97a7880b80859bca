"""Deduplication by version and content hashing for rows that share a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct, xxhash64


def get_latest_records(df: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each ``key_col``.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key_col]
    latest_df = df.groupBy(key_col).agg(
        max_by(struct(*value_cols), version_col).alias("_row")
    )
    return latest_df.select(key_col, "_row.*").select(*df.columns)


def row_digests(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit hashes of a row.

    ``xxhash64`` skips nulls, so null flags are hashed too. Otherwise ``(x, null)`` and ``(null, x)`` would collide.
    """
    hash_inputs = [*columns, *(col(name).isNull() for name in columns)]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of a group's rows that ignores order but is sensitive to duplicates.

    It sums their ``row_digests``, so tables can be compared without shuffling individual rows.
    """
    return array(
        *(F.sum(digest.cast("decimal(28,0)")) for digest in row_digests(columns))
    )
