"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Minimum row count for a key to be considered hot.
HOT_KEY_ROWS = 1000
# Maximum number of hot keys to broadcast. Any hot key left out holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
# The Bloom filter that drops non-matching rows before a shuffle has 2**26 bits, in at most 2**20 rows of 16 bytes.
FILTER_BITS = 26


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe key equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def is_hot_key() -> Column:
    """Return whether a key's ``count`` makes it hot. Hot keys must be kept in the lookup table to be salted."""
    return col("count") >= HOT_KEY_ROWS


def skew_aware_left_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, which has one row per key and a ``count`` of that key's frequency in ``rows``.

    The hottest keys are resolved by a bounded broadcast join. Their rows are then salted, so they match
    nothing and cause no skewed partitions in the regular join that resolves all other keys. Spark's AQE
    skew handling does not apply to a join with an aggregate, or to one whose partitioning is reused.
    """
    value_struct = struct(*(name for name in lookup.columns if name not in keys))
    hot_keys = (
        lookup.filter(is_hot_key()).orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    )
    with_hot_values = join_groups(
        rows,
        broadcast(hot_keys.select(*keys, value_struct.alias("_hot"))),
        keys,
        "left",
    )

    def build_salted_key(salt: Column) -> Column:
        # Wrap key and salt in one struct, or the optimizer would remove the lookup's constant salt from the join key.
        return struct(*keys, salt.alias("salt")).alias("_salted")

    # Unlike a random salt, the partition id is stable across task retries.
    salted = with_hot_values.select(
        "*",
        build_salted_key(
            when(col("_hot").isNull(), -1).otherwise(spark_partition_id())
        ),
    )
    return (
        salted.join(
            lookup.select(build_salted_key(lit(-1)), value_struct.alias("_cold")),
            "_salted",
            "left",
        )
        .withColumn("_answer", coalesce("_hot", "_cold"))
        .select(*rows.columns, "_answer.*")
    )


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, key: Column) -> DataFrame:
    """Return all ``rows`` whose ``key`` occurs in ``lookup``, plus some false positives, without shuffling ``rows``.

    Uses a broadcast, fixed-size, single-hash Bloom filter. The false positive rate grows with the number of
    keys in ``lookup``, which slows the downstream join but never drops a matching row.
    """
    key_hash = xxhash64(key)
    word = shiftrightunsigned(key_hash, 64 - (FILTER_BITS - 6)).alias("word")
    bit = pmod(key_hash, 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    joined = rows.select("*", word).join(
        broadcast(lookup.groupBy(word).agg(bit_or(bit_mask).alias("marks"))), "word"
    )
    return joined.filter(bit_get("marks", bit) == 1).select(rows.columns)
