"""Additive request measures from which every mart can be built exactly.

Individual requests and pre-aggregated summary rows share the same measure columns, so each mart is
defined once and reused for full rebuilds, incremental updates, expired partitions and streaming.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from proxylake.functions.clock import hour_of, midnight_of, partition_date
from proxylake.functions.http import is_error
from proxylake.plans.staging import stage_requests
from proxylake.schemas import MEASURE_COLUMNS, SUMMARY_SCHEMA

# A summary counts every request twice: once by day and duration, and once by hour and upstream.
DURATION_GRAIN = "duration"
UPSTREAM_GRAIN = "upstream"
GRAINS = {
    DURATION_GRAIN: ("midnight", "duration_ms"),
    UPSTREAM_GRAIN: ("hour", "upstream"),
}


def with_measures(staged_df: DataFrame, times: Column | None = None) -> DataFrame:
    """Add the additive measure columns to staged requests, optionally weighted by ``times``."""
    measures = {
        "requests": lit(1),
        "errors": when(is_error(), 1).otherwise(0),
        "response_bytes": col("response_size"),
        "timed_requests": col("duration_ms").isNotNull().cast("int"),
        "total_duration_ms": col("duration_ms"),
    }
    return staged_df.withColumns(
        measures
        if times is None
        else {name: expr * times for name, expr in measures.items()}
    )


def summarise(
    staged_df: DataFrame,
    keys: Sequence[str] = (),
    grains: Collection[str] = GRAINS,
    times: Column | None = None,
) -> DataFrame:
    """Aggregate staged requests at each of ``grains`` in a single scan, also grouping by ``keys``.

    The output size scales with the number of days, distinct durations and upstreams rather than the
    request count. It contains no ids, paths, clients or user agents.
    """
    grouping_sets = [[*keys, *GRAINS[grain]] for grain in sorted(grains)]
    grain = when(grouping("upstream") == 0, UPSTREAM_GRAIN).otherwise(DURATION_GRAIN)
    return (
        with_measures(staged_df, times)
        .withColumn("hour", hour_of("requested_at"))
        .withColumn("midnight", midnight_of("requested_at"))
        .groupingSets(
            grouping_sets, *keys, *GRAINS[DURATION_GRAIN], *GRAINS[UPSTREAM_GRAIN]
        )
        .agg(
            grain.alias("grain"), *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )
        .withColumn("requested_at", coalesce("hour", "midnight"))
        .select(*keys, *SUMMARY_SCHEMA.names)
    )


def summarise_partitions(
    archive_df: DataFrame, grains: Collection[str] = GRAINS
) -> DataFrame:
    """The summary of each ``partition_day`` of archived rows."""
    return summarise(
        stage_requests(archive_df.withColumn("partition_day", partition_date())),
        ["partition_day"],
        grains,
    )


def filter_single_grain(summary_df: DataFrame) -> DataFrame:
    """Filter a summary to a single grain, so that each request is counted once."""
    return summary_df.filter(col("grain") == UPSTREAM_GRAIN)


def merge_summaries(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two summaries into one."""
    return left_df.select(SUMMARY_SCHEMA.names).union(
        right_df.select(SUMMARY_SCHEMA.names)
    )
