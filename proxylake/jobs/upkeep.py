"""Archive maintenance: move rows to their correct partition, drop exact duplicates and compact small files."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from proxylake.functions.clock import date_of, partition_date
from proxylake.functions.numbers import total
from proxylake.jobs.inventory import with_stored_totals
from proxylake.operators.idsets import find_duplicate_keys
from proxylake.operators.joins import join_groups, skew_aware_left_join
from proxylake.plans.summary import filter_single_grain
from proxylake.schemas import ORIGIN_SCHEMA, REQUEST_COLUMNS
from proxylake.sources.archive import Archive, Day, is_in_days, collect_distinct_days
from proxylake.sources.raw import RawArchive
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace, materialize

# Compact a partition if it averages fewer rows per file than this and doing so reduces its file count.
SMALL_FILE_ROWS = 100_000


def _count_row_movements(archive_df: DataFrame, expired_df: DataFrame) -> DataFrame:
    """Count existing, outgoing and incoming rows for each ``day`` that is a source or target partition in ``archive_df``."""
    pair_counts_df = archive_df.groupBy("found_in", "home").count()
    exploded_df = pair_counts_df.withColumn(
        "day", explode(array_distinct(array("found_in", "home")))
    )
    is_source, is_target = (
        col(name).eqNullSafe(col("day")) for name in ("found_in", "home")
    )
    movements_df = exploded_df.groupBy("day").agg(
        total(when(is_source, col("count"))).alias("rows_before"),
        total(when(~is_target, col("count"))).alias("moved_out"),
        total(when(~is_source, col("count"))).alias("moved_in"),
    )
    expired_counts_df = (
        filter_single_grain(expired_df)
        .groupBy(partition_date().alias("day"))
        .agg(F.sum("requests").alias("expired"))
    )
    rows_before = coalesce("expired", "rows_before")
    return (
        movements_df.join(expired_counts_df, "day", "left")
        .withColumn("rows_before", rows_before)
        .drop("expired")
    )


def _find_fragmented_days(movements_df: DataFrame, archive: Archive) -> DataFrame:
    max_files = ceil(
        col("rows_before") / min(SMALL_FILE_ROWS, archive.max_rows_per_file)
    )
    return (
        join_groups(_count_files_by_day(archive), movements_df, ["day"])
        .filter(col("files") > max_files)
        .select("day")
    )


def _find_unsorted_days(archive_df: DataFrame) -> DataFrame:
    """Find partitions with a file not sorted by ``created_at``. Each window holds only one file's timestamps."""
    timestamps_df = archive_df.select(
        "found_in", xxhash64("file").alias("file"), "row_in_file", "created_at"
    )
    previous_timestamp = lag("created_at").over(
        Window.partitionBy("file").orderBy("row_in_file")
    )
    return (
        timestamps_df.withColumn("previous", previous_timestamp)
        .filter("created_at < previous")
        .select("found_in")
    )


def _count_files_by_day(archive: Archive) -> DataFrame:
    return (
        archive.data_files()
        .groupBy(partition_date().alias("day"))
        .agg(count("*").alias("files"))
    )


def compact(archive: RawArchive, days: Collection[date] | None = None) -> DataFrame:
    """Repartition, deduplicate and compact ``days`` (default: all), returning stats per source or target partition.

    Only partitions with moved rows, duplicates, small files or an unsorted file are rewritten, so a second run
    is a no-op. Full-row comparison is limited to ids that repeat within a day. Rows with a null timestamp stay
    in their current partition. An interrupted run loses no rows, and rerunning it completes the work.
    """
    archive = archive.with_origins()
    archive.finish_pending()
    is_movable = lit(True) if days is None else is_in_days(partition_date(), days)
    target_day = coalesce(when(is_movable, date_of("created_at")), partition_date())
    days_to_scan = (
        None
        if days is None
        else {*days, *collect_distinct_days(archive.read(days), target_day)}
    )
    archive_df = archive.locate(days_to_scan).withColumns(
        {"found_in": partition_date(), "home": target_day}
    )
    movements_df = materialize(_count_row_movements(archive_df, archive.read_expired()))
    source_days = collect_distinct_days(
        movements_df.filter("moved_out > 0"), col("day")
    )

    with Workspace(archive.spark, "upkeep") as scratch:
        duplicate_keys_df = scratch.materialize(
            find_duplicate_keys(archive_df, "id", ["home"])
        )

        def join_duplicate_counts(target_days: list[Day]) -> DataFrame:
            # Spark does not push predicates through the lookup join, so filter the partitions first.
            partition_filter = is_in_days(
                col("found_in"), {*target_days, *source_days}
            ) & is_in_days(col("home"), target_days)
            return skew_aware_left_join(
                archive_df.filter(partition_filter), duplicate_keys_df, "home", "id"
            )

        duplicate_groups = (
            join_duplicate_counts(collect_distinct_days(duplicate_keys_df, col("home")))
            .dropna(subset="count")
            .groupBy(*REQUEST_COLUMNS, "home")
        )
        origin = F.max(struct(*reversed(ORIGIN_SCHEMA.names))).alias("origin")
        deduplicated_df = scratch.materialize(
            duplicate_groups.agg(origin, count("*").alias("copies"))
        ).select("*", "origin.*")
        rewrite_candidates = [
            movements_df.filter("moved_out + moved_in > 0").select("day"),
            deduplicated_df.filter("copies > 1").select("home"),
            _find_fragmented_days(movements_df, archive),
        ]
        days_to_rewrite = collect_distinct_days(
            reduce(DataFrame.union, rewrite_candidates), col("day")
        )
        days_to_rewrite += collect_distinct_days(
            _find_unsorted_days(
                archive_df.filter(~is_in_days(col("found_in"), days_to_rewrite))
            ),
            col("found_in"),
        )

        def build_compacted_rows(target_days: list[Day]) -> DataFrame:
            columns = [*archive.schema.names, "home"]
            unique_df = join_duplicate_counts(target_days).filter(col("count").isNull())
            return unique_df.select(columns).union(
                deduplicated_df.filter(is_in_days(col("home"), target_days)).select(
                    columns
                )
            )

        if days_to_rewrite:
            archive.refile(days_to_rewrite, build_compacted_rows, col("home"))

    dropped_count = (
        col("rows_before") - col("moved_out") + col("moved_in") - col("rows_after")
    )
    files_after = coalesce("files", lit(0)).alias("files_after")
    report_df = join_groups(
        with_stored_totals(movements_df, archive),
        _count_files_by_day(archive),
        ["day"],
        "left",
    )
    return report_df.select(
        *movements_df.columns,
        dropped_count.alias("dropped_copies"),
        "rows_after",
        files_after,
    )


def refile_and_compact(
    spark: SparkSession, data_dir: str, files_per_day: int = 3
) -> DataFrame:
    """Copy the archive in ``data_dir`` with about ``files_per_day`` files per partition, then compact the copy."""
    requests_df = read_table(spark, data_dir, "raw_requests")
    row_count, day_count = requests_df.agg(
        count("*"), count_distinct(partition_date())
    ).first()
    root = Workspace(spark, "archive").path()
    Archive(
        spark,
        root,
        max_rows_per_file=1 + row_count // max(day_count * files_per_day, 1),
    ).load(requests_df, partition_date())
    return compact(RawArchive(spark, root))
