"""Archive audits: source reconciliation, extraction run completeness and duplicate detection."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from proxylake.functions.clock import MICROSECOND, date_of, is_whole_day, partition_date
from proxylake.intervals import DaySpans
from proxylake.operators.idsets import (
    intersect_bitmaps,
    build_id_bitmaps,
    find_duplicate_keys,
    count_unmatched_ids,
)
from proxylake.operators.joins import (
    join_groups,
    skew_aware_left_join,
    prefilter_by_keys,
)
from proxylake.operators.versions import row_digests
from proxylake.plans.marts import TRAFFIC_BY_HOUR
from proxylake.plans.staging import stage_requests
from proxylake.schemas import BIGINT, REQUEST_COLUMNS
from proxylake.sources.tables import read_table
from proxylake.workspace import materialize

CONTENT_COLUMNS = tuple(name for name in REQUEST_COLUMNS if name != "id")


def repeated_ids(archived: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, version count and the partitions it spans.

    Duplicates are detected from the id column first, so only their rows are compared on all columns.
    """
    rows_with_id = archived.dropna(subset="id")
    versions = (
        skew_aware_left_join(
            rows_with_id, materialize(find_duplicate_keys(rows_with_id, "id")), "id"
        )
        .dropna(subset="count")
        .groupBy(*REQUEST_COLUMNS)
        .agg(count("*").alias("copies"), collect_set(partition_date()).alias("days"))
        .select(
            col("id").alias("request_id"),
            "copies",
            posexplode("days").alias("place", "day"),
        )
    )
    is_first_version_row = col("place") == 0
    return versions.groupBy("request_id").agg(
        F.sum(when(is_first_version_row, col("copies"))).alias("copies"),
        count_if(is_first_version_row).alias("versions"),
        count_distinct("day").alias("partitions"),
        F.min("day").alias("first_partition"),
        F.max("day").alias("last_partition"),
    )


def reconcile(source: DataFrame, archived: DataFrame) -> DataFrame:
    """Return ids that are missing from either table, duplicated, changed or in the wrong partition.

    Each id gets the first finding that applies. The tables are joined on id and compared by day and row
    digest. The archive is aggregated to one row per id first, so heavily duplicated ids cannot skew the join.
    Full rows are fetched only for changed ids. These can be too many to broadcast, so both tables are
    prefiltered by them before any shuffle.
    """
    digests = row_digests(CONTENT_COLUMNS)
    compare_columns = ["day", *(f"digest_{index}" for index in range(len(digests)))]
    archive_digests = (
        archived.dropna(subset="id")
        .select("id", partition_date(), *digests)
        .toDF("id", *compare_columns)
    )
    archive_by_id = archive_digests.groupBy("id").agg(
        count("*").alias("archive_rows"),
        struct(*(F.max(name).alias(name) for name in compare_columns)).alias("stored"),
    )
    source_digests = source.select("id", date_of("created_at"), *digests).toDF(
        "id", *compare_columns
    )
    day_differs, *digest_differs = (
        ~col(name).eqNullSafe(col("stored")[name]) for name in compare_columns
    )
    finding = (
        when(col("archive_rows").isNull(), "not_archived")
        .when(col("digest_0").isNull(), "not_in_source")
        .when(col("archive_rows") > 1, "repeated")
        .when(reduce(or_, digest_differs), "changed")
        .when(day_differs, "misfiled")
    )
    compared = source_digests.join(archive_by_id, "id", "full").select(
        "id", finding.alias("finding"), "archive_rows"
    )
    findings = materialize(compared.dropna(subset="finding").fillna(0, "archive_rows"))

    is_changed = col("finding") == "changed"
    changed_columns = [
        when(~col(name).eqNullSafe(col("stored")[name]), name)
        for name in CONTENT_COLUMNS
    ]
    archive_content = archived.select("id", struct(*CONTENT_COLUMNS).alias("stored"))
    changed_ids = findings.filter(is_changed)
    # Cast the key because equal ids have the same hash only if they have the same type.
    old, new = (
        prefilter_by_keys(df, changed_ids, col("id").cast(BIGINT)).join(
            changed_ids, "id"
        )
        for df in (archive_content, source)
    )
    changed = old.join(new, findings.columns).select(
        *findings.columns, concat_ws(",", *changed_columns)
    )
    return (
        findings.filter(~is_changed)
        .withColumn("changed_columns", lit(None).cast("string"))
        .union(changed)
    )


def audit_runs(runs: DataFrame, fetched: DataFrame, source: DataFrame) -> DataFrame:
    """Compare the rows each extraction run fetched with the source rows in its interval.

    Intervals are exploded into the days they overlap, which turns the range join into an equi-join on day.
    Only those days of the source are read.
    """
    start = col("data_interval_start")
    end = col("data_interval_end")
    days = sequence(start.cast("date"), (end - lit(MICROSECOND)).cast("date"))
    run_days = materialize(
        runs.filter(start < end).select(
            "run_seq", start, end, explode(days).alias("day")
        )
    )
    expected_rows = (
        source.filter(DaySpans.of(run_days, col("day")).contain("created_at"))
        .withColumn("day", date_of("created_at"))
        .join(run_days, "day")
        .filter((col("created_at") >= start) & (col("created_at") < end))
    )
    fetched_bitmaps = build_id_bitmaps(fetched, "run_seq")
    fetched_counts = fetched_bitmaps.groupBy("run_seq").agg(
        F.sum("count").alias("fetched_rows"),
        F.sum(bit_count("ids")).alias("fetched_ids"),
    )
    source_counts = (
        intersect_bitmaps(
            build_id_bitmaps(expected_rows, "run_seq"), fetched_bitmaps, "run_seq"
        )
        .groupBy("run_seq")
        .agg(
            F.sum("count").alias("source_rows"),
            count_unmatched_ids().alias("missing_rows"),
        )
    )
    whole_day = is_whole_day("data_interval_start", "data_interval_end")
    return (
        runs.join(fetched_counts, "run_seq", "left")
        .join(source_counts, "run_seq", "left")
        .select(
            "run_seq",
            whole_day.alias("whole_day"),
            "source_rows",
            "fetched_rows",
            "fetched_ids",
            "missing_rows",
        )
        .fillna(0)
    )


def find_restated_hours(source: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the hours of the traffic mart that a full re-extract of the source would change."""
    old = TRAFFIC_BY_HOUR.build(stage_requests(archived)).toDF(
        "hour", "old_requests", "old_bytes"
    )
    extractable = source.filter(col("created_at").isNotNull())
    new = TRAFFIC_BY_HOUR.build(stage_requests(extractable)).toDF(
        "hour", "new_requests", "new_bytes"
    )
    is_unchanged = (col("old_requests") == col("new_requests")) & col(
        "old_bytes"
    ).eqNullSafe(col("new_bytes"))
    change_type = (
        when(col("old_requests").isNull(), "added")
        .when(col("new_requests").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    return (
        join_groups(old, new, ["hour"], "full")
        .select(
            "hour",
            change_type.alias("change"),
            "old_requests",
            "new_requests",
            "old_bytes",
            "new_bytes",
        )
        .filter(col("change").isNotNull())
    )


def duplicate_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-unique ids in the archive in ``data_dir``, both exact duplicates and conflicting rows."""
    return repeated_ids(read_table(spark, data_dir, "raw_requests"))


def reconcile_source_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive in ``data_dir`` with its source by request id."""
    return reconcile(
        read_table(spark, data_dir, "requests"),
        read_table(spark, data_dir, "raw_requests"),
    )


def audit_extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the interval and completeness of each extraction run in ``data_dir``."""
    return audit_runs(
        read_table(spark, data_dir, "extract_runs"),
        read_table(spark, data_dir, "extract_rows"),
        read_table(spark, data_dir, "requests"),
    )


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which published hours a backfill of the archive in ``data_dir`` would change."""
    return find_restated_hours(
        read_table(spark, data_dir, "requests"),
        read_table(spark, data_dir, "raw_requests"),
    )
