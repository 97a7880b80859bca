"""Quality gates that keep publishing despite bad data by quarantining rows or withholding partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, lit, when
from pyspark.sql.types import ArrayType

from proxylake.functions.clock import date_of, midnight_of, partition_date
from proxylake.functions.numbers import total
from proxylake.operators.idsets import find_duplicate_keys
from proxylake.operators.joins import skew_aware_left_join
from proxylake.plans.marts import ERROR_RATE, LATENCY_PERCENTILES, write_marts
from proxylake.plans.publishing import publish
from proxylake.plans.staging import stage_requests
from proxylake.plans.summary import merge_summaries, filter_single_grain, summarise
from proxylake.quality import grading
from proxylake.quality.checks import (
    CHECKED_COLUMNS,
    ROW_CHECKS,
    UNIQUE,
    Check,
    violates_any,
    violated_check_names,
)
from proxylake.quality.suite import run_suite
from proxylake.schemas import (
    BIGINT,
    PARTITION_COLUMNS,
    REQUEST_SCHEMA,
    REQUEST_COLUMNS,
    TEXT,
    build_schema,
)
from proxylake.sources.archive import is_in_days, collect_distinct_days
from proxylake.sources.failure_log import JobRun, with_day_interval
from proxylake.sources.lakehouse import Lakehouse, create_scratch_lakehouse
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace, materialize

QUARANTINE_TABLE = "quarantined_requests"
QUARANTINE_SCHEMA = build_schema(REQUEST_SCHEMA, copies=BIGINT, reasons=ArrayType(TEXT))


def split_valid_and_rejected(
    archived: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate requests and split them into valid and rejected rows, each with a ``copies`` count.

    Rejected rows keep all request columns and gain ``reasons``. A row that passes the row-level checks
    is rejected only if another passing row has the same id but different content.

    Only rows that share an id can be duplicates. Those ids are found from the id column alone, so as
    long as they are few enough to broadcast, valid rows with a unique id are never shuffled.
    """
    is_valid = ~violates_any(ROW_CHECKS)
    with_id_counts = skew_aware_left_join(
        archived.select(*REQUEST_COLUMNS),
        workspace.materialize(find_duplicate_keys(archived, "id")),
        "id",
    )
    is_valid_and_unique = is_valid & col("count").isNull()
    suspect_rows = workspace.materialize(
        with_id_counts.filter(~is_valid_and_unique)
        .groupBy(*REQUEST_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    with_version_counts = skew_aware_left_join(
        suspect_rows.filter(is_valid),
        find_duplicate_keys(suspect_rows.filter(is_valid), "id"),
        "id",
    )

    unique_rows = with_id_counts.filter(is_valid_and_unique).select(
        *CHECKED_COLUMNS, lit(1).alias("copies")
    )
    valid_rows = unique_rows.union(
        with_version_counts.filter(col("count").isNull()).select(unique_rows.columns)
    )
    invalid_rows = suspect_rows.filter(~is_valid).withColumn(
        "reasons", violated_check_names(ROW_CHECKS)
    )
    conflicting_rows = with_version_counts.dropna(subset="count").select(
        *suspect_rows.columns, lit([Check("id", UNIQUE).name])
    )
    return workspace.materialize(valid_rows), invalid_rows.union(conflicting_rows)


def publish_clean_rows(archived: DataFrame, lake: Lakehouse) -> DataFrame:
    """Quarantine rejected rows, publish marts from the rest, and return excluded row counts by ``day``.

    Expired rows are counted using the grade recorded when they expired.
    """
    expired = lake.archive.read_expired()
    disposition = col("fate")
    with Workspace(archived.sparkSession, "triage") as workspace:
        valid_rows, rejected_rows = split_valid_and_rejected(archived, workspace)
        lake.quarantine.replace(QUARANTINE_TABLE, rejected_rows)
        write_marts(
            merge_summaries(
                summarise(stage_requests(valid_rows)),
                expired.filter(disposition == grading.CLEAN),
            ),
            lake.marts,
        )
        verdict = run_suite(stage_requests(valid_rows), lake.marts)
        if not verdict.passed:
            raise RuntimeError(f"the cleaned rows were not published: {verdict}")
        publish(lake)

        distinct_rows = valid_rows.unionByName(
            lake.quarantine.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA),
            allowMissingColumns=True,
        )
        current_counts = distinct_rows.select(
            "created_at",
            "copies",
            col("copies") - 1,
            col("reasons").isNotNull().cast(BIGINT),
        )
        excluded_counts = (
            when(disposition == value, col("requests"))
            for value in (grading.SURPLUS_COPY, grading.QUARANTINED)
        )
        count_columns = ("archive_rows", "dropped_copies", "quarantined_rows")
        all_counts = current_counts.union(
            filter_single_grain(expired).select(
                "requested_at", "requests", *excluded_counts
            )
        ).toDF("at", *count_columns)
        return materialize(
            all_counts.groupBy(midnight_of("at").alias("day")).agg(
                *(total(name).alias(name) for name in count_columns)
            )
        )


def validate_partitions(archived: DataFrame, expired: DataFrame) -> DataFrame:
    """Count each partition's invalid rows and its rows whose id is duplicated anywhere in the archive.

    An ``expired`` partition keeps the result it had when it expired. Its ids are no longer stored, so
    they do not count as duplicates against the remaining partitions.
    """
    flagged_rows = archived.select(
        "id", *PARTITION_COLUMNS, violates_any(ROW_CHECKS).alias("faulty")
    )
    current_rows = skew_aware_left_join(
        flagged_rows, materialize(find_duplicate_keys(archived, "id")), "id"
    ).select(
        *PARTITION_COLUMNS,
        lit(1),
        "faulty",
        col("id").isNotNull() & col("count").isNotNull(),
    )
    count_exprs = {
        "row_count": total("requests"),
        "faulty_rows": total(when(col("faulty"), col("requests"))),
        "repeated_id_rows": total(when(col("repeated_id"), col("requests"))),
    }
    is_publishable = (col("faulty_rows") == 0) & (col("repeated_id_rows") == 0)
    return (
        filter_single_grain(expired)
        .select(*PARTITION_COLUMNS, "requests", "faulty", "repeated_id")
        .union(current_rows)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select(
            partition_date().alias("partition_day"),
            *count_exprs,
            is_publishable.alias("published"),
        )
    )


def publish_passing_days(
    archived: DataFrame, lake: Lakehouse, run: JobRun
) -> DataFrame:
    """Publish marts from passing partitions (expired or not), log the rest, and return the validation results."""
    expired = lake.archive.read_expired()
    partition_results = materialize(validate_partitions(archived, expired))
    is_publishable = is_in_days(
        partition_date(),
        collect_distinct_days(
            partition_results.filter("published"), col("partition_day")
        ),
    )
    write_marts(
        merge_summaries(
            summarise(stage_requests(archived.filter(is_publishable))),
            expired.filter(is_publishable),
        ),
        lake.marts,
    )
    publish(lake)
    message = format_string(
        "withheld for %d faulty rows and %d rows with a repeated id",
        "faulty_rows",
        "repeated_id_rows",
    )
    failed_partitions = with_day_interval(
        partition_results.filter("NOT published"), "partition_day"
    )
    lake.failures.append(run, "test", failed_partitions.withColumn("message", message))
    return partition_results


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid rows of the archive in ``data_dir`` and return a daily row count reconciliation."""
    lake = create_scratch_lakehouse(spark)
    report = publish_clean_rows(read_table(spark, data_dir, "raw_requests"), lake)
    errors = ERROR_RATE.read(lake.serving).select(
        "day", col("total_requests").alias("published_requests"), "error_requests"
    )
    latency = LATENCY_PERCENTILES.read(lake.serving).select("day", "p95_duration_ms")
    report_with_metrics = report.join(errors, "day", "left").join(
        latency, "day", "left"
    )
    return report_with_metrics.fillna(0, ["published_requests", "error_requests"])


def publish_clean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the passing days of the archive in ``data_dir`` and report the served request count per day."""
    lake = create_scratch_lakehouse(spark)
    partition_results = publish_passing_days(
        read_table(spark, data_dir, "raw_requests"), lake, JobRun("publish_days")
    )
    served_counts = ERROR_RATE.read(lake.serving).select(
        date_of("day").alias("partition_day"),
        col("total_requests").alias("served_requests"),
    )
    return partition_results.join(served_counts, "partition_day", "left").fillna(
        0, "served_requests"
    )
