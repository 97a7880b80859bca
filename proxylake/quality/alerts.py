"""Parse the JSON Lines failure log and measure the impact of its alerts on the archive."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from proxylake.functions.clock import date_of
from proxylake.functions.parsing import parse_json_object, parse_zoned_timestamp
from proxylake.intervals import DaySpans
from proxylake.operators.idsets import (
    intersect_bitmaps,
    build_id_bitmaps,
    count_unmatched_ids,
)
from proxylake.schemas import BIGINT, INT, TABLE_SCHEMAS, TEXT, TIME, build_schema
from proxylake.sources.lakehouse import Lakehouse, create_scratch_lakehouse
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace, materialize

# Schema of a parsed alert.
ALERT_SCHEMA = build_schema(
    alerted_at=TIME,
    dag_id=TEXT,
    task_id=TEXT,
    run_id=TEXT,
    data_interval_start=TIME,
    data_interval_end=TIME,
    try_number=INT,
    max_tries=INT,
    log_url=TEXT,
    exception=TEXT,
)
REQUIRED_FIELDS = ("alerted_at", "dag_id", "task_id")

ALERTS_TABLE = "alerts"
INVALID_LINES_TABLE = "broken_alert_lines"


def parse_alerts(log_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into a ``valid`` flag and the alert fields, which are null for invalid lines.

    A line is valid if it is a single JSON object with a ``dag_id``, a ``task_id`` and an
    ``alerted_at`` timestamp that includes a UTC offset.
    """
    raw_schema = build_schema(
        **{
            field.name: TEXT if field.dataType == TIME else field.dataType
            for field in ALERT_SCHEMA
        }
    )
    typed_cols = [
        (
            parse_zoned_timestamp(col(f"written.{field.name}")).alias(field.name)
            if field.dataType == TIME
            else col(f"written.{field.name}")
        )
        for field in ALERT_SCHEMA
    ]
    is_valid = reduce(and_, (col(name).isNotNull() for name in REQUIRED_FIELDS))
    return (
        # Spark does not inline a generator into later filters, so each line is parsed only once.
        log_df.withColumn(
            "written", explode(array(parse_json_object(col("line"), raw_schema)))
        )
        .select(*log_df.columns, *typed_cols)
        .withColumn("valid", is_valid)
        .select(
            *log_df.columns,
            "valid",
            *(when(col("valid"), col(name)).alias(name) for name in ALERT_SCHEMA.names),
        )
    )


def load_alerts(log_df: DataFrame, lake: Lakehouse) -> None:
    """Write valid alerts to the mart store and quarantine invalid lines unchanged."""
    with Workspace(log_df.sparkSession, "alerts") as workspace:
        invalid_line = when(~col("valid"), col("line"))
        parsed_df = workspace.materialize(
            parse_alerts(log_df).withColumn("line", invalid_line)
        )
        lake.marts.replace(
            ALERTS_TABLE, parsed_df.filter("valid").drop("line", "valid")
        )
        lake.quarantine.replace(
            INVALID_LINES_TABLE, parsed_df.filter("NOT valid").select(log_df.columns)
        )


def compute_daily_alert_impact(
    log_df: DataFrame, source_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Count the source requests missing from the archive for each day whose jobs raised alerts."""
    daily_alerts_df = materialize(
        parse_alerts(log_df.select("line").distinct())
        .filter(col("data_interval_start").isNotNull())
        .groupBy(date_of("data_interval_start").alias("day"))
        .agg(
            count("*").alias("alerts"),
            count_distinct("dag_id").alias("failed_jobs"),
            F.max("alerted_at").alias("last_alerted_at"),
        )
    )
    candidates_df = source_df.filter(
        DaySpans.of(daily_alerts_df, col("day")).contain("created_at")
    )
    affected_df = candidates_df.withColumn("day", date_of("created_at")).join(
        daily_alerts_df, "day", "semi"
    )
    coverage_df = (
        intersect_bitmaps(
            build_id_bitmaps(affected_df, "day"), build_id_bitmaps(archive_df)
        )
        .groupBy("day")
        .agg(
            F.sum("count").alias("source_rows"),
            count_unmatched_ids().alias("unarchived_rows"),
        )
    )
    return daily_alerts_df.join(coverage_df, "day", "left").fillna(
        0, ["source_rows", "unarchived_rows"]
    )


def parse_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the failure log in ``data_dir`` and return one row per stored alert or quarantined line."""
    lake = create_scratch_lakehouse(spark)
    load_alerts(read_table(spark, data_dir, "alert_log"), lake)
    alerts_df = lake.marts.read(
        ALERTS_TABLE, build_schema(ALERT_SCHEMA, line_no=BIGINT)
    ).withColumn("valid", lit(True))
    invalid_df = lake.quarantine.read(INVALID_LINES_TABLE, TABLE_SCHEMAS["alert_log"])
    return invalid_df.select("line_no", lit(False).alias("valid")).unionByName(
        alerts_df, allowMissingColumns=True
    )


def alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and archive in ``data_dir`` on days with alerts, to identify which days to re-run."""
    return compute_daily_alert_impact(
        read_table(spark, data_dir, "alert_log"),
        read_table(spark, data_dir, "requests"),
        read_table(spark, data_dir, "raw_requests"),
    )
