"""Streaming monitors for server error spikes and data quality violations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import ArrayType

from proxylake.functions.clock import hour_of
from proxylake.functions.http import is_server_error
from proxylake.quality.checks import (
    ACCEPTED_VALUES,
    NON_NEGATIVE,
    NOT_NULL,
    ROW_CHECKS,
    violates_any,
    violated_check_names,
)
from proxylake.schemas import BIGINT, DOUBLE, REQUEST_SCHEMA, TEXT, TIME, build_schema
from proxylake.session import cached
from proxylake.sources.lakehouse import create_scratch_lakehouse
from proxylake.sources.stores import ParquetStore, TableStore
from proxylake.streaming.replay import replay
from proxylake.streaming.runtime import (
    ROCKSDB_STATE_STORE_CONFIG,
    BatchLog,
    DoubleBufferedTable,
    StreamJob,
)
from proxylake.workspace import Workspace

ERROR_ALERTS_TABLE = "error_alerts"
ERROR_ALERT_SCHEMA = build_schema(
    upstream=TEXT,
    window_start=TIME,
    window_end=TIME,
    requests=BIGINT,
    failures=BIGINT,
    failure_rate=DOUBLE,
)

# Maps each hourly metric to the check type whose violations it counts.
CHECK_TYPE_BY_METRIC = {
    "null_rows": NOT_NULL,
    "negative_rows": NON_NEGATIVE,
    "bad_method_rows": ACCEPTED_VALUES,
}
HOURLY_QUALITY_TABLE = "hourly_quality"
HOURLY_QUALITY_SCHEMA = build_schema(
    hour=TIME,
    **dict.fromkeys(
        ("checked_rows", *CHECK_TYPE_BY_METRIC, "quarantined_rows", "passed_rows"),
        BIGINT,
    ),
)
QUARANTINED_REQUEST_SCHEMA = build_schema(REQUEST_SCHEMA, reasons=ArrayType(TEXT))


@dataclass(frozen=True)
class ErrorAlerts(StreamJob):
    """Maintains an alert for each upstream and sliding window that reaches the server error thresholds.

    An alert is retracted if late rows bring its window back below the error rate threshold.
    """

    store: TableStore
    window: str = "15 minutes"
    slide: str = "5 minutes"
    min_failures: int = 3
    min_percent: int = 20
    settings = ROCKSDB_STATE_STORE_CONFIG

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.dropna(subset=["created_at", "upstream"])
            .groupBy("upstream", F.window("created_at", self.window, self.slide))
            .agg(
                count("*").alias("requests"),
                count_if(is_server_error()).alias("failures"),
            )
            .select(
                "upstream",
                "window.*",
                "requests",
                "failures",
                col("failures") / col("requests"),
            )
            .toDF(*ERROR_ALERT_SCHEMA.names)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        failures = col("failures")
        is_firing = (failures >= self.min_failures) & (
            failures * 100 >= col("requests") * self.min_percent
        )
        with cached(batch_df):
            self.store.merge(
                ERROR_ALERTS_TABLE,
                batch_df.filter(is_firing),
                ["upstream", "window_start"],
                withdrawn=batch_df,
            )


@dataclass(frozen=True)
class QualityMonitor(StreamJob):
    """Routes each request to the ``clean`` or ``quarantine`` table and maintains hourly counts of both.

    ``folder`` stores the running totals.
    """

    store: TableStore
    clean: BatchLog
    quarantine: BatchLog
    folder: str

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = violates_any(ROW_CHECKS)
        self.clean.append(batch_df.filter(~is_invalid), batch_id)
        self.quarantine.append(
            batch_df.filter(is_invalid).withColumn(
                "reasons", violated_check_names(ROW_CHECKS)
            ),
            batch_id,
        )
        violation_counts = [
            count_if(
                violates_any(
                    [check for check in ROW_CHECKS if check.kind == check_type]
                )
            ).alias(metric)
            for metric, check_type in CHECK_TYPE_BY_METRIC.items()
        ]
        counts_df = batch_df.groupBy(hour_of("created_at").alias("hour")).agg(
            count("*").alias("checked_rows"),
            *violation_counts,
            count_if(is_invalid).alias("quarantined_rows"),
            count_if(~is_invalid).alias("passed_rows"),
        )
        totals_df = DoubleBufferedTable(
            batch_df.sparkSession, self.folder, HOURLY_QUALITY_SCHEMA
        ).add(counts_df, batch_id)
        self.store.replace(HOURLY_QUALITY_TABLE, totals_df)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests in ``data_dir`` and return the error alerts that remain active."""
    store = create_scratch_lakehouse(spark).marts
    replay(spark, data_dir, "requests", ErrorAlerts(store))
    return store.read(ERROR_ALERTS_TABLE, ERROR_ALERT_SCHEMA)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests in ``data_dir`` through the quality checks and return the hourly counts."""
    workspace = Workspace(spark, "quality-monitor")
    job = QualityMonitor(
        store=ParquetStore(spark, workspace.path("marts")),
        clean=BatchLog(spark, workspace.path("clean"), REQUEST_SCHEMA),
        quarantine=BatchLog(
            spark, workspace.path("quarantine"), QUARANTINED_REQUEST_SCHEMA
        ),
        folder=workspace.path("totals"),
    )
    replay(spark, data_dir, "requests", job)
    return job.store.read(HOURLY_QUALITY_TABLE, HOURLY_QUALITY_SCHEMA)
