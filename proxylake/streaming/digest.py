"""Group repeated alerts for a task into single notifications."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    sha2,
    unhex,
    when,
)

from proxylake.functions.clock import date_of, floor_timestamp
from proxylake.operators.joins import skew_aware_left_join
from proxylake.operators.timeline import sessionize_spans, spans
from proxylake.quality.alerts import parse_alerts
from proxylake.schemas import BIGINT, DATE, TEXT, TIME, build_schema
from proxylake.sources.stores import ParquetStore, TableStore
from proxylake.streaming.replay import replay
from proxylake.streaming.runtime import (
    ROCKSDB_STATE_STORE_CONFIG,
    BatchLog,
    StreamJob,
    deduplicate_keys,
)
from proxylake.workspace import Workspace

TASK_KEY_COLUMNS = ["dag_id", "task_id"]
STORED_ALERT_SCHEMA = build_schema(
    dag_id=TEXT, task_id=TEXT, alerted_at=TIME, alerted_on=DATE, run_id=TEXT
)
OUTBOX_TABLE = "notification_outbox"
NOTIFICATION_SCHEMA = build_schema(
    dag_id=TEXT,
    task_id=TEXT,
    first_alerted_at=TIME,
    last_alerted_at=TIME,
    alerts=BIGINT,
    runs=BIGINT,
)


def sessionize_alerts(alerts_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return one row per session of a task's alerts. A gap longer than ``max_gap`` starts a new session."""
    sessions_df = sessionize_spans(
        spans(
            alerts_df,
            TASK_KEY_COLUMNS,
            "alerted_at",
            max_gap,
            count("*").alias("count"),
        ),
        TASK_KEY_COLUMNS,
        max_gap,
    )
    return (
        skew_aware_left_join(
            alerts_df.withColumn("slot", floor_timestamp("alerted_at", max_gap)),
            sessions_df,
            *TASK_KEY_COLUMNS,
            "slot"
        )
        .groupBy(*TASK_KEY_COLUMNS, col("chain_start").alias("first_alerted_at"))
        .agg(
            F.max("alerted_at").alias("last_alerted_at"),
            count("*").alias("alerts"),
            count_distinct("run_id").alias("runs"),
        )
    )


@dataclass(frozen=True)
class AlertDigest(StreamJob):
    """Maintains a notification outbox from a stream of failure log lines. Does not send the notifications.

    A late alert can merge two notifications, so every distinct alert is stored in ``kept``. Each batch
    recomputes only the notifications that belong to its tasks and are recent enough to be affected.
    """

    store: TableStore
    kept: BatchLog
    quiet: timedelta = timedelta(hours=6)
    settings = ROCKSDB_STATE_STORE_CONFIG

    def transform(self, stream_df: DataFrame) -> DataFrame:
        alerts_df = (
            parse_alerts(stream_df)
            .filter("valid")
            .withColumn("digest", unhex(sha2("line", 256)))
        )
        deduplicated_df = deduplicate_keys(
            alerts_df, [*TASK_KEY_COLUMNS, "alerted_at", "run_id", "digest"]
        )
        return deduplicated_df.withColumn("alerted_on", date_of("alerted_at"))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_alerts_df = self.kept.append(batch_df, batch_id)
        if not self.store.exists(OUTBOX_TABLE):
            self.store.replace(
                OUTBOX_TABLE, sessionize_alerts(self.kept.read(), self.quiet)
            )
            return
        outbox_df = self.store.read(OUTBOX_TABLE, NOTIFICATION_SCHEMA)
        with Workspace(self.kept.spark, "digest") as scratch:
            reopened_df = scratch.materialize(self._reopened(new_alerts_df, outbox_df))
            earliest_day = reopened_df.agg(F.min(date_of("reopened_from"))).first()[0]
            recent_df = (
                self.kept.read()
                .filter(col("alerted_on") >= earliest_day)
                .join(reopened_df, TASK_KEY_COLUMNS)
            )
            recomputed_df = scratch.materialize(
                sessionize_alerts(
                    recent_df.filter("alerted_at >= reopened_from"), self.quiet
                )
            )
            stale_df = outbox_df.join(reopened_df, TASK_KEY_COLUMNS).filter(
                "first_alerted_at >= reopened_from"
            )
            self.store.merge(
                OUTBOX_TABLE,
                recomputed_df,
                [*TASK_KEY_COLUMNS, "first_alerted_at"],
                withdrawn=stale_df,
            )

    def _reopened(self, new_alerts_df: DataFrame, outbox_df: DataFrame) -> DataFrame:
        """For each task with new alerts, return the timestamp from which its notifications must be recomputed."""
        earliest_df = new_alerts_df.groupBy(*TASK_KEY_COLUMNS).agg(
            F.min("alerted_at").alias("earliest")
        )
        is_affected = col("last_alerted_at") + lit(self.quiet) >= col("earliest")
        reopened_from = F.min(
            least("earliest", when(is_affected, col("first_alerted_at")))
        )
        return (
            earliest_df.join(outbox_df, TASK_KEY_COLUMNS, "left")
            .groupBy(*TASK_KEY_COLUMNS)
            .agg(reopened_from.alias("reopened_from"))
        )


def stream_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the failure log in ``data_dir`` and return the notification outbox."""
    workspace = Workspace(spark, "alert-digest")
    store = ParquetStore(spark, workspace.path("marts"))
    job = AlertDigest(
        store, BatchLog(spark, workspace.path("alerts"), STORED_ALERT_SCHEMA)
    )
    replay(spark, data_dir, "alert_log", job)
    return store.read(OUTBOX_TABLE, NOTIFICATION_SCHEMA)
