"""Aggregations over the change feed, whose messages can be duplicated, out of order or days late."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    shiftright,
    unix_date,
    when,
)

from proxylake.functions.clock import date_of, hour_of
from proxylake.functions.http import is_error
from proxylake.intervals import ONE_HOUR, DaySpans
from proxylake.operators.idsets import build_id_bitmaps
from proxylake.plans.marts import ERROR_RATE
from proxylake.schemas import BIGINT, TABLE_SCHEMAS, TIME, build_schema
from proxylake.sources.stores import ParquetStore, TableStore
from proxylake.streaming.replay import replay
from proxylake.streaming.retractions import compute_label_deltas
from proxylake.streaming.runtime import (
    ROCKSDB_STATE_STORE_CONFIG,
    BatchLog,
    DoubleBufferedTable,
    StreamJob,
)
from proxylake.workspace import Workspace

MESSAGE_SCHEMA = TABLE_SCHEMAS["request_feed"]
DAILY_TOTALS_SCHEMA = build_schema(day=TIME, requests=BIGINT, errors=BIGINT)
CLOSED_HOURS_TABLE = "closed_hours"
CLOSED_HOUR_SCHEMA = build_schema(
    hour=TIME, on_time_requests=BIGINT, late_messages=BIGINT, missed_requests=BIGINT
)
# Per hour and block of 64 consecutive ids: a bitmap of all ids seen, and one of the ids seen on time.
HOURLY_ID_BITMAP_SCHEMA = build_schema(
    hour=TIME, word=BIGINT, seen=BIGINT, on_time=BIGINT
)

# Sentinel day number for requests with a null timestamp. It is larger than that of any valid date.
NULL_DAY_LABEL = 2**32


@dataclass(frozen=True)
class LiveErrorRate(StreamJob):
    """Maintains the daily error mart, counting only the latest version of each request.

    ``folder`` stores the running totals.
    """

    store: TableStore
    folder: str
    settings = ROCKSDB_STATE_STORE_CONFIG

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # The label packs the request's day number into the high bits and an error flag into the lowest bit.
        day_number = coalesce(unix_date(date_of("created_at")), lit(NULL_DAY_LABEL))
        label = day_number * 2 + when(is_error(), 1).otherwise(0)
        deltas_df = compute_label_deltas(
            stream_df.select(
                "id", col("feed_seq").alias("version"), label.alias("label")
            )
        )
        day = date_from_unix_date(
            nullif(shiftright("label", 1), lit(NULL_DAY_LABEL)).cast("int")
        )
        return deltas_df.select(
            day.cast(TIME).alias("day"),
            col("change").alias("requests"),
            (col("change") * bit_get("label", lit(0))).alias("errors"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = DoubleBufferedTable(
            batch_df.sparkSession, self.folder, DAILY_TOTALS_SCHEMA
        ).add(batch_df, batch_id)
        self.store.replace(
            ERROR_RATE.name, ERROR_RATE.aggregate(totals_df.filter("requests > 0"))
        )


@dataclass(frozen=True)
class ClosedHours(StreamJob):
    """Counts the requests received before each hour closed, and routes late messages to a side table.

    An hour closes ``grace`` after it ends, measured by the feed's ``received_at`` rather than processing
    time, so replays are deterministic. ``folder`` stores the running totals and per-hour id bitmaps.
    Late messages are deduplicated against the side table by ``feed_seq``. Each batch reads only the
    state for the days it contains.
    """

    store: TableStore
    late_messages: BatchLog
    folder: str
    grace: timedelta = timedelta(hours=2)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="created_at")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") >= col("hour") + lit(ONE_HOUR + self.grace)
        messages_df = batch_df.withColumn("hour", hour_of("created_at"))
        days = DaySpans.of(batch_df, date_of("created_at"))
        existing_late_df = self.late_messages.read(before=batch_id).filter(
            days.contain("created_at")
        )
        new_late_df = (
            messages_df.filter(is_late)
            .distinct()
            .join(existing_late_df, "feed_seq", "anti")
        )
        late_deltas_df = self.late_messages.append(new_late_df, batch_id).select(
            hour_of("created_at"), lit(0), lit(1), lit(0)
        )

        # Bits are only ever set, never cleared, so the missed count is the seen count minus the on-time count.
        seen_count, on_time_count = (
            bit_count(name).cast(BIGINT) for name in ("seen", "on_time")
        )
        new_ids_df = self._note_new_ids(
            messages_df.withColumn("is_late", is_late), days, batch_id
        )
        deltas_df = (
            new_ids_df.select("hour", on_time_count, lit(0), seen_count - on_time_count)
            .union(late_deltas_df)
            .toDF(*CLOSED_HOUR_SCHEMA.names)
        )
        totals_df = DoubleBufferedTable(
            batch_df.sparkSession, self.folder, CLOSED_HOUR_SCHEMA
        ).add(deltas_df, batch_id)
        self.store.replace(CLOSED_HOURS_TABLE, totals_df)

    def _note_new_ids(
        self, messages_df: DataFrame, days: DaySpans, batch_id: int
    ) -> DataFrame:
        """Store and return per-hour bitmaps of the ids first seen, or first seen on time, in this batch."""
        bitmap_log = BatchLog(
            messages_df.sparkSession, f"{self.folder}/ids", HOURLY_ID_BITMAP_SCHEMA
        )
        on_time_ids = when(~col("is_late"), col("ids"))
        current_df = build_id_bitmaps(messages_df, "hour", "is_late").select(
            "hour", "word", "ids", on_time_ids, lit(True)
        )
        previous_df = (
            bitmap_log.read(before=batch_id)
            .filter(days.contain("hour"))
            .withColumn("is_now", lit(False))
        )

        def get_new_bits(name: str) -> Column:
            all_bits = bit_or(name)
            previous_bits = bit_or(when(~col("is_now"), col(name)))
            return coalesce(all_bits.bitwiseXOR(previous_bits), all_bits, lit(0)).alias(
                name
            )

        new_ids_df = (
            previous_df.union(current_df)
            .groupBy("hour", "word")
            .agg(get_new_bits("seen"), get_new_bits("on_time"))
        )
        return bitmap_log.append(
            new_ids_df.filter("seen != 0 OR on_time != 0"), batch_id
        )


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed in ``data_dir`` and return the daily error mart."""
    workspace = Workspace(spark, "error-rate")
    store = ParquetStore(spark, workspace.path("marts"))
    replay(
        spark, data_dir, "request_feed", LiveErrorRate(store, workspace.path("totals"))
    )
    return ERROR_RATE.read(store)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed in ``data_dir`` with a two-hour grace period and return the hourly counts."""
    workspace = Workspace(spark, "closed-hours")
    store = ParquetStore(spark, workspace.path("marts"))
    job = ClosedHours(
        store,
        BatchLog(spark, workspace.path("late"), MESSAGE_SCHEMA),
        workspace.path("totals"),
    )
    replay(spark, data_dir, "request_feed", job)
    return store.read(CLOSED_HOURS_TABLE, CLOSED_HOUR_SCHEMA)
