"""An append-only failure log in JSON Lines format."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from proxylake.functions.clock import timestamp_ntz_literal
from proxylake.intervals import ONE_DAY, Interval
from proxylake.schemas import BIGINT, TEXT, TIME, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources import files

# The first seven field names match the scheduler alerts, so the same jobs can read both logs:
# ``dag_id`` is the job, ``task_id`` its stage and ``exception`` the message.
FAILURE_RECORD_SCHEMA = build_schema(
    alerted_at=TIME,
    dag_id=TEXT,
    task_id=TEXT,
    run_id=TEXT,
    data_interval_start=TIME,
    data_interval_end=TIME,
    exception=TEXT,
    column_name=TEXT,
    check_type=TEXT,
    failures=BIGINT,
)
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class JobRun:
    """Identifies a single job run in failure records."""

    job: str
    run_id: str = field(
        default_factory=lambda: f"started_{_utc_now():%Y%m%dT%H%M%S.%f}Z"
    )


def with_day_interval(failures_df: DataFrame, day_column: str) -> DataFrame:
    """Add ``data_interval_start`` and ``data_interval_end`` columns spanning the date in ``day_column``."""
    start = col(day_column).cast("timestamp_ntz")
    return failures_df.withColumns(
        {"data_interval_start": start, "data_interval_end": start + lit(ONE_DAY)}
    )


@dataclass(frozen=True)
class FailureLog:
    spark: SparkSession
    folder: str

    def append(self, run: JobRun, stage: str, failures_df: DataFrame) -> None:
        """Append one record per row of ``failures_df``, which holds the interval, ``message`` and any detail columns."""
        record_cols = {
            "alerted_at": timestamp_ntz_literal(_utc_now()),
            "dag_id": lit(run.job),
            "task_id": lit(stage),
            "run_id": lit(run.run_id),
            "exception": col("message"),
        }
        failures_df.withColumns(record_cols).to(FAILURE_RECORD_SCHEMA).write.options(
            **_JSON_OPTIONS
        ).json(self.folder, mode="append")

    def record(self, run: JobRun, stage: str, interval: Interval, message: str) -> None:
        """Append a single failure record."""
        schema = build_schema(
            data_interval_start=TIME, data_interval_end=TIME, message=TEXT
        )
        self.append(
            run,
            stage,
            create_local_dataframe(
                self.spark, schema, [(interval.start, interval.end, message)]
            ),
        )

    @contextmanager
    def watching(self, run: JobRun, stage: str, interval: Interval) -> Iterator[None]:
        """Log any exception raised in the block, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.record(run, stage, interval, f"{type(error).__name__}: {error}")
            raise

    def read(self) -> DataFrame:
        """Read all failure records."""
        if not files.exists(self.spark, self.folder):
            return create_local_dataframe(self.spark, FAILURE_RECORD_SCHEMA)
        return self.spark.read.options(**_JSON_OPTIONS).json(
            self.folder, FAILURE_RECORD_SCHEMA
        )
