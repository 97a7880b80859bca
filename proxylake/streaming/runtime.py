"""Shared streaming utilities: query startup and sinks that are idempotent under batch replay.

None of the jobs sets a watermark, because corrections arrive days late and must still be counted.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from proxylake.schemas import BIGINT, build_schema
from proxylake.session import defaulting, create_local_dataframe
from proxylake.sources import files

# Keep unbounded state on disk in RocksDB, and checkpoint only its changelog.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class that pairs a streaming ``transform`` with an idempotent ``write`` for exactly-once results."""

    output_mode: ClassVar[str] = "update"
    settings: ClassVar[dict[str, str]] = {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Spark checkpoints any state they keep."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a restart, Spark may replay the call with the same arguments."""

    def start(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval``, or without one process the available data and stop."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self.write)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with defaulting(stream_df.sparkSession, self.settings):
            return writer.start()


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct value of ``keys`` in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send every duplicate of a key to one task, whereas partial aggregation combines
    them before the shuffle. ``current_timestamp`` is the micro-batch timestamp, so it is stable on replay.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new)
        .filter("is_new")
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by micro-batch, so a replay overwrites only its own partition."""

    spark: SparkSession
    root: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch to its partition and return it read back from storage."""
        partition_path = f"{self.root}/batch={batch_id}"
        df.select(self.schema.names).write.parquet(partition_path, mode="overwrite")
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those with a batch ID less than ``before``."""
        if not files.exists(self.spark, self.root):
            return create_local_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(build_schema(self.schema, batch=BIGINT)).parquet(
            self.root
        )
        return (df if before is None else df.filter(col("batch") < before)).select(
            self.schema.names
        )


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A table that each micro-batch derives from the previous batch's snapshot.

    Batches alternate between two directories, so a replayed batch can still read its input snapshot.
    """

    spark: SparkSession
    root: str
    schema: StructType

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_local_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's snapshot and return it read back from storage."""
        df.select(self.schema.names).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )
        return self.before(batch_id + 1)

    def add(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        """Add ``deltas_df`` to a table of counts keyed by its first column and return the new totals."""
        key_col, *count_cols = self.schema.names
        combined_df = deltas_df.select(self.schema.names).union(self.before(batch_id))
        return self.commit(
            combined_df.groupBy(key_col).agg(
                *(F.sum(name).alias(name) for name in count_cols)
            ),
            batch_id,
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/{'odd' if batch_id % 2 else 'even'}"
