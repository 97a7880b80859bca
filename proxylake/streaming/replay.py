"""Inputs for streaming jobs: file stream sources and replay of stored tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from proxylake.session import defaulting
from proxylake.sources import files
from proxylake.sources.tables import read_table
from proxylake.streaming.runtime import StreamJob
from proxylake.workspace import Workspace

MAX_BATCH_BYTES = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
        .parquet(path)
    )


def read_text_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the text files in ``path``, such as a failure log, as a single ``line`` column."""
    return (
        spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        .text(path)
        .toDF("line")
    )


def _simulate_deliveries(
    df: DataFrame, num_deliveries: int, scratch: Workspace
) -> Iterator[DataFrame]:
    """Hash-partition ``df`` into deliveries, ignoring time and version order, and yield the stream after each lands."""
    spark = df.sparkSession
    partitioned_df = df.withColumn(
        "delivery", pmod(xxhash64(*df.columns), num_deliveries)
    )
    partitioned_df.write.parquet(scratch.path("outgoing"), partitionBy="delivery")
    pending_paths = files.glob_paths(spark, scratch.path("outgoing", "delivery=*"))
    if not pending_paths:
        pending_paths = [scratch.path("empty")]
        df.write.parquet(pending_paths[0])
    for index, path in enumerate(pending_paths):
        files.move(spark, path, scratch.path("landed", str(index)))
        yield read_parquet_stream(spark, scratch.path("landed"), df.schema)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: StreamJob,
    num_deliveries: int = 3,
) -> None:
    """Run ``job`` on an entire input table, split into ``num_deliveries`` parts regardless of its size or layout.

    The job stops after each delivery and resumes from its checkpoint for the next, like a scheduled run.
    To read files in place without copying them, start the job on ``read_parquet_stream`` instead.
    """
    # Use one shuffle partition per core: Spark does not coalesce streaming shuffles, so the default count would stay.
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with defaulting(spark, shuffle_config), Workspace(spark, "replay") as scratch:
        for stream_df in _simulate_deliveries(
            read_table(spark, data_dir, table_name), num_deliveries, scratch
        ):
            job.start(stream_df, scratch.path("checkpoint")).awaitTermination()
