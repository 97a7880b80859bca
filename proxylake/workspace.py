"""Scratch directories on shared storage. This is the only module in the library that deletes files."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from proxylake.sources.files import resolve_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    shared_dir = tempfile.mkdtemp(prefix="proxylake-")
    spark.conf.set(SHARED_FOLDER_SETTING, shared_dir)
    return shared_dir


class Workspace:
    """A uniquely named scratch directory owned by the current run.

    By default it is created in the shared directory and kept until the application exits, so lazily
    evaluated DataFrames can still read from it. As a context manager, it is deleted when the block exits.
    A workspace created under an explicit ``parent`` survives a failed run, so the next run can resume from it.
    """

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        self.spark = spark
        self._root = f"{parent or get_shared_folder(spark)}/{label}-{uuid4().hex}"
        filesystem, root_path = resolve_path(spark, self._root)
        filesystem.mkdirs(root_path)
        if parent is None:
            filesystem.deleteOnExit(root_path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace."""
        if any(".." in part.split("/") for part in parts):
            raise ValueError(f"{'/'.join(parts)} leads out of the workspace")
        return "/".join((self._root, *parts))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a Parquet table in the workspace and read it back.

        This truncates lineage in a way that survives executor loss, and gives the optimizer actual
        size statistics for deciding whether the table is small enough to broadcast.
        """
        table_path = self.path(f"table-{uuid4().hex}")
        df.write.parquet(table_path)
        return self.spark.read.schema(df.schema).parquet(table_path)

    def remove(self, *parts: str) -> None:
        """Delete the workspace or one of its subdirectories."""
        filesystem, target_path = resolve_path(self.spark, self.path(*parts))
        filesystem.cancelDeleteOnExit(target_path)
        filesystem.delete(target_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that is kept until the application exits."""
    return Workspace(df.sparkSession, "scratch").materialize(df)
