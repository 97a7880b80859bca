"""File and directory operations on Spark's configured Hadoop file system. These never read or write table data."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = _get_hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = resolve_path(spark, pattern)
    statuses = filesystem.globStatus(path) or ()
    return sorted(
        statuses[index].getPath().toString() for index in range(len(statuses))
    )


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first data file found in ``folder``, or None. Listing stops at the first match."""
    filesystem, path = resolve_path(spark, folder)
    if filesystem.exists(path):
        entries = filesystem.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return f"{folder}/{name}"
    return None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    filesystem, path = resolve_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        resolve_path(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def install(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, overwriting any existing file."""
    filesystem, path = resolve_path(spark, target)
    if not filesystem.exists(path):
        move(spark, source, target)
        return
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(resolve_path(spark, source)[1], path, options)


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small marker file atomically by renaming a temporary file."""
    write_text(spark, f"{location}.draft", text)
    move(spark, f"{location}.draft", location)


def read_marker(spark: SparkSession, location: str) -> str:
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
