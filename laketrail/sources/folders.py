"""Directory operations for Hadoop-compatible file systems: HDFS, data lakes and local disks."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Text-based formats would otherwise truncate timestamps to milliseconds.
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.mkdirs(path):
        raise OSError(f"cannot create {folder}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme and without a trailing slash."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def list_children(
    spark: SparkSession, folder: str, pattern: str = "*", hidden: bool = False
) -> list[str]:
    """Return sorted relative paths matching a glob. Set ``hidden`` to include hidden paths."""
    file_system, path = hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(path) or []
    split_paths = [match.getPath().toString().split("/")[-depth:] for match in matches]
    included = [
        parts
        for parts in split_paths
        if hidden or not any(part[0] in "_." for part in parts)
    ]
    return sorted("/".join(parts) for parts in included)


@contextmanager
def draft(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path and delete anything left there on exit."""
    folder = f"{parent}/_draft-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def move(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a directory to an unused path. Atomic on HDFS and hierarchical-namespace storage."""
    file_system, path = hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        hadoop_path(spark, folder)[1], path
    ):
        raise OSError(
            f"cannot move {folder} to {target}; is another job writing there?"
        )


def write(
    frame: DataFrame, folder: str, partition_by: Sequence[str], table_format: str
) -> None:
    """Write the DataFrame to a new directory in the given Spark file format."""
    frame.write.save(
        folder, table_format, partitionBy=list(partition_by), **_WRITE_OPTIONS
    )


def write_if_absent(
    frame: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> None:
    """Write the DataFrame unless the directory exists. The write is atomic and safe to retry."""
    spark = frame.sparkSession
    if not exists(spark, folder):
        with draft(spark, folder.rpartition("/")[0]) as staging_dir:
            write(frame, staging_dir, partition_by, table_format)
            move(spark, staging_dir, folder)
