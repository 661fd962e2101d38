"""File utilities that work on any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted glob matches relative to ``folder``, or an empty list if it does not exist."""
    fs, glob_path = get_filesystem_and_path(spark, f"{folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, target_path = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Fails if ``path`` exists."""
    fs, target_path = get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
