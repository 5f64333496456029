"""File and directory operations on any Spark-supported file system, via the Hadoop client."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Callers must only pass paths that they created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def atomic_output_directory(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory that is renamed to ``path`` if the block succeeds.

    Partial output is never visible at ``path``, so a failed run can be retried.
    """
    if exists(spark, path):
        raise FileExistsError(f"the output folder exists already: {path}")
    staging_dir = f"{dirname(qualify_path(spark, path))}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
        rename(spark, staging_dir, path)
    finally:
        remove(spark, staging_dir)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
