"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. The path must not already exist."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder and delete it when the context exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    try:
        yield path
    finally:
        remove(spark, path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Callers must only pass paths they created in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    if exists(spark, target):
        raise FileExistsError(target)
    file_system, hadoop_path = _get_fs_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def sizes(spark: SparkSession, folder: str, pattern: str = "*") -> dict[str, int]:
    """Map each entry matching a glob pattern to its size in bytes. A missing folder gives an empty dict."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    entries = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def set_modification_time(spark: SparkSession, path: str, mtime_ms: int) -> None:
    """Set a file's modification time. Streaming file sources read the oldest file first."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.setTimes(hadoop_path, mtime_ms, -1)
