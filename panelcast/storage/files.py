"""Helpers for small files on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrite an existing file."""
    file_system, target_path = get_filesystem_and_path(spark, path)
    _, temp_path = get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"another writer has already made {path}")
