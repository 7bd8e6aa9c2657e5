"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. Fails if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    _, temp_path = _get_filesystem_and_path(spark, f"{folder}/.draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name} already exists")


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
