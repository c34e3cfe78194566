"""File system helpers for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to a path that does not exist yet."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


class ManagedPath:
    """A file or directory created by this run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self.path = path
        self.name = self._location.getName()

    @classmethod
    def fresh(cls, spark: SparkSession, parent: str, prefix: str) -> ManagedPath:
        """Return a randomly named path under ``parent`` without creating it."""
        return cls(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    @classmethod
    def touch(cls, spark: SparkSession, path: str) -> ManagedPath:
        """Create an empty file, failing if the path already exists."""
        managed_path = cls(spark, path)
        managed_path._system.create(managed_path._location, False).close()
        return managed_path

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
