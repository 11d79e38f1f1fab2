"""Hadoop FileSystem helpers for file operations that PySpark does not expose."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, as a Spark reader or writer would resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def files_within_size_limit(
    spark: SparkSession, uris: Iterable[str], max_bytes: int
) -> bool:
    """Return whether files listed by ``DataFrame.inputFiles`` total at most ``max_bytes``."""

    def get_file_size(uri: str) -> int:
        fs, hadoop_path = _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    return all(total <= max_bytes for total in accumulate(map(get_file_size, uris)))


class OwnedDirectories:
    """Track the directories created by this job run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def add(self, path: str) -> None:
        """Track a newly created directory."""
        self._created.add(path)

    def remove_all_but(self, keep_paths: Iterable[str]) -> None:
        """Delete all tracked directories except those in ``keep_paths``."""
        for path in self._created - set(keep_paths):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)


def _get_fs_and_path(spark: SparkSession, path):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
