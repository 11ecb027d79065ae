"""File-system helpers that work on any Hadoop file system (local, HDFS, object stores).

Listing goes through the JVM's Hadoop ``FileSystem`` of the session, so the same code
sees the cluster's shared storage; nothing is read into the driver but names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def file_sizes(spark: SparkSession, path: str) -> list[int | None]:
    """Bytes of the file ``path``, or of each entry directly under the folder ``path``
    (None for a folder)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [None if s.isDirectory() else s.getLen() for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def split_file_path(path: str) -> tuple[str, str]:
    """(parent folder, file name) of a path."""
    trimmed = path.rstrip("/")
    cut = trimmed.rfind("/")
    return (trimmed[:cut] or "/", trimmed[cut + 1:])


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this process has just written (callers pass only such paths)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
