"""Path checks through the cluster's Hadoop file system.

These use the session's Hadoop configuration, so they see the same HDFS, S3
or local paths the executors do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hpath)
        if status.isDirectory()
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (``_SUCCESS`` exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    A stream source watches a folder; when ``path`` names a single file, a
    glob that matches exactly that file is returned instead.
    """
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
