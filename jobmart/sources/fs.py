"""Small file-system checks through Hadoop's FileSystem API.

Going through the JVM keeps these working for every URI Spark can write
(local, HDFS, object stores), not just local folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its success marker)."""
    return exists(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def create_empty(spark: SparkSession, path: str) -> None:
    """Make an empty file; an error if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds.  Only for folders that the caller
    itself made in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
