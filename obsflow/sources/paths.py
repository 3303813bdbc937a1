"""File-system checks on shared storage paths, through Hadoop's FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging copies), once it is no longer needed."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path`` (none if it doesn't exist)."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
