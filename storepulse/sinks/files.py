"""Names of files and marks on shared storage, through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if there is one already.

    One caller only gets True where the file system creates files atomically,
    as HDFS does.
    """
    files, target = _file_system(spark, path)
    return files.createNewFile(target)


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def numbers_in(spark: SparkSession, folder: str) -> list[int]:
    """The names in ``folder`` that are numbers, in rising order; none if it doesn't exist."""
    files, target = _file_system(spark, folder)
    names = [entry.getPath().getName() for entry in files.listStatus(target)] if files.exists(target) else []
    return sorted(int(name) for name in names if name.isdecimal())
