"""Stored Parquet tables, one file or folder per table name."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty frame if it is not there yet."""
    return load_or_empty(spark, spark.read.format("parquet").schema(schema), path, schema)


def load_or_empty(spark: SparkSession, reader: DataFrameReader, path: str, schema: T.StructType) -> DataFrame:
    """What ``reader`` finds at ``path``, or an empty frame of ``schema`` if nothing is there yet."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
