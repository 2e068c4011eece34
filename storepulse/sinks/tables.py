"""Stored tables kept as Parquet on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepulse.schemas import REPORT_SCHEMA
from storepulse.sinks.generations import claim_generation, current_generation, finish_generation, generation_folder


def replace_table(df: DataFrame, path: str) -> str:
    """Make ``df`` the whole content of the table at ``path``; returns its folder.

    Each run writes a new generation folder and then records it as current,
    so the latest run replaces the previous one entirely for every reader,
    an interrupted run leaves the previous content in place, and nothing is
    deleted.
    """
    spark = df.sparkSession
    generation = claim_generation(spark, path)
    folder = generation_folder(path, generation)
    df.write.parquet(folder)
    finish_generation(spark, path, generation)
    return folder


def read_table_generation(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current content of a table written by :func:`replace_table`."""
    generation = current_generation(spark, path)
    if not generation:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(generation_folder(path, generation))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored brand report, with its declared column types."""
    return read_table_generation(spark, path, REPORT_SCHEMA)
