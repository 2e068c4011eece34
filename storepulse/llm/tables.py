"""Intermediate tables in the shared job folder, and batch mapping over Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from storepulse.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared job folder and read again.

    Cuts the lineage: what follows survives lost executors without
    recomputing the steps before, and several readers share one computation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_package(df: DataFrame) -> DataFrame:
    """``df``, whose Python workers also look for this package where this process found it."""
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return df


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it yields columns by name, cast to ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    return with_package(df).mapInArrow(run, schema)
