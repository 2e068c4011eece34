"""Count histories that grow by increments, on shared storage.

Each micro-batch counts the records that it reads for the first time and
appends these increments; a batch's counts are the sum of its increments,
however late or in what pieces its records arrive. A retried micro-batch
appends the same rows again, which readers drop as copies.

A snapshot folds everything up to a micro-batch into a small table. Readers
take the newest snapshot together with the increments of later micro-batches,
so a running job can be compacted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sinks.files import create_once, numbers_in
from storepulse.sinks.generations import claim_generation, current_generation, finish_generation, generation_folder
from storepulse.sources.tables import read_or_empty

COUNT_KEYS = ["kind", "batch_time", "name"]
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]
)
INCREMENTS_SCHEMA = T.StructType([*COUNTS_SCHEMA, T.StructField("epoch", T.LongType()), T.StructField("span", T.LongType())])
SPAN = 1000  # micro-batches whose increments share a folder


def count_items(items: DataFrame) -> DataFrame:
    """(kind, batch_time, name, event_count) of counted items."""
    return items.groupBy(*COUNT_KEYS).agg(F.count("*").alias("event_count"))


def added_up(counts: DataFrame) -> DataFrame:
    """One row for each item, with the sum of its counts."""
    return counts.groupBy(*COUNT_KEYS).agg(F.sum("event_count").alias("event_count"))


def append_counts(counts: DataFrame, path: str, epoch: int) -> None:
    """Append the counts that micro-batch ``epoch`` adds to the history at ``path``."""
    rows = counts.withColumns({"epoch": F.lit(int(epoch)).cast("bigint"), "span": F.lit(int(epoch) // SPAN).cast("bigint")})
    rows.write.mode("append").partitionBy("span").parquet(f"{path}/increments")


def _snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The newest snapshot of a history, and the micro-batch that it reaches; nothing and -1 without one."""
    generation = current_generation(spark, f"{path}/snapshots")
    if not generation:
        return spark.createDataFrame([], COUNTS_SCHEMA), -1
    folder = generation_folder(f"{path}/snapshots", generation)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts"), numbers_in(spark, f"{folder}/reaches")[0]


def stored_counts(spark: SparkSession, path: str, between: tuple[Column, Column] | None = None, before: int | None = None) -> DataFrame:
    """(kind, batch_time, name, event_count) of the history at ``path``.

    ``between`` limits it to batches from one time to another, and ``before``
    to what earlier micro-batches than that have added.
    """
    snapshot, reached = _snapshot(spark, path)
    rows = read_or_empty(spark, f"{path}/increments", INCREMENTS_SCHEMA).where((F.col("span") >= max(0, reached) // SPAN) & (F.col("epoch") > reached))
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    if between is not None:
        snapshot, rows = (x.where(F.col("batch_time").between(*between)) for x in (snapshot, rows))
    once = rows.groupBy(*COUNT_KEYS, "epoch").agg(F.max("event_count").alias("event_count")).drop("epoch")
    return added_up(snapshot.unionByName(once))


def latest_counts(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """(batch_time, name, event_count) of one kind."""
    return stored_counts(spark, path).where(F.col("kind") == kind).drop("kind")


def compact_counts(spark: SparkSession, path: str) -> int:
    """Fold the history at ``path`` into a new snapshot; returns the micro-batch that it reaches.

    The job that writes the history may go on meanwhile: its newest
    micro-batch, which may be unfinished, stays out. Increments that the
    snapshot holds aren't read again and can be removed by folder.
    """
    increments = read_or_empty(spark, f"{path}/increments", INCREMENTS_SCHEMA)
    newest = increments.agg(F.max("epoch")).first()[0]
    if not newest:
        return -1
    generation = claim_generation(spark, f"{path}/snapshots")
    folder = generation_folder(f"{path}/snapshots", generation)
    stored_counts(spark, path, before=newest).write.parquet(f"{folder}/counts")
    create_once(spark, f"{folder}/reaches/{newest - 1}")
    finish_generation(spark, f"{path}/snapshots", generation)
    return newest - 1


def last_micro_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The number of the last micro-batch that the stream with this checkpoint has finished.

    Spark keeps the marks of the newest hundred or so only, so this doesn't
    slow down as a stream grows old.
    """
    return max(numbers_in(spark, f"{checkpoint}/commits"), default=None)
