"""Which records a stream has counted, as ranges of offsets.

A landed topic can deliver identical copies of a record, at once or much
later. Offsets rise without large gaps, so everything read so far is a few
ranges for each partition of the topic. A micro-batch looks only at the ranges
that its own offsets fall into, and stores the ranges grown by them for the
next one. A retried micro-batch starts from the same ranges again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.schemas import RECORD_KEY

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first bigint, last bigint"
BLOCK_BITS = 16  # neighbouring offsets that are looked up, or joined to ranges, together


def _block(offset: str) -> F.Column:
    return F.shiftright(offset, BLOCK_BITS)


def offset_ranges(records: DataFrame) -> DataFrame:
    """The runs of neighbouring offsets among distinct ``records``, cut at block ends."""
    rank = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("offset"))
    runs = records.select(*RECORD_KEY, _block("offset").alias("block")).withColumn("run", F.col("offset") - rank)
    return runs.groupBy(*PARTITION, "block", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("block", "run")


def merged(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch joined into one."""
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("apart", F.coalesce(F.col("first") > reached + 1, F.lit(False)).cast("int"))
    numbered = apart.withColumn("number", F.sum("apart").over(order))
    return numbered.groupBy(*PARTITION, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``records`` whose offsets lie in none of ``ranges``."""
    spans = records.groupBy(*PARTITION).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = ranges.join(spans, PARTITION).where("first <= high AND last >= low")
    near = near.select(*PARTITION, F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
    if near.isEmpty():
        return records
    near = near.withColumn("block", F.explode(F.sequence(_block("first"), _block("last")))).alias("r")
    same = [F.col(f"n.{c}") == F.col(f"r.{c}") for c in (*PARTITION, "block")]
    numbered = records.withColumn("block", _block("offset")).alias("n")
    return numbered.join(near, [*same, F.col("n.offset").between(F.col("r.first"), F.col("r.last"))], "left_anti").drop("block")


def first_seen(records: DataFrame, path: str, epoch: int) -> DataFrame:
    """The distinct ``records`` of micro-batch ``epoch`` that no earlier one has read.

    ``path`` holds a table of ranges for each micro-batch; this one's is written there.
    """
    spark = records.sparkSession
    earlier = spark.read.schema(RANGES).parquet(f"{path}/epoch={epoch - 1}") if epoch else spark.createDataFrame([], RANGES)
    fresh = outside(records, earlier)
    merged(earlier.unionByName(offset_ranges(fresh))).write.mode("append").parquet(f"{path}/epoch={epoch}")
    return fresh
