"""Raw CSV files as a table of records, large files split across tasks.

A quoted field may hold line breaks, so a line of a file isn't always a
record. A line begins one if the quotes before it in the file are even in
number. Each split of a file counts its own quotes; summed in file order, these
counts tell every split whether it begins inside a quoted field. Quotes must
be doubled inside quoted fields and absent from others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.operators.sizing import broadcast_if_small

SPLIT = ["file_name", "split"]


def csv_records(spark: SparkSession, path: str, max_broadcast_splits: int = 100_000) -> DataFrame:
    """(file_name, line_number, line): the records of all CSV files under ``path``.

    ``line_number`` is 1 for a file's first record and rises with the place in
    the file. Only files that hold line breaks inside quotes are shuffled.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    parts = raw.groupBy(*SPLIT).agg(F.min("id").alias("first_id"), F.sum("quotes").alias("quotes"), F.max(F.col("quotes") % 2).alias("breaks"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *SPLIT,
        "first_id",
        F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"),
        (F.max("breaks").over(Window.partitionBy("file_name")) == 1).alias("breaks"),
    )
    lines = raw.join(broadcast_if_small(parts, max_broadcast_splits), SPLIT)
    # A line takes a byte at least, so this rises from split to split.
    lines = lines.withColumn("line_number", F.col("split") + F.col("id") - F.col("first_id") + 1)
    plain = lines.where("NOT breaks").select("file_name", "line_number", "line")
    return plain.unionByName(_joined(lines.where("breaks")))


def _joined(lines: DataFrame) -> DataFrame:
    """Lines put together to records, for files with line breaks inside quotes."""
    order = Window.partitionBy(*SPLIT).orderBy("line_number")
    quotes = F.col("before") + F.coalesce(F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.withColumn("start", F.when(quotes % 2 == 0, F.col("line_number")))
    marked = marked.withColumn("start", F.max("start").over(order))
    # Lines before a split's first record end the last one of the splits before.
    last = marked.groupBy(*SPLIT).agg(F.max("start").alias("last"))
    carried = F.max("last").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    marked = marked.join(last.select(*SPLIT, carried.alias("carried")), SPLIT).withColumn("start", F.coalesce("start", "carried"))
    pieces = F.array_sort(F.collect_list(F.struct("line_number", "line")))
    records = marked.groupBy("file_name", "start").agg(F.array_join(F.transform(pieces, lambda x: x["line"]), "\n").alias("line"))
    return records.select("file_name", F.col("start").alias("line_number"), "line")
