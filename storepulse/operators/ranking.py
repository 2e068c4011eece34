"""Ranking rows in a total order without moving them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import storage_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    The rows are range-partitioned and sorted by Spark; the identifier given
    after the sort holds the partition and the position in it, and a prefix
    sum over the per-partition counts (one row per partition) turns positions
    into global numbers. The sorted rows are checkpointed so that the counts
    and the positions come from the same partitioning. ``order`` must be a
    total order for the ranks to be stable.
    """
    storage_root(df.sparkSession)
    local = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    local = local.withColumns({"_part": F.shiftright("_id", 33), "_at": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_at") + 1).cast("int"))
        .drop("_id", "_part", "_at", "_offset")
    )


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Spark cuts each group to ``n`` rows inside every task before the shuffle,
    so only n rows per group and task cross the network.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def newest_n(df: DataFrame, keys: list[str], n: int, name: str = "position") -> DataFrame:
    """The ``n`` rows latest by ``keys`` (larger is later), numbered 1..n from the oldest.

    The limit is the feature: each task keeps its own n latest rows and only
    those are merged, so the numbering window sees at most n rows.
    """
    kept = df.orderBy(*[F.col(k).desc() for k in keys]).limit(n)
    w = Window.orderBy(*[F.col(k).asc() for k in keys])
    return kept.withColumn(name, F.row_number().over(w).cast("int"))
