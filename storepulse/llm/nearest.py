"""Nearest neighbours of a set of queries by a block matrix join.

Queries and candidates are packed into blocks, and every query block meets
every candidate block once. A tile of 8-bit integer products, computed
exactly, gives each cosine up to a quantisation error with a known bound.
Only pairs whose upper bound reaches the lower bound of the k-th best can
matter; those are computed again from the original vectors, and a heap for
each query merges what the tiles leave.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.tables import map_batches, with_package
from storepulse.llm.vectors import directions, matrix, usable

BLOCK_ROWS = 1024
TASK_ROWS = 4 * BLOCK_ROWS  # candidates whose blocks share a task


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Blocks of up to ``BLOCK_ROWS`` vectors of one length: ids, original components and their length."""

    def pack(batch: pa.RecordBatch):
        length = np.asarray(batch["length"])
        for size in np.unique(length):
            part = batch.filter(pa.array(length == size))
            for first in range(0, len(part), BLOCK_ROWS):
                rows = part.slice(first, BLOCK_ROWS)
                yield {"length": [size], "ids": [np.asarray(rows["id"]).tobytes()], "rows": [matrix(rows["vector"]).tobytes()]}

    return map_batches(vectors, pack, "length int, ids binary, rows binary").withColumnsRenamed({"ids": f"{name}_ids", "rows": f"{name}_rows"})


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, held as floats for exact fast products, their scales, and the length of what rounding took off each row."""
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(units - whole * scale[:, None], axis=1)


def _tile(queries: tuple, candidates: tuple, k: int):
    """(query id, candidate id, cosine) of all pairs of two blocks that may be among a query's ``k`` best."""
    (ids, units, whole, scale, lost), (others, units2, whole2, scale2, lost2) = queries, candidates
    cosine = (whole @ whole2.T) * scale[:, None] * scale2
    bound = lost[:, None] + lost2 + 3 * lost[:, None] * lost2 + 1e-6
    cosine[ids[:, None] == others] = -9
    low = cosine - bound
    low = low[:, np.unique(others, return_index=True)[1]]  # a repeated id must not take several of the k places
    floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(ids), -8.0)
    row, column = np.nonzero((cosine + bound >= floor[:, None]) & (cosine > -8))
    exact = np.einsum("ij,ij->i", units[row], units2[column])
    return ids[row], others[column], exact


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of ``candidates`` with the largest cosine to each query.

    Both frames hold (id: long, vector: array). A query never finds its own
    id; ties go to the smaller id; with fewer candidates all are returned.
    Vectors without a direction (null, zero, or with null or non-finite
    components), rows without an id and vectors of another length take no
    part. Rows that repeat an id and vector count once. Other columns are not
    read.
    """

    def ready(df: DataFrame) -> DataFrame:
        df = df.select("id", "vector").where(F.col("id").isNotNull() & usable("vector"))
        return df.withColumn("length", F.size("vector"))

    def search(batches):
        best: dict[int, list] = {}
        for batch in batches:
            for row in range(len(batch)):
                length = batch["length"][row].as_py()
                sides = []
                for name in ("query", "candidate"):
                    ids, rows = batch[f"{name}_ids"][row].as_buffer(), batch[f"{name}_rows"][row].as_buffer()
                    units = directions(np.frombuffer(rows, np.float64).reshape(-1, length))
                    sides.append((np.frombuffer(ids, np.int64), units, *quantised(units)))
                for query, other, cosine in zip(*(x.tolist() for x in _tile(*sides, k))):
                    heap = best.setdefault(query, [])
                    item = (cosine, -other)
                    if item not in heap:
                        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, item)
        found = [(query, -other, cosine) for query, heap in best.items() for cosine, other in heap]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    left = _blocks(ready(queries).repartition("id"), "query")
    right = _blocks(ready(candidates), "candidate").withColumnRenamed("length", "size")
    tasks = 1 + candidates.count() // TASK_ROWS
    right = right.withColumn("task", F.pmod(F.xxhash64("candidate_ids"), F.lit(tasks)).cast("int")).repartition(tasks, "size", "task")
    left = left.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).repartition(tasks, "length", "task")
    tiles = right.join(left, (F.col("length") == F.col("size")) & (left["task"] == right["task"])).drop("size", "task")
    found = with_package(tiles).mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
