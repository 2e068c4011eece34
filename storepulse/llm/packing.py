"""Packing documents into training sequences of fixed length by best fit.

Each document goes into the sequence with the least room that still holds it
and has no conflict. A sequence carries two bitmaps: its duplicate clusters,
of which it takes one document each, and its sources, each of which has as
many places as its share of all documents calls for, so no source crowds a
sequence. Open sequences are kept in order of the room left; the search
starts at the tightest and goes on until one is compatible.

Their parts are packed in groups of some ten thousand that chance puts
together; groups share nothing, so any number of tasks can pack at once.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import saved, with_package

GROUP_ROWS = 16384
SOURCE_SLACK = 1.5  # places for a source in each sequence, as a multiple of its mean number there


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The sequence number of each document; give the largest documents first."""
    mean = capacity * len(sizes) / max(1, sum(sizes))
    first_bit, bits = {}, 0
    names, counts = np.unique(np.array(sources), return_counts=True)
    for name, count in zip(names.tolist(), counts.tolist()):
        places = 1 + int(SOURCE_SLACK * mean * count / len(sizes))
        first_bit[name] = [1 << i for i in range(bits, bits + places)]
        bits += places
    names, counts = np.unique(np.array(clusters), return_counts=True)
    cluster_bit = {name: 1 << i for i, name in enumerate(names[counts > 1].tolist())}

    order: list[tuple[int, int]] = []
    in_sources: list[int] = []
    in_clusters: list[int] = []
    chosen = []
    for size, source, cluster in zip(sizes, sources, clusters):
        places, own = first_bit[source], cluster_bit.get(cluster, 0)
        full = sum(places)
        at = bisect_left(order, (size, -1))
        while at < len(order) and (in_clusters[order[at][1]] & own or in_sources[order[at][1]] & full == full):
            at += 1
        if at < len(order):
            room, sequence = order.pop(at)
        else:
            room, sequence = capacity, len(in_sources)
            in_sources.append(0)
            in_clusters.append(0)
        in_sources[sequence] |= next(p for p in places if not in_sources[sequence] & p)
        in_clusters[sequence] |= own
        if room > size:
            insort(order, (room - size, sequence))
        chosen.append(sequence)
    return chosen


def packed(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """(sequence_id, place, doc_id, first_word, n_tokens): where each part of each document goes.

    ``docs`` holds doc_id, text and source, and may hold ``cluster``, a
    duplicate cluster; where it is missing or null, documents of equal text
    form one. A
    document takes a token for each word and one for its end. Longer ones than ``capacity``
    are cut into parts that fill a sequence, and a rest. Null and empty texts
    take one token; rows without doc_id or source are packed like others;
    repeated rows are packed each. Other columns are not read.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1
    cluster = F.xxhash64("text").cast("string")
    if "cluster" in docs.columns:
        cluster = F.coalesce(F.col("cluster").cast("string"), cluster)
    rows = docs.select("doc_id", F.xxhash64("source").alias("source"), F.xxhash64(cluster).alias("cluster"), tokens.alias("tokens"))
    rows = saved(rows, "document-tokens")
    groups = 1 + (rows.agg(F.sum(F.expr(f"(tokens - 1) div {capacity} + 1"))).first()[0] or 0) // GROUP_ROWS
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.expr(f"int((tokens - 1) div {capacity})"))))
    rows = rows.withColumns({"first_word": F.col("part") * capacity, "n_tokens": F.least(F.lit(capacity), F.expr(f"tokens - part * {capacity}"))})
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "part"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("first_word", "ascending")])
        chosen = np.array(best_fit(*(table[c].to_pylist() for c in ("n_tokens", "source", "cluster")), capacity))
        order = np.argsort(chosen, kind="stable")
        begins = np.flatnonzero(np.diff(chosen[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(begins, np.diff([*begins, len(order)]))
        table = table.take(pa.array(order))
        sequence = chosen[order] + (table["group"][0].as_py() << 32)
        return pa.table({"sequence_id": sequence, "place": place.astype(np.int32)} | {c: table[c] for c in ("doc_id", "first_word", "n_tokens")})

    columns = "sequence_id long, place int, doc_id long, first_word int, n_tokens int"
    return with_package(rows.drop("part", "tokens")).groupBy("group").applyInArrow(pack, columns)
