"""Near-duplicate vectors by searching flat graphs built on overlapping cluster shards.

Every vector joins the shards of its few nearest pivots, so two close vectors
almost surely meet in one. On each shard a flat graph is built: a vector's
neighbours are its nearest ones, without those that are nearer to a neighbour
already taken (robust pruning). A greedy walk from the shard's medoid leads to
each vector's surroundings; from there the search goes on through all
neighbours within range. Dense groups can hide each other from the graph, so
groups that hold a pair within range are joined afterwards. The adjacency found
on all shards is united, and an exact count within each connected group then
gives the links themselves, also those that the search passed over.

Two close vectors that share no pivot are missed. An audit therefore compares
a sample with all vectors of its label. As long as it finds a link between
groups, the search runs again with twice as many shards for each vector, up to
all of them, where nothing can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import components, roots
from storepulse.llm.tables import map_batches, saved, with_package
from storepulse.llm.vectors import directions, matrix, usable

SHARD_ROWS = 512  # wanted rows of a label in a shard
MAX_PIVOTS = 2048  # vectors sampled as pivots
OVERLAP = 4  # shards that each vector joins at first
AUDITED = 1024  # vectors that are compared with all others of their label
BLOCK_ROWS = 768  # larger groups are split, and each two parts meet in a tile
DEGREE, POOL, SPREAD = 24, 48, 1.2


def flat_graph(cosine: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each vector by robust pruning; unused places hold the vector itself."""
    n = len(cosine)
    pool, rows = min(POOL, n - 1), np.arange(n)
    others = cosine.copy()
    others[rows, rows] = -2
    near = np.argpartition(-others, pool - 1, axis=1)[:, :pool]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(others, near, 1), axis=1), 1)
    away = 1 - np.take_along_axis(others, near, 1)
    graph, taken, open_ = np.repeat(rows[:, None], DEGREE, 1), np.zeros(n, int), np.ones(near.shape, bool)
    for i in range(pool):
        pick = np.flatnonzero(open_[:, i] & (taken < DEGREE))
        graph[pick, taken[pick]] = near[pick, i]
        taken[pick] += 1
        later = near[pick, i + 1 :]
        open_[pick, i + 1 :] &= SPREAD * (1 - cosine[near[pick, i][:, None], later]) > away[pick, i + 1 :]
    return graph


def range_search(cosine: np.ndarray, graph: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For vectors with others in reach, their rows and which vectors within range the search finds."""
    n = len(cosine)
    rows = np.arange(n)
    at = np.full(n, cosine.sum(axis=1).argmax())
    while True:
        options = np.concatenate([at[:, None], graph[at]], axis=1)
        best = options[rows, cosine[rows[:, None], options].argmax(axis=1)]
        if (best == at).all():
            break
        at = best
    linked = np.zeros((n, n), np.float32)
    linked[rows[:, None], graph] = 1
    linked = np.maximum(linked, linked.T)
    within = cosine >= least
    found = (linked > 0) & within
    found[rows, at] |= within[rows, at]
    found[rows, rows] = True
    active = np.flatnonzero(found.sum(axis=1) > 1)
    found, within = found[active], within[active]
    while len(active):
        wider = found | ((found.astype(np.float32) @ linked > 0) & within)
        if (wider == found).all():
            break
        found = wider
    return active, found


def _tiled(df: DataFrame, key: str) -> DataFrame:
    """Rows with (tile_a, tile_b, part): any two rows of a key meet in one tile, and no tile outgrows two parts."""
    parts = df.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    df = df.join(parts, key).withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) AS int)"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return df.withColumn("tile_a", F.least("part", "other")).withColumn("tile_b", F.greatest("part", "other")).drop("parts", "other")


def _reached(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int, least: float) -> DataFrame:
    """(node, component) of the nodes that the search links, when each joins the shards of its ``overlap`` nearest pivots."""

    def assign(batch: pa.RecordBatch):
        sizes = np.asarray(batch["size"])
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            centre = centres.get(size, np.ones((1, size)))
            nearest = np.argsort(-(directions(matrix(part["embedding"])) @ centre.T), axis=1)[:, :overlap]
            yield {"label": part["label"], "size": part["size"], "node": part["node"], "embedding": part["embedding"], "pivots": list(nearest.astype(np.int32))}

    kind = nodes.schema["label"].dataType.simpleString()
    component_type = nodes.schema["embedding"].dataType.simpleString()
    columns = f"label {kind}, size int, node long, embedding {component_type}"
    sharded = map_batches(nodes.select("label", "size", "node", "embedding"), assign, columns + ", pivots array<int>")
    sharded = sharded.withColumn("pivot", F.explode("pivots")).withColumn("shard", F.xxhash64("label", "size", "pivot")).drop("pivot", "pivots")

    def search(table: pa.Table) -> pa.Table:
        ids = np.asarray(table["node"])
        if len(ids) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        units = directions(matrix(table["embedding"]))
        cosine = units @ units.T
        active, found = range_search(cosine, flat_graph(cosine), least)
        linked = np.zeros(cosine.shape, bool)
        linked[active] = found
        root = roots(linked | linked.T)
        passed_over = (cosine >= least) & (root[:, None] != root)
        if passed_over.any():
            root = roots(linked | linked.T | passed_over | passed_over.T)
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[joined], "b": ids[root[joined]]})

    tiles = with_package(_tiled(sharded, "shard")).groupBy("shard", "label", "size", "tile_a", "tile_b")
    return components(tiles.applyInArrow(search, "a long, b long"))


def _missed(nodes: DataFrame, reach: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between different components, for a fixed sample of nodes and all others of their labels."""
    placed = nodes.join(reach, "node", "left").select("node", "size", "embedding", F.xxhash64("label").alias("label"), F.coalesce("component", "node").alias("component"))
    placed = saved(placed, "audited-vectors")
    sample = placed.orderBy(F.xxhash64(F.lit(1), "node"), "node").limit(AUDITED).toArrow().combine_chunks()
    sizes = np.asarray(sample["size"])
    audited = {}
    for size in np.unique(sizes):
        part = sample.filter(pa.array(sizes == size))
        audited[size] = directions(matrix(part["embedding"])), *(np.asarray(part[c]) for c in ("node", "label", "component"))

    def compare(batch: pa.RecordBatch):
        for first in range(0, len(batch), 4096):
            rows = batch.slice(first, 4096)
            for size, (units, node, label, component) in audited.items():
                part = rows.filter(pa.array(np.asarray(rows["size"]) == size))
                if len(part):
                    apart = (np.asarray(part["label"])[:, None] == label) & (np.asarray(part["component"])[:, None] != component)
                    a, b = np.nonzero(apart & (directions(matrix(part["embedding"])) @ units.T >= least))
                    yield {"a": np.asarray(part["node"])[a], "b": node[b]}

    return map_batches(placed, compare, "a long, b long")


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at
    least ``least``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept``
    marks the row that has it. Rows without a label or a vec_id, and vectors
    without a direction (null, zero, or with null or non-finite components),
    are linked with nothing and kept. Equal vectors are searched once and
    count as often as they occur. Other columns are not read.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    valid = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding"))
    nodes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("embedding")), "distinct-vectors")

    largest = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    pivots = nodes.orderBy(F.xxhash64("node"), "node").limit(min(MAX_PIVOTS, 1 + largest // SHARD_ROWS)).select("embedding").toArrow()
    by_size: dict[int, list] = {}
    for pivot in pivots["embedding"].to_pylist():
        by_size.setdefault(len(pivot), []).append(pivot)
    centres = {size: directions(np.array(rows, np.float64)) for size, rows in by_size.items()}

    overlap = OVERLAP
    while True:
        reach = _reached(nodes, centres, overlap, least)
        if overlap >= pivots.num_rows or _missed(nodes, reach, least).isEmpty():
            break
        overlap *= 2

    grouped = nodes.select("node", "copies", "size", "embedding").join(reach, "node")
    members = grouped.groupBy("component").agg(F.count("*").alias("members"))
    buckets = 1 + F.lit(reach.count() // SHARD_ROWS)
    small = -1 - F.pmod(F.xxhash64("component"), buckets)
    grouped = grouped.join(members, "component").withColumn("group", F.when(F.col("members") > SHARD_ROWS, F.col("component")).otherwise(small))

    def count(table: pa.Table) -> pa.Table:
        node, copies, part, group = (np.asarray(table[c]) for c in ("node", "copies", "part", "component"))
        units = directions(matrix(table["embedding"]))
        one_tile = table["tile_a"][0].as_py() == table["tile_b"][0].as_py()
        linked = (units @ units.T >= least) & (group[:, None] == group)
        linked &= ~np.eye(len(node), dtype=bool) if one_tile else part[:, None] != part
        return pa.table({"node": node, "links": linked @ copies})

    counted = _tiled(grouped, "group").groupBy("group", "size", "tile_a", "tile_b").applyInArrow(count, "node long, links long")
    counted = counted.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(reach, "node", "left").join(counted, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = valid.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding")))
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.expr("vec_id <=> component_id"))
