"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct word shingles. Its signature holds 64
symbols of 8 bits; two documents agree in a symbol about as often as their
sets overlap, so sets with a Jaccard similarity of 0.8 differ in 13 symbols
on average and in more than 25 once in some ten thousand pairs. Signatures
are cut into 13 chunks: if at most 25 symbols differ, some chunk has at most
one wrong symbol (13 chunks with two each would make 26). Every chunk is
therefore indexed once for each symbol left out, and any two signatures
within the distance share a key. Pairs found so are confirmed on full sets.

Groups of copies are never expanded into pairs. Equal sets become one node.
A node is first compared with the most central node it shares a key with,
which connects most of a group. Nodes left outside are then compared with the
group's members and with each other inside tasks, block by block: first by
their signatures and then, for those that have one within the distance in
another part, by their sets. So sets are only written for likely copies.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import components, roots
from storepulse.llm.tables import map_batches, saved
from storepulse.llm.words import mixed, word_slabs

SYMBOLS, CHUNKS, MAX_DISTANCE = 64, 13, 25
BLOCK_ROWS = 512  # nodes compared at once
LONGS = [f"s{i}" for i in range(SYMBOLS // 8)]
_FACTORS = np.random.default_rng(7).integers(1, 2**62, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of runs of ``width`` words, in order; fewer words than that are one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> bytes:
    """The low byte of the smallest product for each of the 64 factors."""
    least = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(24)).astype(np.uint8).tobytes()


def _sets(width: int):
    def of(batch: pa.RecordBatch):
        ids, marks = batch["doc_id"], batch["mark"]
        for first, words, at in word_slabs(batch.column(1)):
            sets = [shingle_set(words[a:b], width) for a, b in zip(at[:-1], at[1:])]
            yield ids[first : first + len(sets)], marks[first : first + len(sets)], sets

    return of


def _print_of(shingles: np.ndarray) -> bytes | None:
    """128 bits that equal sets share and others don't."""
    if not len(shingles):
        return None
    return mixed(shingles).sum(dtype=np.uint64).tobytes() + mixed(shingles ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64).tobytes()


def _signed(width: int):
    sets_of = _sets(width)

    def rows(batch: pa.RecordBatch):
        for ids, marks, sets in sets_of(batch):
            longs = np.frombuffer(b"".join(map(signature, sets)), np.int64).reshape(len(sets), -1)
            yield {"doc_id": ids, "mark": marks, "n_shingles": [len(s) for s in sets], "print": pa.array(map(_print_of, sets), pa.binary())} | {
                name: longs[:, i] for i, name in enumerate(LONGS)
            }

    return rows


def _written(width: int):
    sets_of = _sets(width)

    def rows(batch: pa.RecordBatch):
        for *_, sets in sets_of(batch):
            yield {"print": pa.array(map(_print_of, sets), pa.binary()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}

    return rows


def _keys() -> F.Column:
    """For each symbol, a hash of the other symbols of its chunk."""
    edges = np.linspace(0, SYMBOLS, CHUNKS + 1).round().astype(int)
    keys = []
    for start, end in zip(edges[:-1], edges[1:]):
        for left_out in range(start, end):
            masks = [sum(255 << 8 * (i % 8) for i in range(start, end) if i != left_out and i // 8 == k) for k in range(len(LONGS))]
            parts = [F.col(s).bitwiseAND(F.lit(m - (m >> 63 << 64))) for s, m in zip(LONGS, masks) if m]
            keys.append(F.xxhash64(F.lit(int(left_out)), *parts))
    return F.array(*keys)


def _distance(left: str, right: str) -> F.Column:
    """In how many symbols two signatures differ."""

    def differing(name: str) -> F.Column:
        x = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    return reduce(add, map(differing, LONGS))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, mark) for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets share at least ``percent``
    of their union; ``component_id`` is the smallest doc_id reachable by
    links and ``kept`` marks the row that has it. Texts that are null or
    hold no word, and rows without a doc_id, are linked with nothing and
    kept. Rows that repeat a doc_id and text share its result; ``mark``, the
    text's xxhash64, tells different texts of one doc_id apart. Other columns
    are not read.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    signed = saved(map_batches(docs, _signed(width), "doc_id long, mark long, n_shingles long, print binary, " + ", ".join(f"{s} long" for s in LONGS)), "signatures")
    nodes = signed.where("print IS NOT NULL AND doc_id IS NOT NULL").groupBy("print")
    nodes = nodes.agg(F.min("doc_id").alias("first_id"), *(F.min(s).alias(s) for s in LONGS))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    keyed = nodes.select("node", F.explode(_keys()).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n")).where("low < high")
    members = saved(keyed.join(shared.select("key", "n"), "key"), "shared-keys")
    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    leads = members.join(central, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).getField("node").alias("lead"))
    members = saved(members.join(leads, "key").select("node", "lead", (F.col("n") > 2).alias("others")), "led-keys")

    signs = F.struct(*LONGS)
    left, right = (nodes.select(F.col("node").alias(n), signs.alias(s)) for n, s in (("a", "x"), ("b", "y")))
    close = members.where("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b")).distinct()
    close = close.join(left, "a").join(right, "b").withColumn("distance", _distance("x", "y")).where(F.col("distance") <= MAX_DISTANCE)
    close = saved(close.select("a", "b", "distance"), "close-leads")
    first = close.groupBy("a").agg(F.min(F.struct("distance", "b")).getField("b").alias("b"))
    sets = _shingle_sets(docs, nodes, first.select(F.explode(F.array("a", "b")).alias("node")), width)
    links = saved(_confirmed(first, sets, percent), "first-links")
    parts = saved(components(links), "first-groups")

    part = F.coalesce("component", "node")
    placed = members.where("node <> lead").groupBy("node", "lead").agg(F.max("others").alias("others"))
    near_lead = close.select(F.col("a").alias("node"), F.col("b").alias("lead"), F.lit(True).alias("close"))
    placed = placed.join(near_lead, ["node", "lead"], "left").where("others OR close")  # others were alone with a lead that is too far
    placed = placed.join(parts, "node", "left").select("lead", "node", part.alias("part"))
    lead_parts = parts.select(F.col("node").alias("lead"), F.col("component").alias("lead_part"))
    placed = placed.join(lead_parts, "lead", "left").withColumn("lead_part", F.coalesce("lead_part", "lead"))
    groups = placed.where("part <> lead_part").select("node", "part", F.col("lead_part").alias("group"), F.lit(True).alias("outside")).distinct()
    inside = members.select("node").distinct().join(parts, "node", "left")
    inside = inside.select("node", part.alias("part"), part.alias("group"), F.lit(False).alias("outside"))
    inside = inside.join(groups.select("group").distinct(), "group", "left_semi").select(groups.columns)
    likely = saved(_likely(groups.unionByName(inside), nodes), "likely-copies")
    sets = _shingle_sets(docs, nodes, likely.select("node"), width)
    parts = components(links.unionByName(_joined(likely, sets, percent)))

    named = nodes.join(parts, "node", "left").select("print", "first_id", part.alias("part"))
    names = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "part").select("print", "component_id")
    found = signed.select("doc_id", "mark", "n_shingles", "print").join(named, "print", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"), "mark")
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"), "mark")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two ordered sets share at least ``percent`` of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _shingle_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, shingles): the full sets of the ``wanted`` nodes, made from one document of each."""
    wanted = nodes.join(wanted.distinct(), "node", "left_semi").select("node", "print", F.col("first_id").alias("doc_id"))
    texts = docs.join(wanted.select("doc_id"), "doc_id", "left_semi")
    sets = map_batches(texts, _written(width), "print binary, shingles binary").dropDuplicates(["print"])
    return saved(sets.join(wanted.select("node", "print"), "print").select("node", "shingles"), "shingle-sets")


def _likely(grouped: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that have another part's node within the distance, by the two blocks in which they meet.

    ``grouped`` (node, part, group, outside) lists each group's members and the
    nodes outside that share a key with one; two inside nodes aren't compared.
    Small groups share a task. Large ones are cut into blocks, and every block
    of nodes outside meets every other block once.
    """
    sizes = grouped.groupBy("group").agg(F.count("*").alias("n"))
    grouped = saved(grouped.join(sizes, "group"), "outside-groups")
    buckets = 1 + F.lit(grouped.count() // BLOCK_ROWS)
    together = F.when(F.col("n") > BLOCK_ROWS // 2, F.col("group")).otherwise(-1 - F.pmod(F.xxhash64("group"), buckets))
    grouped = grouped.withColumn("task", together).drop("n")
    blocks = [F.ceil(F.count_if(F.col("outside") == x) / BLOCK_ROWS).cast("int").alias(name) for x, name in ((True, "out"), (False, "in"))]
    rows = grouped.join(grouped.groupBy("task").agg(*blocks), "task")
    rows = rows.withColumn("block", F.expr("int(if(outside, pmod(xxhash64(node), out), out + pmod(xxhash64(node), in)))"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, if(outside, out + in, out) - 1)")))
    rows = rows.select("task", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "part", "group", "outside")

    def screen(table: pa.Table) -> pa.Table:
        symbols = np.stack([np.asarray(table[name]) for name in LONGS], axis=1).view(np.uint8).T
        differing = np.zeros((len(table), len(table)), np.uint8)
        for symbol in np.ascontiguousarray(symbols):
            differing += symbol[:, None] != symbol
        near = (_comparable(table) & (differing <= MAX_DISTANCE)).any(axis=1)
        return table.drop_columns(LONGS).filter(pa.array(near))

    schema = "task long, low int, high int, node long, part long, group long, outside boolean"
    signed = rows.join(nodes.select("node", *LONGS), "node").select(*rows.columns, *LONGS)
    return signed.groupBy("task", "low", "high").applyInArrow(screen, schema)


def _comparable(table: pa.Table) -> np.ndarray:
    """Which rows can join two parts: those of one group and different parts, unless both are inside."""
    part, group, outside = (np.asarray(table[c]) for c in ("part", "group", "outside"))
    return (group[:, None] == group) & (part[:, None] != part) & (outside[:, None] | outside)


def _joined(likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar among the nodes of each two blocks."""

    def compare(table: pa.Table) -> pa.Table:
        node = np.asarray(table["node"])
        shingles = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in shingles])
        both = _shared_counts(shingles)
        linked = _comparable(table) & (100 * both >= percent * (sizes[:, None] + sizes - both))
        root = roots(linked)
        found = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[found], "b": node[root[found]]})

    return likely.join(sets, "node").groupBy("task", "low", "high").applyInArrow(compare, "a long, b long")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share, as products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    members, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        both += held @ held.T
    return both


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""

    def check(batch: pa.RecordBatch):
        good = []
        for x, y in zip(batch["x"], batch["y"]):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            good.append(_similar(x, y, percent))
        kept = batch.filter(pa.array(good, pa.bool_()))
        yield {"a": kept["a"], "b": kept["b"]}

    x, y = (sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "x"), ("b", "y")))
    return map_batches(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y"), check, "a long, b long")
