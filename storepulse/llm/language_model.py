"""Word language model whose n-gram counts live in a log-frequency Bloom filter.

A count c is stored as its level 1 + floor(log2 c): the n-gram is inserted
once for each level up to its own, and a reader probes level after level
until one is missing. The filter holds all words and word pairs of the
training texts and grows with them. It is built in segments on the cluster.
Segments are broadcast, as many at once as take ``BROADCAST_BYTES``; while all
fit, one pass over the texts scores them, otherwise each lot of segments gets
a pass and the parts of the scores are added up. That works because a token's
probability needs one segment only: a rare word's pairs lie in the segment of
the word, and a frequent word's count is known everywhere.

Exact word counts are kept besides: the most frequent words are broadcast (a
fixed number of them), all others are joined to the words of each text.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import map_batches, saved, with_package
from storepulse.llm.words import mixed, word_slabs

BROADCAST_BYTES = 1 << 27
PROBES = 4
BITS_PER_ENTRY = 8
FREQUENT_WORDS = 1 << 19
PAIR_WEIGHT = 4.0  # how many sightings of a word the unigram estimate counts as in a pair's estimate
TOKENS_PER_SEGMENT = 1 << 21
END = np.uint64(0x656E64)


def _ended(texts: pa.Array):
    """Runs of texts: first index, word hashes with the end token after every text, and each text's bounds."""
    for first, words, at in word_slabs(texts):
        ends = at[1:] + np.arange(len(at) - 1)
        every = np.empty(len(words) + len(ends), np.uint64)
        every[ends] = END
        inner = np.ones(len(every), bool)
        inner[ends] = False
        every[inner] = words
        yield first, every, np.concatenate([[0], ends + 1])


def _pairs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash for each word with the one before it; a text's first word follows the end token."""
    before = np.roll(words, 1)
    before[at[:-1]] = END
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _among(sorted_words: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word would be in ``sorted_words``, and whether it is there; a repeated word is searched for once."""
    if not len(sorted_words):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    distinct, which = np.unique(words, return_inverse=True)
    place = np.minimum(np.searchsorted(sorted_words, distinct), len(sorted_words) - 1)
    return place[which], (sorted_words[place] == distinct)[which]


def _addresses(keys: np.ndarray, homes: np.ndarray, bits: int) -> np.ndarray:
    """A segment, named by the first ``bits`` bits of ``homes``, followed by 32 bits that each key is known by there."""
    segment = homes >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    return segment << np.uint64(32) | (keys >> np.uint64(32 - bits)) & np.uint64(0xFFFFFFFF)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word hash occurs in ``texts`` (text), the end of each text included."""

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for _, words, _ in _ended(batch.column(0)):
                held.append(np.unique(words, return_counts=True))
                size += len(held[-1][0])
                if size > 1 << 20:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    if size > 1 << 19:
                        yield pa.RecordBatch.from_arrays([pa.array(_signed(held[0][0])), pa.array(held[0][1])], ["word", "n"])
                        held, size = [], 0
        if held:
            words, counts = _summed(held)
            yield pa.RecordBatch.from_arrays([pa.array(_signed(words)), pa.array(counts)], ["word", "n"])

    return with_package(texts).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts, in order, and the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begins], np.add.reduceat(counts, begins) if len(keys) else counts


class Segments(NamedTuple):
    """Some segments of a filter: for each segment, where it starts in ``flat`` (-1 if it isn't here) and its last bit's number."""

    bits: int
    starts: np.ndarray
    masks: np.ndarray
    flat: np.ndarray


def ngram_filter(texts: DataFrame, n_tokens: int, frequent: np.ndarray) -> tuple[DataFrame, int]:
    """A table of the filter's segments (segment, size, bloom) for ``texts``, and how many bits name a segment.

    Every segment gets the size that all its n-grams need. Pairs that end in
    one of the ``frequent`` words are spread over all segments.
    """
    bits = min(20, max(0, int(np.ceil(np.log2(max(1, n_tokens / TOKENS_PER_SEGMENT))))))
    bits_per_entry = BITS_PER_ENTRY
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def gather(batches):
        held, n = [], 0
        for batch in batches:
            for _, words, at in _ended(batch.column(0)):
                pairs = _pairs(words, at)
                homes = np.where(_among(shared.value, words)[1], pairs, words)
                held += [_addresses(words, words, bits), _addresses(pairs, homes, bits)]
                n += 2 * len(words)
                if n > 1 << 21:
                    yield split(held)
                    held, n = [], 0
        if held:
            yield split(held)

    def split(held):
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        segment = (keys >> np.uint64(32)).astype(np.int64)
        begins = np.flatnonzero(np.diff(segment, prepend=-1))
        keys, counts = keys.astype(np.uint32), counts.astype(np.uint32)
        rows = [(segment[a], keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(begins, [*begins[1:], len(keys)])]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["segment", "keys", "counts"])

    def fill(table: pa.Table) -> pa.Table:
        parts = zip(table["keys"].to_pylist(), table["counts"].to_pylist())
        keys, counts = _summed([(np.frombuffer(k, np.uint32).astype(np.uint64), np.frombuffer(c, np.uint32).astype(np.int64)) for k, c in parts])
        level = _level(counts)
        size = 2 ** int(np.ceil(np.log2(max(64, level.sum() * bits_per_entry))))
        bloom = np.zeros(size, bool)
        for i in range(1, level.max() + 1):
            for bit in _bits(keys[level >= i], i, np.uint64(size - 1)):
                bloom[bit] = True
        packed = np.packbits(bloom, bitorder="little").tobytes()
        return pa.table({"segment": table["segment"][:1], "size": [len(packed)], "bloom": pa.array([packed], pa.binary())})

    parts = with_package(texts).mapInArrow(gather, "segment int, keys binary, counts binary")
    return saved(parts.groupBy("segment").applyInArrow(fill, "segment int, size long, bloom binary"), "ngram-filter"), bits


def segment_lots(table: DataFrame) -> list[tuple[int, int]]:
    """Ranges of segments (first and last) that take about ``BROADCAST_BYTES`` each, one segment at least."""
    lots, room = [], 0
    for segment, size in sorted(table.select("segment", "size").collect()):
        if size > room:
            lots.append((segment, segment))
            room = BROADCAST_BYTES
        lots[-1] = lots[-1][0], segment
        room -= size
    return lots or [(0, 0)]


def loaded(table: DataFrame, bits: int, first: int, last: int) -> Segments:
    """The segments from ``first`` to ``last``, ready for probes."""
    rows = table.where(F.col("segment").between(first, last)).select("segment", "bloom").toArrow()
    starts, masks = np.full(2**bits, -1), np.zeros(2**bits, np.uint64)
    blooms = rows["bloom"].to_pylist()
    sizes = np.array([len(b) for b in blooms], np.int64)
    segments = rows["segment"].to_numpy()
    starts[segments], masks[segments] = np.cumsum(sizes) - sizes, (8 * sizes - 1).astype(np.uint64)
    return Segments(bits, starts, masks, np.frombuffer(b"".join(blooms), np.uint8))


def _bits(keys: np.ndarray, level: int, mask: np.ndarray):
    """The positions of ``keys`` at ``level`` within segments whose last bits are ``mask``."""
    start = mixed(keys + np.uint64(level * 0x632BE59BD9B4E019 % 2**64))
    step = (start >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield ((start + np.uint64(i) * step) & mask).astype(np.int64)


def _level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def _middle(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that have each level."""
    return np.where(levels > 1, 0.75 * 2.0**levels - 0.5, levels)


def stored_counts(segments: Segments, addresses: np.ndarray) -> np.ndarray:
    """The counts that the filter gives: the middle of the highest level found, 0 without any or if the segment isn't here.

    A repeated address is probed once.
    """
    distinct, which = np.unique(addresses, return_inverse=True)
    segment, keys = (distinct >> np.uint64(32)).astype(np.int64), distinct & np.uint64(0xFFFFFFFF)
    base, mask = segments.starts[segment], segments.masks[segment]
    levels, left, level = np.zeros(len(keys), np.int64), np.flatnonzero(base >= 0), 1
    while len(left):
        found, start = np.ones(len(left), np.uint8), base[left]
        for bit in _bits(keys[left], level, mask[left]):
            found &= segments.flat[start + (bit >> 3)] >> (bit & 7).astype(np.uint8)
        left = left[found == 1]
        levels[left] = level
        level += 1
    return _middle(levels)[which]


def single_counts(segments: Segments, words: np.ndarray, times: np.ndarray, place: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each word's count as the filter would give it; where ``known``, it comes from ``times`` at ``place`` and isn't looked up."""
    counts = np.zeros(len(words))
    counts[known] = _middle(_level(times[place[known]]))
    counts[~known] = stored_counts(segments, _addresses(words[~known], words[~known], segments.bits))
    return counts


def text_scores(docs: DataFrame, training: F.Column) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the rows where ``training`` holds.

    For every row of ``docs`` (doc_id, text): doc_id, held_out (``training``
    doesn't hold), n_tokens (words and one end), n_known (of those, how many
    occur in training), train_tokens, base_score (add-0.1 unigrams, exact)
    and score (pairs smoothed by unigrams, from the filter). Null texts count
    as empty: one end token. A row whose training condition is null is held
    out. Repeated rows are kept and each counts; without training rows every
    token is as likely as any other. Other columns are not read.
    """
    chosen = F.coalesce(training, F.lit(False))
    texts = docs.where(chosen).select("text")
    counts = saved(word_counts(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(np.asarray(known["word"]).view(np.uint64))
    words, times = np.asarray(known["word"]).view(np.uint64)[order], np.asarray(known["n"])[order]
    below = np.log10(total + 0.1 * (distinct + 1))
    table, bits = ngram_filter(texts, total, words)
    lots = segment_lots(table)
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast((words, times))

    def log_chances(segments, words, at, place, known):
        """Each token's log10 probability; 0 for tokens whose segment isn't here."""
        pairs = _pairs(words, at)
        addresses = _addresses(pairs, np.where(known, pairs, words), segments.bits)
        single = single_counts(segments, words, frequent.value[1], place, known)
        pair = np.minimum(stored_counts(segments, addresses), single)
        # Every token of a text, its end included, is the one before another, so it can bring its own share of the divisor.
        likely = (pair + PAIR_WEIGHT * (single + 0.1) / 10**below) / (single + PAIR_WEIGHT)
        return np.where(segments.starts[(addresses >> np.uint64(32)).astype(np.int64)] >= 0, np.log10(likely), 0.0)

    def score(shared):
        def rate(batch: pa.RecordBatch):
            for first, words, at in _ended(batch["text"]):
                place, known = _among(frequent.value[0], words)
                base = np.zeros(len(words))
                base[known] = np.log10(frequent.value[1][place[known]] + 0.1) - below
                rest = [_signed(words[a:b][~known[a:b]]) for a, b in zip(at[:-1], at[1:])]
                yield {
                    "row": batch["row"][first : first + len(at) - 1],
                    "n_tokens": np.diff(at),
                    "n_frequent": np.add.reduceat(known, at[:-1], dtype=np.int64),
                    "base": np.add.reduceat(base, at[:-1]),
                    "score": np.add.reduceat(log_chances(shared.value, words, at, place, known), at[:-1]),
                    "rest": pa.array(rest, pa.list_(pa.int64())),
                }

        return rate

    def rest_of_score(shared):
        def rate(batch: pa.RecordBatch):
            for first, words, at in _ended(batch["text"]):
                found = log_chances(shared.value, words, at, *_among(frequent.value[0], words))
                yield {"id": batch["row"].field("id")[first : first + len(at) - 1], "more": np.add.reduceat(found, at[:-1])}

        return rate

    rows = docs.select(F.struct("doc_id", (~chosen).alias("held_out"), F.monotonically_increasing_id().alias("id")).alias("row"), "text")
    if len(lots) > 1:
        rows = saved(rows, "numbered-texts")  # every pass must number them alike
    kind = "row struct<doc_id: long, held_out: boolean, id: long>"
    shared = context.broadcast(loaded(table, bits, *lots[0]))
    scored = saved(map_batches(rows, score(shared), kind + ", n_tokens long, n_frequent long, base double, score double, rest array<long>"), "scored-texts")
    parts = []
    for lot in lots[1:]:
        shared.unpersist()
        shared = context.broadcast(loaded(table, bits, *lot))
        parts.append(saved(map_batches(rows, rest_of_score(shared), "id long, more double"), "scored-parts"))
    if parts:
        more = reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.sum("more").alias("more"))
        scored = scored.withColumn("id", F.col("row.id")).join(more, "id").withColumn("score", F.col("score") + F.col("more")).drop("id", "more")
    rare = scored.select("row.id", F.explode("rest").alias("word")).groupBy("id", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "word", "left")
    rare = rare.groupBy("id").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(below))).alias("rare_base"),
    )
    whole = scored.drop("rest").withColumn("id", F.col("row.id")).join(rare, "id", "left")
    return whole.select(
        "row.doc_id",
        "row.held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
