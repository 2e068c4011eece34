"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text's bytes into tokens, so each has a token-byte
incidence matrix A or B. The product A·Bᵀ holds how many bytes two tokens
share: its entries are the overlap links. Offsets where tokens of both end cut
the text into groups; the product of the token-group matrices links all tokens
that share one. The matrices are kept as compressed sparse rows and multiplied
row by row (Gustavson's way), a bounded number of entries at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.byte_pairs import SPLIT_PATTERN
from storepulse.llm.tables import map_batches, saved

SLAB_BYTES = 1 << 18  # texts aligned together
BLOCK_ENTRIES = 1 << 20  # entries of a product held at once
FREQUENT_PAIRS = 1 << 19  # id pairs whose counts are broadcast; the others are joined


class Incidence(NamedTuple):
    """A matrix of zeros and ones: row i has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def products(left: Incidence, right: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, columns, values) of the entries of ``left`` times ``right``, in blocks of whole rows.

    Each one in a row of ``left`` adds the row of ``right`` that it names. Rows
    must add columns in rising order, as intervals do, so equal entries are
    neighbours.
    """
    sizes = np.diff(right.starts)
    ends = np.concatenate([[0], np.cumsum(sizes[left.columns])])[left.starts]
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_ENTRIES, "right")) - 1)
        named = left.columns[left.starts[first] : left.starts[last]]
        n = sizes[named]
        at = np.repeat(right.starts[named] - np.cumsum(n) + n, n) + np.arange(n.sum())
        rows, columns = np.repeat(np.arange(first, last), np.diff(ends[first : last + 1])), right.columns[at]
        new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(columns, prepend=-1) != 0))
        yield rows[new], columns[new], np.diff(new, append=len(rows))
        first = last


class Tokenizers:
    """A byte-level BPE vocabulary (``tokenizers`` JSON) and a SentencePiece model, from their files' content."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        model = json.loads(byte_level)["model"]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        if any(model["vocab"]["".join(m)] != i for i, m in enumerate(merges, len(ranks) - len(merges))):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.first = tiktoken.Encoding("ids by merge", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.spelled = [self._bytes_of(i) for i in range(self.second.vocab_size())]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(s) for s in self.spelled])
        for token, i in ranks.items():
            self.sizes[0][i] = len(token)
        self.digits = tuple(_digits(len(s)) for s in self.sizes)

    def _bytes_of(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none for texts that are empty or that either doesn't give back in full."""
        first = [self.first.encode_ordinary(f" {text}") if text else [] for text in texts]
        second = self.second.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            whole = f" {text}".encode() if text else None
            if self.first.decode_bytes(first[i]) != whole or b"".join(map(self.spelled.__getitem__, second[i])) != whole:
                first[i], second[i] = [], []
        return first, second


@lru_cache(1)
def _loaded(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level token stands for: printable bytes themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _digits(n: int) -> np.ndarray:
    """Decimal digits of 0 to n - 1, a row each, with zero bytes after them and one place for a separator."""
    return np.array([str(i) for i in range(n)], f"S{len(str(n)) + 1}").view(np.uint8).reshape(n, -1).copy()


class Alignment:
    """The tokens of several texts, one after another, and how they meet."""

    def __init__(self, ids: tuple[list[list[int]], list[list[int]]], tokenizers: Tokenizers):
        self.digits = tokenizers.digits
        self.ids = [np.fromiter((i for one in side for i in one), np.int64) for side in ids]
        self.counts = [np.array([len(one) for one in side]) for side in ids]
        self.sizes = [sizes[i] for sizes, i in zip(tokenizers.sizes, self.ids)]
        self.ends = [np.cumsum(sizes) for sizes in self.sizes]
        self.shared = np.intersect1d(*self.ends, assume_unique=True)
        self.groups = [np.searchsorted(self.shared, ends) for ends in self.ends]
        self.text = np.repeat(np.arange(len(ids[0])), self.counts[0])
        last = np.cumsum(self.counts[0])
        self.text_ends = np.concatenate([[0], self.ends[0]])[last]

    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.shared, self.text_ends, "right"), prepend=0)

    def links(self, by_group: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Linked tokens, by their places on either side: those that share bytes, or all that share a group."""
        if by_group:
            left = Incidence(np.arange(len(self.ids[0]) + 1), self.groups[0])
            right = Incidence(np.searchsorted(self.groups[1], np.arange(len(self.shared) + 1)), np.arange(len(self.ids[1])))
        else:
            n = int(self.sizes[0].sum())
            left = Incidence(np.concatenate([[0], self.ends[0]]), np.arange(n))
            right = Incidence(np.arange(n + 1), np.repeat(np.arange(len(self.ids[1])), self.sizes[1]))
        return products(left, right)

    def group_texts(self) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, decimal ids of both tokenizers."""
        width = max(d.shape[1] for d in self.digits)
        letters = np.zeros((len(self.ids[0]) + len(self.ids[1]), width), np.uint8)
        before = [np.searchsorted(self.groups[1], self.groups[0]), np.searchsorted(self.groups[0], self.groups[1], "right")]
        for ids, digits, groups, others, mark in zip(self.ids, self.digits, self.groups, before, b"|;"):
            at = np.arange(len(ids)) + others
            letters[at, : digits.shape[1]] = digits[ids]
            letters[at, -1] = np.where(np.diff(groups, append=-1) != 0, mark, ord(","))
        ends = np.cumsum(self.counts[0] + self.counts[1])
        letters[ends[ends > 0] - 1, -1] = 0
        offsets = np.concatenate([[0], np.cumsum(np.count_nonzero(letters, axis=1))])[np.concatenate([[0], ends])]
        data = letters[letters != 0]
        return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def aligned_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, by_group: bool = False) -> DataFrame:
    """How two tokenizers' tokens align in every row of ``docs`` (doc_id, text).

    Gives doc_id, n_a and n_b (tokens of the byte-level and the piece
    tokenizer), n_groups, n_links, groups (their ids, as ``a1,a2|b1;a3|b2,b3``),
    pairs (the distinct linked ids, a * 2**32 + b) and times (how many links
    have them). Links join tokens that share bytes or, with ``by_group``, a
    group. A space is put before each text, as the piece tokenizer does; what
    looks like a special token is plain text. Texts that are null or empty, or
    that one of the tokenizers doesn't give back byte for byte, have no tokens.
    Repeated rows are kept, other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batch: pa.RecordBatch):
        tokenizers = _loaded(*shared.value)
        texts = batch["text"].to_pylist()
        ends = np.cumsum([len(text or "") for text in texts])
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLAB_BYTES, "right")))
            found = Alignment(tokenizers.encode(texts[first:last]), tokenizers)
            n_links, text, pairs, times = _pair_counts(found, last - first, by_group)
            bounds = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
            yield {
                "doc_id": batch["doc_id"][first:last],
                "n_a": found.counts[0],
                "n_b": found.counts[1],
                "n_groups": found.n_groups(),
                "n_links": n_links,
                "groups": found.group_texts(),
                "pairs": pa.ListArray.from_arrays(bounds, pairs),
                "times": pa.ListArray.from_arrays(bounds, times),
            }
            first = last

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    return map_batches(docs.select("doc_id", "text"), align, schema)


def _pair_counts(found: Alignment, n: int, by_group: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of links of each of ``n`` texts; then text, id pair and number of links of each distinct pair."""
    n_links, kinds = np.zeros(n, np.int64), [len(d) for d in found.digits]
    keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for a, b, _ in found.links(by_group):
        text = found.text[a]
        n_links += np.bincount(text, minlength=n)
        more, counts = np.unique((text * kinds[0] + found.ids[0][a]) * kinds[1] + found.ids[1][b], return_counts=True)
        keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True) if len(keys) else (more, np.arange(len(more)))
        times = np.bincount(place, np.concatenate([times, counts]), len(keys)).astype(np.int64)
    first, second = np.divmod(keys, kinds[1])
    text, first = np.divmod(first, kinds[0])
    return n_links, text, first << 32 | second, times


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` (doc_id, pairs, times and others) with n_best and count_sum instead of pairs and times.

    An id pair's count is the number of links that have it in all rows.
    count_sum adds the counts of a row's links; n_best is how many of its
    links have the highest count that any pair with their second id has. The
    counts of the most frequent pairs are broadcast, a fixed number of them,
    and the others joined.
    """
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = _paired(aligned).groupBy("key").agg(F.sum("times").alias("n"))
    counts = saved(counts.withColumn("b", F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))), "link-counts")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = saved(counts.join(best, "b").select("key", "n", (F.col("n") == F.col("most")).alias("best")), "ranked-links")
    frequent = counts.orderBy(F.desc("n"), "key").limit(FREQUENT_PAIRS).toArrow().sort_by("key")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("key", "n", "best")))

    def look_up(batch: pa.RecordBatch):
        keys, n, best = shared.value
        bounds = np.concatenate([[0], np.cumsum(batch["pairs"].value_lengths().to_numpy(zero_copy_only=False))])
        pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
        at = np.minimum(np.searchsorted(keys, pairs), max(0, len(keys) - 1))
        known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
        sums = [np.concatenate([[0], np.cumsum(np.where(known, times * x[at], 0))]) if len(keys) else np.zeros(len(pairs) + 1, np.int64) for x in (n, best)]
        rest = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
        yield {
            "row": batch["row"],
            "count_sum": np.diff(sums[0][bounds]),
            "n_best": np.diff(sums[1][bounds]),
            "pairs": pa.ListArray.from_arrays(rest, pairs[~known]),
            "times": pa.ListArray.from_arrays(rest, times[~known]),
        }

    found = map_batches(aligned.select("row", "pairs", "times"), look_up, "row long, count_sum long, n_best long, pairs array<long>, times array<long>")
    found = saved(found, "counted-links")
    rare = _paired(found).join(counts, "key").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("rare_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("rare_best")
    )
    whole = aligned.drop("pairs", "times").join(found.drop("pairs", "times"), "row").join(rare, "row", "left")
    added = {"n_best": "rare_best", "count_sum": "rare_sum"}
    return whole.withColumns({c: F.col(c) + F.coalesce(r, F.lit(0)) for c, r in added.items()}).drop("row", *added.values())


def _paired(rows: DataFrame) -> DataFrame:
    """(row, key, times): one row for each element of pairs and times."""
    return rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("key"), "p.times")
