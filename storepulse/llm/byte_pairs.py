"""Byte-pair encoding and decoding of whole texts as a tree reduction.

A text is halved until its parts are short; parts are encoded on their own
and neighbours are joined on the way up. Only the tokens around a seam can be
wrong. The split pattern always breaks between a character and a following
white space, and never looks back, so tokens before the last such break in
the left part and after the first one in the right part are final; what lies
between is encoded again. The window grows until it holds such breaks, at
most to both whole parts.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import map_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
_BREAK = re.compile(r"\S(?=[ \t\n\r\f\v])")
_made: dict[bytes, BytePairs] = {}


class BytePairs:
    """Encodes and decodes with one vocabulary; ``ranks`` is the content of a .tiktoken file."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.leaf = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})
        self.sizes = np.zeros(max(pairs.values()) + 1, np.int64)
        for token, rank in pairs.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``, as if it had been encoded in one go."""
        return self._encoded(text, 0, len(text))

    def _encoded(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= LEAF_CHARS:
            return np.array(self.leaf.encode_ordinary(text[start:end]), np.uint32)
        seam = (start + end) // 2
        left, right = self._encoded(text, start, seam), self._encoded(text, seam, end)
        a, b = _last_break(text, start, seam), _first_break(text, seam, end)
        between = np.array(self.leaf.encode_ordinary(text[a:b]), np.uint32)
        return np.concatenate([self._without_end(left, text[a:seam]), between, self._without_end(right[::-1], text[seam:b])[::-1]])

    def _without_end(self, ids: np.ndarray, ending: str) -> np.ndarray:
        """``ids`` without the tokens that spell ``ending``, looking at as few of them as that takes."""
        size, look = len(ending.encode()), 64
        while size:
            sums = np.cumsum(self.sizes[ids[-look:][::-1]])
            if sums[-1] >= size:
                return ids[: len(ids) - int(np.searchsorted(sums, size)) - 1]
            look *= 8
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` spell, halves decoded and concatenated up the tree."""
        if len(ids) <= LEAF_CHARS:
            return self.leaf.decode_bytes(ids.tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


def _last_break(text: str, start: int, seam: int) -> int:
    """Where the last break before ``seam`` lies, or ``start``; its white space must be inside the part."""
    look = 64
    while True:
        low = max(start, seam - look)
        found = [m.end() for m in _BREAK.finditer(text, low, seam)]
        if found or low == start:
            return found[-1] if found else start
        look *= 8


def _first_break(text: str, seam: int, end: int) -> int:
    found = _BREAK.search(text, seam, end)
    return found.end() if found else end


def tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` the bytes they spell. Texts are encoded whole and without
    special tokens; null counts as empty and gives no tokens. Repeated rows
    are kept, other columns aren't read. ``ranks`` (under a few MB for any
    public vocabulary) travels with the job to its workers.
    """

    def encode(batch: pa.RecordBatch):
        pairs = _made.get(ranks) or _made.setdefault(ranks, BytePairs(ranks))
        for first in range(0, len(batch), 256):
            part = batch.slice(first, 256)
            ids = [pairs.encode(text or "") for text in part["text"].to_pylist()]
            yield {
                "doc_id": part["doc_id"],
                "n_tokens": [len(x) for x in ids],
                "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                "decoded": pa.array([pairs.decode(x) for x in ids], pa.binary()),
            }

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, n_tokens long, ids binary, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """The rows of :func:`tokens` with SHA-256 digests instead of ids and bytes."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
