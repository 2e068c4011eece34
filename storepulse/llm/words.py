"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space and the control characters from
tab to carriage return; A-Z count as a-z. Every operator that compares or
counts words uses these hashes, so a word has one identity everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 16  # texts hashed together; temporary arrays take about 30 times this

_FACTOR = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240501)
_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z as a-z
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_room = [np.zeros(1, np.uint64)] * 2  # reused from slab to slab: fresh memory costs more than the arithmetic


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
            steps = np.full(max(n, SLAB_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
        _room[:] = np.zeros(len(steps) + 1, np.uint64), np.zeros(len(steps) + 1, np.uint64)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in one array, and where each begins and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def word_slabs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text's index, the hashes of all words, and where each text's words begin and end."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLAB_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, *_hashes(data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def _hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash is the sum of its letters' values times powers of a factor, read off one running sum."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    word = _IN_WORD[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = at[(at > 0) & (at < n)]
    begins[edge] = word[edge]
    ends[edge - 1] = word[edge - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _grown(n)
    values, sums = _room[0][:n], _room[1][: n + 1]
    np.take(_VALUES, data, out=values, mode="clip")
    np.multiply(values, up[:n], out=values)
    np.cumsum(values, out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))
    return hashes, np.searchsorted(begins, at)
