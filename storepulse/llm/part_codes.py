"""Short codes for vectors: each part is replaced by its nearest codebook entry, found with ball k-means.

Every vector is cut into equal parts and each part position has a codebook.
After the first assignment, an entry and the parts it holds are a ball. Twice
the ball's radius reaches the entries that could take a part away from it, its
neighbours. A part nearer to its entry than half the way to the nearest
neighbour lies in the ball's core and stays; any other lies in a ring between
two neighbours and is compared with those up to the ring only. Distances are
sums of whole squares, so all of this is exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import map_batches, saved, with_package
from storepulse.llm.vectors import matrix

SCALE = 256  # vector components are rounded down to multiples of 1 / SCALE
ROWS = 4096  # vectors assigned at once
CODED = "vec_id long, label string, units binary, code binary, error long"


def whole_units(vectors: pa.Array) -> np.ndarray:
    """Vectors in whole units of 1 / ``SCALE``; refuses those whose squared distances would not be exact."""
    units = np.floor(matrix(vectors) * SCALE)
    if units.size and np.abs(units).max() > 2**25 / np.sqrt(units.shape[1]):
        raise ValueError(f"vector components must stay below {2**25 / np.sqrt(units.shape[1]) / SCALE:.0f}")
    return units


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every part, by comparing it with all; ties go to the lower index."""
    return ((entries**2).sum(axis=1) - 2 * part @ entries.T).argmin(axis=1)


def reassigned(part: np.ndarray, entries: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The nearest entry of every part, starting from the entry that held it before."""
    between = ((entries[:, None] - entries) ** 2).sum(axis=2)
    np.fill_diagonal(between, -1)
    order = between.argsort(axis=1, kind="stable")
    between = np.take_along_axis(between, order, axis=1)
    reach = 4 * ((part - entries[held]) ** 2).sum(axis=1)
    radius = np.full(len(entries), -1.0)
    np.maximum.at(radius, held, reach)
    neighbours = (between <= radius[:, None]).sum(axis=1)
    result = held.copy()
    nearest = between[:, 1] if len(entries) > 1 else np.full(1, np.inf)
    for entry in np.flatnonzero(neighbours > 1):
        outside = np.flatnonzero((held == entry) & (reach >= nearest[entry]))
        if len(outside):
            ring = np.searchsorted(between[entry, : neighbours[entry]], reach[outside], "right")
            candidates = np.repeat(outside, ring)
            begins = np.cumsum(ring) - ring
            entry_of = order[entry, np.arange(len(candidates)) - np.repeat(begins, ring)]
            distance = ((part[candidates] - entries[entry_of]) ** 2).sum(axis=1)
            least = np.repeat(np.minimum.reduceat(distance, begins), ring)
            result[outside] = np.minimum.reduceat(np.where(distance == least, entry_of, len(entries)), begins)
    return result


def _coded(units: np.ndarray, books: np.ndarray, code: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers by vector and part, and each vector's summed squared distance; ``code`` holds the entries before."""
    parts = units.reshape(len(units), len(books), -1)
    found = np.empty(parts.shape[:2], np.uint8)
    error = np.zeros(len(units))
    for i, entries in enumerate(books):
        part = np.ascontiguousarray(parts[:, i])
        entry = nearest_entries(part, entries) if code is None else reassigned(part, entries, code[:, i].astype(np.int64))
        found[:, i] = entry
        error += ((part - entries[entry]) ** 2).sum(axis=1)
    return found, error.astype(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def part_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks by part, entry and component.

    The codebooks start as the parts of the vectors with the smallest ids. In
    each of ``rounds``, every part goes to its nearest entry and each entry
    moves to the mean of its parts, rounded down; unused entries stay. The rows
    returned are vec_id, label, code (an entry number, one byte, for each part)
    and error (the summed squared distances, in units). Vectors that are null
    or have a null or non-finite component are left out. All others must have
    one length, a multiple of ``parts``. Repeated rows count each; with fewer
    vectors than ``entries`` the codebooks are that much shorter, and without
    any they are empty.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").where(F.col("embedding").isNotNull() & ~bad)
    first = good.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()["embedding"]
    units = whole_units(first)
    books = units.reshape(len(units), parts, -1).swapaxes(0, 1) if len(units) else np.zeros((parts, 0, 1))
    if not len(units):
        return good.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books

    def start(batch: pa.RecordBatch):
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            units = whole_units(rows["embedding"])
            yield _result(rows, _binary(units.astype(np.int32)), *_coded(units, books, None))

    coded = saved(map_batches(good, start, CODED), "part-codes")
    for _ in range(rounds):
        books = _moved(coded, books)
        coded = saved(map_batches(coded, _again(books), CODED), "part-codes")
    return coded.drop("units"), books


def _again(books: np.ndarray):
    def assign(batch: pa.RecordBatch):
        for at in range(0, len(batch), ROWS):
            rows = batch.slice(at, ROWS)
            yield _result(rows, rows["units"], *_coded(_rows(rows["units"], np.int32).astype(np.float64), books, _rows(rows["code"], np.uint8)))

    return assign


def _result(rows: pa.RecordBatch, units: pa.Array, code: np.ndarray, error: np.ndarray) -> dict:
    return {"vec_id": rows["vec_id"], "label": rows["label"], "units": units, "code": _binary(code), "error": error}


def _moved(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down.

    Each task adds up its own vectors, so what is shuffled and returned has the
    size of the codebooks, not of the data.
    """
    parts, entries, width = books.shape
    slots = np.arange(parts) * entries

    def add(batches):
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            units, code = _rows(batch["units"], np.int32).reshape(len(batch), parts, width), _rows(batch["code"], np.uint8)
            slot = (code + slots).ravel()
            counts += np.bincount(slot, minlength=len(counts))
            for i in range(width):
                sums[:, i] += np.bincount(slot, units[:, :, i].ravel(), len(counts)).astype(np.int64)
        slot, component = np.divmod(np.arange(sums.size), width)
        yield pa.RecordBatch.from_pydict({"slot": slot, "component": component, "total": sums.ravel(), "n": counts[slot]})

    added = with_package(coded.select("units", "code")).mapInArrow(add, "slot long, component long, total long, n long")
    added = added.where("n > 0").groupBy("slot", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    slot, component, total, n = (added[c].to_numpy() for c in ("slot", "component", "total", "n"))
    moved = books.reshape(-1, width).copy()
    moved[slot, component] = total // n
    return moved.reshape(books.shape)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with label_error: the summed error of all rows with the same label; nulls count as one label."""
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    both = coded.alias("c").join(errors.alias("e"), F.col("c.label").eqNullSafe(F.col("e.label")))
    return both.select("c.*", "label_error")
