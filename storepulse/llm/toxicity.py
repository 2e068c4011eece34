"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram a text holds counts once. Its feature is scaled by the naive
Bayes log-count ratio: how much more often toxic than other training texts
hold it. N-grams that chance could have spread so are left out, and a logistic
regression is fitted on the scaled features of the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import map_batches

SIZES = (4, 6)
BUCKET_BITS = 20
MAX_SAMPLE = 2000  # labelled texts of either class that the classifier is fitted on
SMOOTHING = 0.5
MIN_SURPRISE = 16  # log-likelihood statistic of an n-gram's counts; below it chance explains them, and it would add noise in long texts
STEPS = 100
SHRINKAGE = 1e-4
_seen = np.zeros(1 << BUCKET_BITS, np.int64)


def ngram_buckets(text: str) -> np.ndarray:
    """The distinct hash buckets of the character n-grams of a whole text, in lower case and with a space at both ends."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    found = []
    for size in SIZES:
        if len(letters) >= size:
            n = len(letters) - size + 1
            codes = np.full(n, size, np.uint32)
            for i in range(size):
                codes *= np.uint32(0x01000193)
                codes ^= letters[i : i + n]
            found.append((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    buckets = np.concatenate(found) if found else np.zeros(0, np.uint32)
    order = np.arange(len(buckets))
    _seen[buckets] = order
    return buckets[_seen[buckets] == order]


def fit(samples: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by bucket, and an intercept, for texts given by their distinct buckets."""
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not len(toxic) or toxic.all() or not toxic.any():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return weights, math.log(share / (1 - share))
    counts = np.zeros((2, len(weights)))
    for buckets, row in zip(samples, toxic.astype(int)):
        counts[row, buckets] += 1
    texts = np.array([[(~toxic).sum()], [toxic.sum()]])
    expected = counts.sum(axis=0) * texts / len(toxic)
    surprise = 2 * (counts * np.log(np.maximum(counts, 1) / np.where(expected > 0, expected, 1))).sum(axis=0)
    telling = surprise >= MIN_SURPRISE
    shares = (counts[:, telling] + SMOOTHING) / (texts + 2 * SMOOTHING)
    ratio = np.log(shares[1] / shares[0])

    found = [buckets[telling[buckets]] for buckets in samples]
    owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
    held = np.searchsorted(np.flatnonzero(telling), np.concatenate(found))
    damped = np.array([_damping(len(x)) for x in samples])
    weight, bias = np.ones(len(ratio)), 0.0
    speed, size = np.zeros(len(weight) + 1), np.full(len(weight) + 1, 1e-12)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for step in range(1, STEPS + 1):
        z = np.bincount(owner, (ratio * weight)[held], len(samples)) * damped + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) * share
        slope = np.append(np.bincount(held, (error * damped)[owner], len(weight)) * ratio + SHRINKAGE * weight, error.sum())
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        change = 0.1 * speed / (1 - 0.9**step) / np.sqrt(size / (1 - 0.99**step))
        weight, bias = weight - change[:-1], bias - change[-1]
    weights[telling] = ratio * weight
    return weights, bias


def _damping(size: int) -> float:
    """What the summed weights of a text with ``size`` distinct buckets are multiplied by: long texts hold more n-grams by chance."""
    return max(1, size) ** -0.25


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept learned from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    Takes at most ``MAX_SAMPLE`` labelled texts of either class, always the
    same ones. Labels that are null or belong to no document are left out.
    """
    by_chance = F.xxhash64("doc_id")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL").distinct()
    either = [known.where(F.col("toxic") == x).orderBy(by_chance, "doc_id").limit(MAX_SAMPLE) for x in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(either[0].unionAll(either[1])), "doc_id").select("toxic", "text")

    def buckets(batch: pa.RecordBatch):
        for first in range(0, len(batch), 64):
            part = batch.slice(first, 64)
            found = [ngram_buckets(text or "").astype(np.int32) for text in part["text"].to_pylist()]
            yield {"toxic": part["toxic"], "buckets": pa.array(found, pa.list_(pa.int32()))}

    sample = map_batches(chosen, buckets, "toxic int, buckets array<int>").toArrow()
    held = sample["buckets"].combine_chunks()
    held = held if isinstance(held, pa.Array) else pa.concat_arrays(held.chunks)
    return fit([np.asarray(x.values) for x in held], np.asarray(sample["toxic"]) == 1)


def scores(texts: list[str | None], model: tuple[np.ndarray, float]) -> np.ndarray:
    """How likely each whole text is toxic, from 0 to 1; null counts as empty."""
    weight, bias = model
    found = [ngram_buckets(text or "") for text in texts]
    z = np.array([weight[x].sum(dtype=np.float64) * _damping(len(x)) + bias for x in found])
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text); ``predicted`` is 1 from ``threshold`` on.

    Null and empty texts get the score of a text without n-grams. Repeated
    rows are kept; other columns are not read.
    """

    def rate(batch: pa.RecordBatch):
        score = scores(batch["text"].to_pylist(), model)
        yield {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_batches(docs.select("doc_id", "text"), rate, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""

    def keep(batch: pa.RecordBatch):
        kept = batch.filter(pa.array(scores(batch["text"].to_pylist(), model) < threshold))
        yield dict(zip(kept.schema.names, kept.columns))

    return map_batches(docs, keep, docs.schema)
