"""Connected components of links between numbered nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest of them. Both keep
    the components as they are and never hold more links than before, and
    the number of rounds grows with the logarithm of a component's size.
    """
    links = saved(_ordered(links.select("a", "b")), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _ordered(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = saved(_ordered(smaller), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without links of a node to itself."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a symmetric matrix of links."""
    every = np.arange(len(linked))
    root = every
    rows = np.flatnonzero(linked.any(axis=1))
    while len(rows):
        low = root.copy()
        low[rows] = np.minimum(root[rows], np.where(linked[rows], root, len(linked)).min(axis=1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    return root
