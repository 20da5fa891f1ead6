"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agebook.llm.storage import stored


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(node, smallest node of its component)`` for links held in one task."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        then = root.copy()
        np.minimum.at(then, root[x], low)
        np.minimum.at(then, root[y], low)
        while (jump := then[then]).tolist() != then.tolist():
            then = jump
        if np.array_equal(then, root):
            break
        root = then
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, root being the smallest node reachable.

    Each round hangs a node's larger neighbours (large star), then its smaller
    ones (small star), on its smallest neighbour. The number of rounds grows
    with the logarithm of the longest chain. Rounds are written to the shared
    folder; neighbourhoods are never gathered, only their minimum is.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = stored(joined.select("b", "m").where("b != m").union(least).toDF("a", "b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
