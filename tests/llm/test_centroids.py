"""Exact k-means against plain loops over whole numbers."""

import hashlib
import math
import os

import numpy as np

from agebook.llm import centroids
from agebook.sources.tables import Tables


def brute(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in kept[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))

    for _ in range(rounds):
        own = [place(v)[1] for _, v in kept]
        for n in range(len(middle)):
            mine = [v for (_, v), o in zip(kept, own) if o == n]
            if mine:
                middle[n] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [(i, *place(v)) for i, v in kept]
    inertia = [sum(d for _, d, n in found if n == k) for k in range(len(middle))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted((i, n, d, inertia[n], sum(inertia), digest[n]) for i, d, n in found)


def test_matches_loops(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_dir, folder)
        rows = [(r.vec_id, r.embedding) for r in Tables(spark, folder).embeddings.collect()]
        assert sorted(map(tuple, centroids.embedding_clusters(spark, folder).collect())) == brute(rows)


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (60, 64)) / 64.0
    vectors[20:40] = vectors[0]  # equal centroids and ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(100, None), (101, [0.5] * 63), (102, [0.5] * 63 + [None]), (103, [0.5] * 63 + [math.nan]), (104, [math.inf] * 64), (105, []), (7, rows[7][1]), (106, [30000.5] * 64)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    assert sorted(map(tuple, centroids.cluster(table).collect())) == brute(rows)
    assert sorted(map(tuple, centroids.cluster(table.where("vec_id in (3, 4, 100)")).collect())) == brute(rows[3:5])
    assert centroids.cluster(table.limit(0)).count() == centroids.cluster(table.where("vec_id = 100")).count() == 0
