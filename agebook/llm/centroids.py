"""K-means over whole-number vectors, exact to the last unit.

The nearest centroid is found by a tournament of bisectors: for two centroids
the points nearer to one of them lie on one side of a plane, so a vector's
dot product with the plane's normal, held against a threshold, tells the
loser. k - 1 such tests leave the nearest centroid; on the plane itself the
smaller number wins. All arithmetic is in whole numbers, so results do not
depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.storage import stored
from agebook.sources.tables import Tables

CLUSTERS, ROUNDS, COMPONENTS, SCALE = 16, 3, 64, 64

#: Whole components up to this size keep every squared distance within 64 bits.
MOST = 1 << 27


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds for all pairs: ``x`` is nearer to b than to a if ``normals[a, b] @ x > limits[a, b]``."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None]


def nearest(vectors: np.ndarray, normals: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid, the smaller one of equals."""
    best = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(limits)):
        side = np.einsum("ij,ij->i", normals[best, rival], vectors) - limits[best, rival]
        best[side > 0] = rival
    return best


def whole_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and the whole-number ``v`` of each usable vector.

    A usable one has ``COMPONENTS`` components, none null, NaN or infinite.
    """
    x = F.col(vector).cast("array<double>")
    fit = (F.size(x) == COMPONENTS) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * SCALE))
    inside = F.forall(x, lambda c: F.abs(c) * SCALE < MOST)
    return rows.where(fit).select(key, F.when(inside, whole).otherwise(F.raise_error(F.lit(f"a vector has components of {MOST // SCALE} or more"))).alias("v"))


def first_centroids(vectors: DataFrame, key: str, k: int, salt: str = "1") -> np.ndarray:
    """The ``k`` vectors whose salted keys have the smallest SHA-256."""
    place = F.sha2(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")), 256)
    rows = vectors.orderBy(place.asc_nulls_last(), "v").limit(k).collect()
    return np.array([r["v"] for r in rows], np.int64).reshape(len(rows), COMPONENTS)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster keeps its centroid."""
    planes = bisectors(centroids)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for rows in batches:
            x = np.array(rows["v"].tolist(), np.int64).reshape(-1, COMPONENTS)
            own = nearest(x, *planes)
            count += np.bincount(own, minlength=len(count))
            np.add.at(total, own, x)
        own, place = np.nonzero(np.repeat(count[:, None], COMPONENTS, axis=1))
        yield pd.DataFrame({"cluster": own, "place": place, "n": count[own], "total": total[own, place]})

    parts = vectors.select("v").mapInPandas(sums, "cluster int, place int, n long, total long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def cluster(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """One row per usable vector: its ``cluster``, squared ``distance``, the cluster's and the whole inertia, and a digest of the centroid.

    Vectors that are null, of another length, or hold null, NaN or infinite
    components take no part. Fewer than ``k`` vectors make fewer clusters; an
    empty table gives no rows. Repeated rows count each time. Other columns
    are not read. Components of about two million or more raise an error, as
    their distances would not fit a long.
    """
    vectors = stored(whole_vectors(rows, key, vector), "whole-vectors")
    centroids = reduce(lambda c, _: _moved(vectors, c), range(rounds), first_centroids(vectors, key, k))
    planes = bisectors(centroids)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            x = np.array(part["v"].tolist(), np.int64).reshape(-1, COMPONENTS)
            own = nearest(x, *planes)
            yield pd.DataFrame({key: part[key], "cluster": own.astype(np.int32), "distance": ((x - centroids[own]) ** 2).sum(axis=1)})

    kind = vectors.schema[key].dataType.simpleString()
    found = stored(vectors.mapInPandas(placed, f"`{key}` {kind}, cluster int, distance long"), "clustered")
    digests = [(n, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(centroids.tolist())]
    named = rows.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = rows.sparkSession.createDataFrame([(r[0], r[1], sum(s[1] for s in sums)) for r in sums], "cluster int, cluster_inertia long, inertia long")
    return found.join(F.broadcast(named.join(inertia, "cluster")), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster(Tables(spark, folder).embeddings)
