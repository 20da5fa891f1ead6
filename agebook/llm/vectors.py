"""Nearest vectors by largest inner product, from balanced posting lists.

Centroids fitted on a bounded sample are searched through an in-memory
neighbour graph. A vector near a border is written to several lists, and a
query reads the lists whose distance is within a ratio of its nearest one. The
ratio is the smallest that finds enough true neighbours within the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.storage import stored
from agebook.sources.tables import Tables

#: Vectors that centroids and the ratio are fitted on, and of these the ones that serve as queries.
SAMPLE, TRIALS = 20_000, 400

#: Share of true neighbours to be found within the sample.
RECALL = 0.98

#: Lists of a vector at most, and how much further than the nearest they may be.
COPIES, BORDER = 2, 1.03

#: Vectors in a block; longer lists are dealt out over several.
BLOCK = 4096

LINKS, AT_ONCE = 16, 2048


class Centroids:
    """Centres with links to near ones, searched best first for many points at once."""

    def __init__(self, centres: np.ndarray):
        self.centres, self.norms = centres, (centres**2).sum(axis=1)
        far = self.norms[:, None] + self.norms - 2 * centres @ centres.T
        np.fill_diagonal(far, np.inf)
        k = min(LINKS, len(centres) - 1)
        near = np.argsort(far, axis=1)[:, :k]
        ring = (np.arange(len(centres))[:, None] + [1, max(1, len(centres) // 3)]) % len(centres)  # so that all can be reached
        self.links = np.hstack([near, ring])

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centres of each point, nearest first, and their distances."""
        n, k = len(points), len(self.centres)
        width = min(width, k)
        far = np.full((n, k), np.inf)
        done, rows = np.zeros((n, k), bool), np.arange(n)[:, None]
        size = (points**2).sum(axis=1)[:, None]
        new = np.broadcast_to(np.unique(np.linspace(0, k - 1, min(k, LINKS)).astype(int)), (n, min(k, LINKS)))
        while True:
            far[rows, new] = size + self.norms[new] - 2 * np.einsum("nd,nkd->nk", points, self.centres[new])
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            waits = np.where(done[rows, best] | np.isinf(far[rows, best]), np.inf, far[rows, best])
            step = np.argsort(waits, axis=1)[:, :4]
            open_ = np.isfinite(np.take_along_axis(waits, step, axis=1))
            if not open_.any():
                break
            chosen = np.take_along_axis(best, step, axis=1)
            done[np.broadcast_to(rows, chosen.shape)[open_], chosen[open_]] = True
            new = self.links[chosen].reshape(n, -1)
        found = np.take_along_axis(best, np.argsort(far[rows, best], axis=1), axis=1)
        return found, np.sqrt(np.maximum(far[rows, found], 0))


def _balanced_centres(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means in which a centre that has more than its share seems further away."""
    rng = np.random.default_rng(0)
    centres, load = points[rng.choice(len(points), k, replace=False)], np.zeros(k)
    for _ in range(rounds):
        far = (centres**2).sum(axis=1) - 2 * points @ centres.T
        scale = far.std() + 1e-9
        own = (far + scale * load).argmin(axis=1)
        counts = np.bincount(own, minlength=k)
        load += 0.1 * (counts * k / len(points) - 1).clip(-1, 3)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class PostingIndex:
    """Which lists a vector belongs to and which ones a query reads.

    Vectors get one more dimension that makes them all equally long, so that
    the largest inner product is the smallest distance.
    """

    def __init__(self, sample: np.ndarray, longest: float, lists: int, neighbours: int):
        self.longest = longest
        points = self.lifted(sample)
        self.centroids = Centroids(_balanced_centres(points, min(lists, len(points))))
        tries = np.random.default_rng(1).choice(len(sample), min(TRIALS, len(sample)), replace=False)
        queries = np.hstack([sample[tries], np.zeros((len(tries), 1))])
        score = sample[tries] @ sample.T
        score[np.arange(len(tries)), tries] = -np.inf
        true = np.argsort(-score, axis=1)[:, :neighbours]
        k = len(self.centroids.centres)
        far = np.sqrt(np.maximum((queries**2).sum(axis=1)[:, None] + self.centroids.norms - 2 * queries @ self.centroids.centres.T, 0))
        homes = self.homes(points[true.ravel()])
        need = np.where(homes >= 0, far[np.repeat(np.arange(len(tries)), true.shape[1])[:, None], homes], np.inf).min(axis=1)
        self.usual = float(np.median(far.min(axis=1)))
        least = np.maximum(far.min(axis=1), self.usual) + 1e-12
        ratio = need / np.repeat(least, true.shape[1])
        self.ratio = float(np.quantile(ratio, RECALL)) + 1e-9 if len(ratio) else 1.0
        self.width = min(k, int(1.2 * (far <= self.ratio * least[:, None]).sum(axis=1).max(initial=1)) + 1)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([vectors, np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))[:, None]])

    def homes(self, points: np.ndarray) -> np.ndarray:
        """The lists of each lifted vector, -1 where it has fewer than ``COPIES``."""
        out = np.full((len(points), COPIES), -1)
        for k in range(0, len(points), AT_ONCE):
            found, far = self.centroids.search(points[k:k + AT_ONCE], 8)
            found, far = found[:, :COPIES], far[:, :COPIES]
            out[k:k + AT_ONCE, : found.shape[1]] = np.where(far <= BORDER * far[:, :1] + 1e-12, found, -1)
        return out

    def reads(self, queries: np.ndarray) -> np.ndarray:
        """The lists that each query reads, -1 for none.

        A query that is itself a centre has no distance to measure by, so the
        usual one is the least that counts.
        """
        found, far = self.centroids.search(np.hstack([queries, np.zeros((len(queries), 1))]), self.width)
        return np.where(far <= self.ratio * (np.maximum(far[:, :1], self.usual) + 1e-12), found, -1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 1))


def nearest(vectors: DataFrame, asks: Column, n: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``n`` vectors with the largest inner product for each row where ``asks`` holds.

    Returns query_id, rank (from 1), vec_id and score; equal scores are ranked
    by smaller vec_id; a query is no neighbour of its own. Vectors that are
    null, zero, of another length than most, or hold null or non-finite
    numbers take no part. Rows that repeat an id and its vector count once;
    other columns are not read.
    """
    v = F.col(vector).cast("array<double>")
    whole = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).alias("vec_id"), v.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("size")
    whole = whole.where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).select("*", size).where("size > 0")
    lengths = whole.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.max("size").alias("longest"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    if most is None:
        return whole.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    whole = stored(whole.where(F.size("vector") == most["length"]).select("vec_id", "vector", "asks"), "vectors")
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = whole.where(place * most["n"] < SAMPLE).select("vec_id", "vector").toPandas().sort_values("vec_id")
    lists = max(1, int(np.sqrt(most["n"]) / 2))
    index = vectors.sparkSession.sparkContext.broadcast(PostingIndex(_matrix(sample["vector"]), most["longest"], min(lists, SAMPLE // 8), n))

    def posted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            homes = index.value.homes(index.value.lifted(_matrix(rows["vector"])))
            row, copy = np.nonzero(homes >= 0)
            yield pd.DataFrame({"list": homes[row, copy], "vec_id": rows["vec_id"].to_numpy()[row], "vector": rows["vector"].to_numpy()[row]})

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), AT_ONCE):
                part = rows.iloc[k:k + AT_ONCE]
                lists = index.value.reads(_matrix(part["vector"]))
                row, at = np.nonzero(lists >= 0)
                yield pd.DataFrame({"list": lists[row, at], "query_id": part["vec_id"].to_numpy()[row], "query": part["vector"].to_numpy()[row]})

    def compared(_: tuple, queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id")
        ids, x, out = own["vec_id"].to_numpy(), _matrix(own["vector"]), []
        for k in range(0, len(queries) if len(ids) else 0, 512):
            part = queries.iloc[k:k + 512]
            q = _matrix(part["query"])
            rough = q @ x.T
            rough[part["query_id"].to_numpy()[:, None] == ids] = -np.inf
            least = np.partition(rough, -min(n, len(ids)), axis=1)[:, -min(n, len(ids))]
            for query, vector_, scores, low in zip(part["query_id"], q, rough, least - 1e-9 * (1 + np.abs(least))):
                at = np.flatnonzero((scores >= low) & (scores > -np.inf))
                exact = (x[at] * vector_).sum(axis=1)  # alike for equal vectors, which a matrix product need not be
                first = np.argsort(-exact, kind="stable")[:n]
                out.append((query, [{"far": -s, "vec_id": i} for s, i in zip(exact[first].tolist(), ids[at[first]].tolist())]))
        return pd.DataFrame(out, columns=["query_id", "found"])

    lists_of = stored(whole.select("vec_id", "vector").mapInPandas(posted, "list int, vec_id long, vector array<double>"), "postings")
    blocks = stored(lists_of.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")  # a row for each list
    owned = lists_of.join(F.broadcast(blocks), "list").select("list", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "vector")
    queries = whole.where("asks").select("vec_id", "vector").mapInPandas(asked, "list int, query_id long, query array<double>")
    queries = queries.join(F.broadcast(blocks), "list").select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "query_id", "query")
    found = queries.groupBy("list", "block").cogroup(owned.groupBy("list", "block")).applyInPandas(compared, "query_id long, found array<struct<far: double, vec_id: long>>")
    best = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    # a vector of several lists is found as often; once sorted, its repeats follow each other
    new = F.expr("filter(found, (x, k) -> k = 0 or x.vec_id <> found[k - 1].vec_id)")
    ranked = best.select("query_id", F.slice(new, 1, n).alias("found")).select("query_id", F.posexplode("found").alias("rank", "found"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(Tables(spark, folder).embeddings, F.col("vec_id") % 20 == 0)
