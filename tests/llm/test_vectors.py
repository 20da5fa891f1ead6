"""Nearest vectors against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from agebook.llm import vectors


def brute(ids, x, asks, n):
    out = {}
    for i in np.flatnonzero(asks):
        score = (x * x[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:n]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def found_by(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_scores(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = table.toPandas()
    want = brute(rows["vec_id"].to_numpy(), vectors._matrix(rows["embedding"]), rows["vec_id"].to_numpy() % 20 == 0, 20)
    got = found_by(vectors.nearest(table, F.col("vec_id") % 20 == 0))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.93
    scores = {(q, i): s for q, v in want.items() for i, s in v}
    assert all(abs(s - scores[q, i]) < 1e-12 for q, v in got.items() for i, s in v if (q, i) in scores)


def test_ties_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 7)
    rng = np.random.default_rng(0)
    rows = [(k, [1.0, 2.0, 3.0], 0) for k in range(60)] + [(100 + k, (rng.normal(size=3) * 5).tolist(), 0) for k in range(30)]
    odd = [(200, None, 0), (201, [0.0] * 3, 0), (202, [1.0, None, 2.0], 0), (203, [float("nan"), 1.0, 1.0], 0), (204, [float("inf"), 1.0, 1.0], 0), (205, [1.0], 0), (5, [1.0, 2.0, 3.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    monkeypatch.setattr(vectors, "RECALL", 1.0)
    got = found_by(vectors.nearest(table, F.col("vec_id") % 20 == 0, n=8))
    assert got == brute(ids, x, ids % 20 == 0, 8)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert found_by(vectors.nearest(table, F.lit(True))) == {0: [(1, 0.5)], 1: [(0, 0.5)]}
    assert vectors.nearest(table.limit(0), F.lit(True)).count() == 0
