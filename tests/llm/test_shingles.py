"""The set join against comparing all pairs."""

import os
import random

import numpy as np
import pytest

from agebook.llm import shingles
from agebook.sources.tables import Tables


def brute(rows, words=4, percent=85):
    sets, group = [], list(range(len(rows)))
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append(set(zip(*(w[k:] for k in range(words)))) if len(w) >= words else {tuple(w)} if w else set())

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and top(i) != top(j):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    group[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(key, least.get(top(i), key))
    return sorted((key, len(sets[i]), least[top(i)]) for i, (key, _) in enumerate(rows))


def edited(rng, base, edits, words):
    out = list(base)
    for _ in range(edits):
        out[rng.randrange(len(out))] = rng.choice(words)
    return " ".join(out)


def families(seed):
    """Made-up texts: families of edited copies around the threshold, passages shared by many, short texts."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for size in (2, 3, 8, 30, 90):
        base = [rng.choice(words) for _ in range(rng.randint(40, 120))]
        texts += [edited(rng, base, rng.randint(0, 4), words) for _ in range(size)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts += [passage + " " + " ".join(rng.choice(words) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 5))) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def found(spark, rows, **more):
    table = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, id string")
    return sorted(map(tuple, shingles.shingle_groups(table, **more).collect()))


def test_matches_all_pairs(spark):
    rows = families(1)
    assert found(spark, rows) == brute(rows)
    assert found(spark, rows, words=2, percent=60) == brute(rows, 2, 60)


@pytest.mark.parametrize("crowd", [40, 1 << 20])
def test_large_families_are_dealt_out(spark, monkeypatch, crowd):
    for name, value in (("HELD", 900), ("LEADERS", 2), ("PAIRED", 3), ("CROWD", crowd), ("ANSWERED", 2)):
        monkeypatch.setattr(shingles, name, value)
    rows = families(2)
    assert found(spark, rows) == brute(rows)


def test_matches_all_pairs_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r.doc_id, r.text) for r in Tables(spark, folder).documents.collect()]
    assert sorted(map(tuple, shingles.document_shingle_groups(spark, folder).collect())) == brute(rows)


def test_odd_documents(spark):
    long = " ".join(f"v{k % 90000}" for k in range(200_000))
    rows = [(5, None), (3, ""), (9, " \t"), (7, "one two"), (2, "ONE\ntwo"), (6, "two one"), (8, "é É ü"), (1, "É É ü"), (4, long), (4, long), (10, long + " end")]
    assert found(spark, rows) == brute(rows)
    table = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (None, "x")], "doc_id long, text string")
    assert sorted(map(tuple, shingles.shingle_groups(table).collect()), key=str) == [(3, 2, 3), (None, 1, None), (None, 2, 3)]
    assert shingles.shingle_groups(table.limit(0)).count() == 0


def test_family_answers():
    rng = np.random.default_rng(5)
    base = rng.choice(5000, 100, replace=False)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:100 - (c := rng.integers(0, 15))], rng.integers(0, 5000, c)])) for _ in range(80)]
    a, b = shingles.links_of_family(np.arange(80), sets)
    assert len(a) < 80
    group = list(range(80))
    for x, y in zip(a, b):
        group = [group[x] if g == group[y] else g for g in group]
    want = list(range(80))
    for i in range(80):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                want = [want[i] if g == want[j] else g for g in want]
    assert all((group[i] == group[j]) == (want[i] == want[j]) for i in range(80) for j in range(i))
