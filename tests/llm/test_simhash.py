"""SimHash groups against comparing all pairs."""

import random

import numpy as np
import xxhash

from agebook.llm import simhash
from agebook.llm.components import connected


def brute_groups(prints, keys, bits):
    group = list(range(len(prints)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= bits:
                group[top(i)] = top(j)
    least = {}
    for i, k in enumerate(keys):
        least[top(i)] = min(k, least.get(top(i), k))
    return {k: least[top(i)] for i, k in enumerate(keys)}


def test_fingerprint_bits():
    text = "The cat  SAT\non the mat"
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in ("the cat sat on", "cat sat on the", "sat on the mat")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.text_fingerprint(text) == want
    assert simhash.text_fingerprint("a B") == xxhash.xxh64_intdigest("a b", seed=42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = [rng.getrandbits(64) for _ in range(150)] + [0, 15, 31]
    for c in centres:
        at = c
        for _ in range(25):  # chains whose ends differ in many bits
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.append(at)
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    links = connected(simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long")))
    root = {r.node: r.root for r in links.collect()}
    assert {p: root.get(p, p) for p in prints} == brute_groups(prints, prints, 4)


def test_crowded_values_meet_in_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 5)
    rng = random.Random(4)
    prints = sorted({rng.getrandbits(9) | rng.choice([0, 7 << 60]) for _ in range(300)})
    prints = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    root = {r.node: r.root for r in connected(simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))).collect()}
    assert {p: root.get(p, p) for p in prints} == brute_groups(prints, prints, 4)


def test_odd_documents(spark):
    rows = [(5, None, 1), (3, "", 1), (9, " \t", 1), (7, "one two three four five", 2), (2, "One two three four\nfive", 2), (4, "w " * 200000, 3), (4, "w " * 200000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(k, c) for k, _, c in got} == {(5, 3), (3, 3), (9, 3), (7, 2), (2, 2), (4, 4)}
    assert {f for k, f, _ in got if k == 5} == {"0" * 16}
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 400)] + [(1000, 1001)], "a long, b long")
    root = {r.node: r.root for r in connected(links).collect()}
    assert root == {**{k: 0 for k in range(401)}, 1000: 1000, 1001: 1000}


def test_thresholds_meet_the_sum():
    near = np.random.default_rng(0).integers(0, 50, (4, 5, 30)).cumsum(axis=1)
    got = simhash.thresholds(near, np.array([1, 17, 137, 697, 2517]), 1)
    assert (got.sum(axis=0) == 1).all() and got.min() >= -1


def test_one_row_stays_of_copies_with_repeated_or_no_keys(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "red green blue white black grey"),
            (None, "red green blue white black grey"), (1, "sun moon stars sky cloud rain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text in rows})
