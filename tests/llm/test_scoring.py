"""The trigram model against counting by hand."""

import math
from collections import Counter
from pathlib import Path

import numpy as np

from agebook.llm import scoring
from agebook.llm.trie import EliasFano, Trie, build
from agebook.session import checkpoint_dir


def test_elias_fano_returns_what_was_put_in():
    rng = np.random.default_rng(0)
    for top, n in ((5, 40), (10_000, 50), (10**7, 1000), (0, 3)):
        values = np.sort(rng.integers(0, top + 1, n))
        assert (EliasFano(*EliasFano.encode(values))[np.arange(n)] == values).all()


def test_probabilities_of_each_context_add_up_to_one():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 6, 3000) ** 2 // 6
    words, text, counts = np.unique(text, return_inverse=True, return_counts=True)
    levels = []
    for n in (2, 3):
        grams, seen = np.unique(np.stack([text[k:len(text) - n + 1 + k] for k in range(n)], axis=1), axis=0, return_counts=True)
        levels.append((grams[seen > 1], seen[seen > 1]))
    trie = Trie(build(words.astype(np.uint64), counts, levels, 0.01, len(text), 0.5))
    own = np.log10(0.99 * counts / len(text))
    for a in range(len(words)):
        for b in range(len(words)):
            total = 0.01 * 10 ** trie.search(np.array([a, b, -1]), np.array([True, False, False]))[0][2]
            for c in range(len(words)):
                log, found = trie.search(np.array([a, b, c]), np.array([True, False, False]))
                total += 10 ** (log[2] + (0 if found[2] else own[c]))
            assert abs(total - 1) < 0.03


def test_scores_match_counting(spark, monkeypatch):
    monkeypatch.setattr(scoring, "WORD_SHARE", 0.02)
    monkeypatch.setattr(scoring, "PART_TOKENS", 50)
    rng = np.random.default_rng(2)
    texts = [" ".join(f"W{int(w)}" for w in rng.zipf(1.6, rng.integers(0, 40))) for _ in range(120)] + [None, "", "new\x0bwords w1", "w1 " * 3000]
    docs = spark.createDataFrame([(k, t, 0.5, k % 3 > 0) for k, t in enumerate(texts)], "doc_id long, text string, score double, n boolean").repartition(5)
    rows = {r.doc_id: r for r in scoring.score_texts(docs, docs["n"]).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k % 3 for w in t)
    total = sum(counts.values())
    for k, t in enumerate(tokens):
        r = rows[k]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learnt) == (len(t), sum(w in counts for w in t), total, k % 3 > 0)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), rel_tol=1e-9)
        assert r.score < 0
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_pairs_and_triples_of_rare_words_count(spark, monkeypatch):
    monkeypatch.setattr(scoring, "WORD_SHARE", 0.02)
    monkeypatch.setattr(scoring, "PART_TOKENS", 500)
    rng = np.random.default_rng(3)
    tokens = [[*(f"w{int(w)}" for w in rng.zipf(1.5, 20)), *(["rare", "words", "meet"] if k < 3 else []), None] for k in range(150)]
    docs = spark.createDataFrame([(k, " ".join(t[:-1])) for k, t in enumerate(tokens)], "doc_id long, text string").repartition(4)
    learnt = [t for k, t in enumerate(tokens) if k % 5 != 1]
    counts = [Counter(tuple(t[i:i + n]) for t in learnt for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, once = sum(counts[0].values()), sum(n == 1 for n in counts[0].values())
    unseen = min(0.5, once / (total + 1))
    kept = [counts[0], *({g: n for g, n in c.items() if n > 1} for c in counts[1:])]
    taken = Counter()
    for grams in kept[1:]:
        for gram, n in grams.items():
            taken[gram[:-1]] += n - 0.5

    def chance(gram):
        if len(gram) == 1:
            return (1 - unseen) * counts[0][gram] / total if gram in counts[0] else unseen
        seen, context = kept[len(gram) - 1].get(gram, 0), kept[len(gram) - 2].get(gram[:-1], 0)
        left = 1 - taken[gram[:-1]] / context if context else 1
        return (seen - 0.5 if seen else 0) / max(context, 1) + max(left, 1e-9) * chance(gram[1:])

    for r in scoring.score_texts(docs, docs["doc_id"] % 5 != 1).collect():
        t = tokens[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(chance(tuple(t[max(0, i - 2):i + 1]))) for i in range(len(t))), rel_tol=1e-9)


def test_nothing_learnt(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = scoring.score_texts(docs, docs["doc_id"] > 5).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert scoring.score_texts(docs.limit(0), docs["doc_id"] > 5).count() == 0


def test_only_the_scores_stay_on_disk(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    docs = spark.range(200).selectExpr("id doc_id", "concat_ws(' ', 'some words', id % 7, id % 5, 'come again') text")
    before = set(folder.glob("*/_SUCCESS"))
    scores = scoring.score_texts(docs, docs["doc_id"] % 5 != 1)
    assert {p.parent.name.split("-")[0] for p in set(folder.glob("*/_SUCCESS")) - before} == {"scored"}
    assert scores.count() == 200
