"""Toxicity scores from weak supervision.

Voters are words (lexicon) and word beginnings (patterns) that labelled texts
tie to toxicity. A generative label model, fitted by expectation maximisation,
estimates how accurate each voter is, and the given label too, and which voters
repeat each other: they form a tree along their strongest correlations. A
linear classifier is then trained on the posterior labels, so that a score
needs only the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.sampling import fold, per_label
from agebook.sources.tables import Tables

#: Labelled texts of each label that the models are fitted on.
SAMPLE = 4000

#: Letters of a word's beginning that may be a pattern.
PATTERNS = (3, 4, 5)

#: Texts that must hold a feature, voters at most, features of the classifier at most.
LEAST_TEXTS, VOTERS, FEATURES = 3, 120, 3000

FOLDS, HELD_OUT = 5, 0

WORD = re.compile(r"\w+")


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _features(words: set[str]) -> set[str]:
    """Words as they are, word beginnings with a star."""
    return words.union(*({w[:k] + "*" for w in words if len(w) > k} for k in PATTERNS))


def _presence(texts: list[np.ndarray], features: np.ndarray, total: int) -> np.ndarray:
    """Which of some features each text has. ``texts``: the feature numbers of each, below ``total``."""
    place = np.full(total, -1)
    place[features] = np.arange(len(features))
    out = np.zeros((len(texts), len(features)), np.float32)
    for row, found in enumerate(texts):
        at = place[found]
        out[row, at[at >= 0]] = 1
    return out


def label_posteriors(votes: np.ndarray, given: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The chance that each text is toxic, given its votes (rows of 0 and 1) and the label someone gave it.

    A voter that finds nothing abstains, which counts by how often it abstains
    on texts of each class. Within a class each voter depends on one other voter
    at most, along a maximum spanning tree of their conditional mutual information.
    """
    n, voters = votes.shape
    toxic, trust = 0.05 + 0.9 * given, 0.01 * n  # as if a hundredth more texts had 19 of 20 labels right
    for _ in range(rounds):
        sides = np.stack([1 - toxic, toxic])
        total = sides.sum(axis=1) + 1e-9
        ones = (sides @ votes + 0.1) / (total[:, None] + 0.2)
        both = np.stack([(votes * s[:, None]).T @ votes for s in sides]) / total[:, None, None]
        gain = np.zeros((voters, voters))
        for c, weight in enumerate(total / n):
            a, b = ones[c][:, None], ones[c][None, :]
            for joint, apart in ((both[c], a * b), (a - both[c], a * (1 - b)), (b - both[c], (1 - a) * b), (1 - a - b + both[c], (1 - a) * (1 - b))):
                joint = np.maximum(joint, 1e-12)
                gain += weight * joint * np.log(joint / apart)
        np.fill_diagonal(gain, -1)
        parent, best, free = np.zeros(voters, int), gain[:1].sum(axis=0), np.ones(voters, bool)
        free[:1] = False
        says = (sides @ given + trust * np.array([0.05, 0.95])) / (total + trust)
        score = np.log(total / n)[:, None] + np.where(given > 0, np.log(says)[:, None], np.log(1 - says)[:, None])
        score += np.where(votes[:, 0] > 0, np.log(ones[:, :1]), np.log(1 - ones[:, :1])) if voters else 0
        for _ in range(voters - 1):
            k = int(np.argmax(np.where(free, best, -np.inf)))
            free[k] = False
            p = votes[:, parent[k]] > 0
            for c in (0, 1):
                with_parent, alone = total[c] * ones[c, parent[k]], total[c] * (1 - ones[c, parent[k]])
                shared = total[c] * both[c, k, parent[k]]
                yes = np.where(p, (shared + ones[c, k]) / (with_parent + 1), (total[c] * ones[c, k] - shared + ones[c, k]) / (alone + 1))
                yes = np.clip(yes, 1e-6, 1 - 1e-6)
                score[c] += np.where(votes[:, k] > 0, np.log(yes), np.log(1 - yes))
            closer = gain[k] > best
            best, parent = np.where(closer, gain[k], best), np.where(closer, k, parent)
        toxic = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return toxic


def _linear(x: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Adam over all rows. Both labels weigh the same in total."""
    weigh = (np.where(y > 0.5, 1 / max((y > 0.5).sum(), 1), 1 / max((y <= 0.5).sum(), 1)) * (y <= 0.5).sum()).astype(np.float32)
    w, m, v = (np.zeros(x.shape[1] + 1, np.float32) for _ in range(3))
    for k in range(1, rounds + 1):
        error = ((1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))) - y).astype(np.float32) * weigh / len(x)
        g = np.append(error @ x + decay * w[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return w[:-1], float(w[-1])


class ToxicityModel:
    """Weights of words and word beginnings, and a constant."""

    def __init__(self, weights: dict[str, float], constant: float):
        self.weights, self.constant = weights, constant

    def score_text(self, text: str | None) -> float:
        weights = self.weights
        found = [f for f in _features(_words(text)) if f in weights] if weights else []
        return float(1 / (1 + np.exp(-np.clip(self.constant + sum(weights[f] for f in sorted(found)), -500, 500))))

    def score(self, text: Column) -> Column:
        """The chance, 0 to 1, that each text is toxic; for null texts that of an empty one."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([model.score_text(t) for t in texts], dtype="float64")

        return scored(text)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits the voters, the label model and the classifier on up to about ``sample`` texts of each label.

    Rows without a label are not used. Without labelled texts of both kinds,
    every text gets the same score: 0, or 1 if all known ones are toxic.
    """
    labelled = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("toxic"))
    # about 2 * sample rows, so small enough to send to every task
    chosen = F.broadcast(per_label(labelled, key, "toxic", sample))

    def worded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"words": [" ".join(sorted(_words(t))) for t in rows["text"]], "toxic": rows["toxic"], "of_label": rows["of_label"]})

    rows = docs.select(key, F.col(text).alias("text")).join(chosen, key).select("text", "toxic", "of_label").mapInPandas(worded, "words string, toxic int, of_label long").toPandas()
    rows = rows.sort_values(["toxic", "words"])
    given = rows["toxic"].to_numpy(np.float64)
    if not len(given) or given.min() == given.max():
        return ToxicityModel({}, 500.0 if len(given) and given[0] else -500.0)
    numbers: dict[str, int] = {}
    texts = [np.array([numbers.setdefault(f, len(numbers)) for f in sorted(_features(set(w.split(" ")) - {""}))], np.int32) for w in rows["words"]]
    total = max(1, len(numbers))
    a, b = (np.bincount(np.concatenate([t for t, g in zip(texts, given) if g == side]), minlength=total) for side in (1, 0))
    n1, n0 = given.sum(), len(given) - given.sum()
    share = (a + b) / len(given)
    strength = (a / n1 - b / n0) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
    strength[a + b < LEAST_TEXTS] = 0
    odds = np.log((a + 0.5) / (n1 + 1)) - np.log((b + 0.5) / (n0 + 1))
    order = np.argsort(-strength, kind="stable")
    voters = order[(strength[order] > 4) & (odds[order] > 3)][:VOTERS]
    posterior = label_posteriors(_presence(texts, voters, total), given)
    used = np.argsort(-np.abs(strength), kind="stable")[:FEATURES]
    used = used[np.abs(strength[used]) > 4]
    weights, constant = _linear(_presence(texts, used, total), posterior)
    counts = rows.groupby("toxic")["of_label"].first()
    constant += float(np.log(counts[1] / counts[0]) - np.log(n1 / n0))  # from the sample's share of toxic texts to the real one
    names = list(numbers)
    return ToxicityModel({names[k]: float(w) for k, w in zip(used, weights) if abs(w) > 1e-3}, constant)


def _learnt(docs: DataFrame, folder: str) -> ToxicityModel:
    return fit(docs, Tables(docs.sparkSession, folder).labels.where(fold("doc_id", FOLDS) != HELD_OUT))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fold."""
    docs = Tables(spark, folder).documents
    score = _learnt(docs, folder).score(F.col("text"))
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not predicted to be toxic."""
    return docs.where(_learnt(docs, folder).score(F.col("text")) < 0.5)
