"""Word-level language identification with a linear-chain conditional random field.

Each word gets evidence for every language from its affixes, letter n-grams
and its place in a lexicon; learned transitions tie neighbouring words
together. The forward-backward algorithm turns both into the chance of each
language at each word, so that texts which switch language are told apart word
by word. A text's language is the one with the largest share of its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.sampling import fold, per_label
from agebook.sources.tables import Tables

#: Texts of each language that the field is fitted on, and words in a row and rows of words taken from each, spread over the whole text.
SAMPLE, RUN, RUNS = 300, 12, 8

#: Runs of words joined into one training sequence; languages switch where they meet.
JOINED = 3

#: Hashed features; share of a language's words that puts a word into the lexicon.
BUCKETS, LEXICON_SHARE = 1 << 16, 1e-3

#: Words kept by a worker, words read at once, words in a block of the recursion.
KEPT_WORDS, AT_ONCE, BLOCK = 300_000, 200_000, 64

FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_features(word: str, lexicon: frozenset[str] | set[str]) -> list[int]:
    """Hashed affixes of up to 4 letters, inner letter pairs and triples, and the word itself if in the lexicon."""
    inside = word if len(word) <= 40 else word[:20] + word[-20:]
    names = {f"{inside[k:k + n]}" for n in (2, 3) for k in range(len(inside) - n + 1)} | {c for c in inside if c > "z"}
    names |= {f"<{word[:n]}" for n in (1, 2, 3, 4)} | {f"{word[-n:]}>" for n in (1, 2, 3, 4)}
    if word in lexicon:
        names.add(f"<{word}>")
    return [zlib.crc32(n.encode("utf-8", "replace")) % BUCKETS for n in sorted(names)]


def marginals(evidence: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The chance of each label at each word, for many texts one after another.

    ``evidence``: log weights [word, label]; ``begins``: whether a text begins
    at the word; ``moves``: log weights [label, next label]. Blocks of words run
    side by side: first what each block does to any state, then the states
    between blocks, then the words.
    """
    n, labels = evidence.shape
    blocks = max(1, -(-n // BLOCK))
    seen = np.ones((blocks * BLOCK, labels))
    seen[:n] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    fresh = np.ones(blocks * BLOCK, bool)
    fresh[:n] = begins
    seen, fresh = seen.reshape(blocks, BLOCK, labels), fresh.reshape(blocks, BLOCK)
    a, free = np.exp(moves - moves.max()), np.full((labels, labels), 1 / labels)
    whole = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for k in range(BLOCK):
        whole = np.where(fresh[:, k, None, None], whole @ free, whole @ a) * seen[:, k, None, :]
        whole = whole / whole.sum(axis=(1, 2), keepdims=True)
    before, after = np.empty((blocks, labels)), np.empty((blocks, labels))
    state = np.full(labels, 1 / labels)
    for b in range(blocks):
        before[b] = state
        state = state @ whole[b]
        state = state / state.sum()
    state = np.full(labels, 1 / labels)
    for b in reversed(range(blocks)):
        after[b] = state
        state = whole[b] @ state
        state = state / state.sum()
    out = np.empty_like(seen)
    state = before
    for k in range(BLOCK):
        state = np.where(fresh[:, k, None], state @ free, state @ a) * seen[:, k]
        out[:, k] = state = state / state.sum(axis=1, keepdims=True)
    state = after
    for k in reversed(range(BLOCK)):
        out[:, k] *= state
        state = state * seen[:, k]
        state = np.where(fresh[:, k, None], state @ free.T, state @ a.T)
        state = state / state.sum(axis=1, keepdims=True)
    out = out.reshape(-1, labels)[:n]
    return out / out.sum(axis=1, keepdims=True)


class LanguageModel:
    """The fitted field. ``weights``: [feature, language]; ``moves``: [language, next language]."""

    def __init__(self, languages: list[str], lexicon: set[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.lexicon, self.weights, self.moves = languages, lexicon, weights, moves
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = np.zeros((1024, len(self.languages)), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "rows")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _evidence(self, words: list[str]) -> np.ndarray:
        known = self.known
        if new := {w for w in words if w not in known}:
            if len(known) + len(new) > KEPT_WORDS:
                self._forget()
                known, new = self.known, set(words)
            while len(known) + len(new) > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            for word in new:
                k = known[word] = len(known)
                self.rows[k] = self.weights[word_features(word, self.lexicon)].sum(axis=0)
        return self.rows[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].astype(np.float64)

    def label_words(self, texts: list[list[str]]) -> np.ndarray:
        """The chance of each language at each word of the texts."""
        words = [w for t in texts for w in t]
        begins = np.zeros(len(words), bool)
        begins[[s for s in np.cumsum([0, *map(len, texts)])[:-1].tolist() if s < len(words)]] = True
        return marginals(self._evidence(words), begins, self.moves)

    def predict(self, texts: Iterator[str | None]) -> Iterator[tuple[str, float]]:
        """Each text's language and its share of the text's words."""
        held, size = [], 0
        for text in texts:
            held.append(_words(text))
            size += len(held[-1])
            if size >= AT_ONCE:
                yield from self._shares(held)
                held, size = [], 0
        yield from self._shares(held)

    def _shares(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        runs = [t[k:k + AT_ONCE] for t in texts for k in range(0, len(t), AT_ONCE)]  # a longer text goes on as a new sequence
        shares = np.zeros((len(texts), len(self.languages)))
        owners = np.repeat(np.arange(len(texts)), [-(-len(t) // AT_ONCE) for t in texts])
        if self.languages:
            group: list[int] = []
            for k in range(len(runs)):
                group.append(k)
                if k + 1 == len(runs) or sum(len(runs[g]) for g in (*group[-1:], k + 1)) > AT_ONCE:
                    found = self.label_words([runs[g] for g in group])
                    np.add.at(shares, np.repeat(owners[group], [len(runs[g]) for g in group]), found)
                    group = []
        for text, share in zip(texts, shares):
            if text and self.languages:
                yield self.languages[int(share.argmax())], float(min(1.0, share.max() / len(text)))
            else:
                yield UNKNOWN, 0.0

    def identify(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` for each text; ``und`` and 0 for null and for texts without a letter."""
        model = self

        @F.pandas_udf("lang string, score double")
        def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame(list(model.predict(iter(texts))), columns=["lang", "score"])

        return identified(text)


def _train(sequences: list[list[tuple[str, int]]], languages: int, lexicon: set[str], rounds: int = 60, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by AdaGrad over all sequences, which have equal length."""
    numbers: dict[str, int] = {}
    tokens = np.array([[numbers.setdefault(w, len(numbers)) for w, _ in s] for s in sequences])
    truth = np.array([[k for _, k in s] for s in sequences])
    features = [np.array(word_features(w, lexicon), np.int32) for w in numbers]
    size = np.array(list(map(len, features)))
    owner, column, first = np.repeat(np.arange(len(size), dtype=np.int32), size), np.concatenate(features), np.cumsum(size) - size
    weights, moves = np.zeros((BUCKETS, languages), np.float32), np.zeros((languages, languages))
    weights_seen, moves_seen = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    count, steps = tokens.shape
    right = np.eye(languages)[truth]
    for _ in range(rounds):
        evidence = np.add.reduceat(weights[column], first)[tokens]
        seen, a = np.exp(evidence - evidence.max(axis=2, keepdims=True)), np.exp(moves)
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        for k in range(steps):
            state = seen[:, k] * (forward[:, k - 1] @ a if k else 1)
            forward[:, k] = state / state.sum(axis=1, keepdims=True)
        for k in reversed(range(steps - 1)):
            state = (seen[:, k + 1] * backward[:, k + 1]) @ a.T
            backward[:, k] = state / state.sum(axis=1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(axis=2, keepdims=True)
        pairs = forward[:, :-1, :, None] * a * (seen * backward)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        slope = np.zeros((len(numbers), languages))
        np.add.at(slope, tokens.ravel(), (right - chance).reshape(-1, languages))
        slope = np.stack([np.bincount(column, slope[owner, k], BUCKETS) for k in range(languages)], axis=1) / count - 1e-6 * weights
        turn = (np.einsum("ski,skj->ij", right[:, :-1], right[:, 1:]) - pairs.sum(axis=(0, 1))) / count
        weights_seen += slope**2
        moves_seen += turn**2
        weights += rate * slope / np.sqrt(weights_seen)
        moves += rate * turn / np.sqrt(moves_seen)
    return weights, moves


def fit(docs: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "lang") -> LanguageModel:
    """Fits the field on about ``sample`` texts of each language, or all where there are fewer.

    Texts carry one language each, so training sequences join runs of words
    from different texts: that shows the field how languages switch. Rows
    without text or language are not used; with none left, all is ``und``.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL AND key IS NOT NULL")
    chosen = per_label(known.select("key", "lang"), "key", "lang", sample).select("key").distinct()

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for own, lang in zip(rows["text"], rows["lang"]):
                words = _words(own)
                words *= -(-RUN // max(1, len(words))) if len(words) < RUN else 1  # a short text is read again and again
                for begin in sorted({int(x) for x in np.linspace(0, max(0, len(words) - RUN), RUNS)}):
                    if len(run := words[begin:begin + RUN]) == RUN:
                        out.append((" ".join(run), lang))
            yield pd.DataFrame(out, columns=["run", "lang"])

    rows = known.join(F.broadcast(chosen), "key").select("text", "lang").mapInPandas(runs, "run string, lang string").toPandas()
    rows = rows.sort_values(["lang", "run"]).sample(frac=1, random_state=0)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], set(), np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    lexicon = set()
    for _, own in rows.groupby("lang"):
        counts = pd.Series([w for r in own["run"] for w in r.split(" ")]).value_counts()
        lexicon |= set(counts.index[(counts >= 3) & (counts >= LEXICON_SHARE * counts.sum())])
    number = {lang: k for k, lang in enumerate(languages)}
    labelled = [[(w, number[lang]) for w in run.split(" ")] for run, lang in zip(rows["run"], rows["lang"])]
    labelled += [labelled[k % len(labelled)] for k in range(-len(labelled) % JOINED)]
    sequences = [sum(labelled[k:k + JOINED], []) for k in range(0, len(labelled), JOINED)]
    return LanguageModel(languages, lexicon, *_train(sequences, len(languages), lexicon))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from documents outside the held-out fold."""
    docs = Tables(spark, folder).documents
    found = fit(docs.where(fold("doc_id", FOLDS) != HELD_OUT)).identify(F.col("text"))
    marked = docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), found.alias("found"))
    return marked.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def with_one_language(docs: DataFrame, share: float = 0.5) -> DataFrame:
    """The documents of which one learnt language has at least ``share`` of the words.

    Documents without letters go. If no document names its language, nothing
    can be learnt and all stay. Repeated rows are each judged alike.
    """
    model = fit(docs.where(fold("doc_id", FOLDS) != HELD_OUT))
    return docs.where(model.identify(F.col("text"))["score"] >= share) if model.languages else docs
