"""Log-probabilities of texts under a trigram model of the corpus.

All words and all n-grams seen twice or more are in the model, so it grows with
the corpus. A text's log-probability is a sum of one value for each of its
words, pairs and triples. The values of frequent ones, a bounded number, are
sent to all tasks; the others never leave the cluster: they and the n-grams to
be scored meet by parts of the hash range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.sampling import fold
from agebook.llm.storage import Steps, stored
from agebook.llm.words import Words, groups, mixed
from agebook.sources.tables import Tables

#: Least share of all tokens for a word or n-gram whose value all tasks get: at most 50,000 of a length.
WORD_SHARE = 2e-5

#: Pairs and triples seen less often are left to shorter ones.
LEAST_SEEN = 2

DISCOUNT = 0.5

#: Tokens of the corpus for each part of the hash range.
PART_TOKENS = 4_000_000

#: About how many bytes of text a token has.
TOKEN_BYTES = 6

#: Bits of the largest bitmap of repeated pairs, and of a block of it, as powers of 2.
MOST_BITS, BLOCK_BITS = 27, 20

#: The hash of a text's end; word hashes are even.
END = np.uint64(1)

#: Texts are scored in up to so many runs, so that only a share of their n-grams is on the way at a time.
RUNS = 6

#: Columns of a table of values.
TABLE = {"key": "<i8", "n": "<u4", "value": "<f8"}

FOLDS, HELD_OUT = 7, 2


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and an end for each text, the text of each, and whether it begins one."""
    of = np.concatenate([words.of, np.arange(words.texts)])
    order = np.argsort(of, kind="stable")
    of = of[order]
    hashes = np.concatenate([words.hashes() & ~np.uint64(1), np.full(words.texts, END)])[order]
    return hashes, of, np.diff(of, prepend=-1) > 0


def _joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return mixed(context * np.uint64(0x9E3779B97F4A7C15) + shorter)


def _grams(tokens: np.ndarray, of: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For pairs and for triples: hashes of each without its last and without its first word, and its text."""
    pairs, same = _joined(tokens[:-1], tokens[1:]), of[1:] == of[:-1]
    two, three = np.flatnonzero(same), np.flatnonzero(same[1:] & same[:-1])
    return [(tokens[two], tokens[two + 1], of[two]), (pairs[three], pairs[three + 1], of[three])]


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order of the keys by part of the hash range, and each part that has some with its begin and end."""
    part = (keys >> np.uint64(8)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
    return order, [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]


def _steps(ascending: np.ndarray) -> bytes:
    """The differences of ascending numbers, all lowest bytes first: mostly zeros further on, which compress well."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


class Repeated:
    """A bitmap of the pairs seen ``LEAST_SEEN`` times or more, some others included; at most 2 ** ``MOST_BITS`` bits."""

    def __init__(self, pairs: DataFrame):
        bits = int(np.clip(np.ceil(np.log2(16 * max(pairs.count(), 1))), BLOCK_BITS, MOST_BITS))
        self.shift = np.uint64(64 - bits)

        def drawn(own: pd.DataFrame) -> pd.DataFrame:
            hit = np.zeros(1 << BLOCK_BITS, bool)
            hit[own["at"].to_numpy() & ((1 << BLOCK_BITS) - 1)] = True
            return pd.DataFrame({"block": [int(own["at"].iloc[0]) >> BLOCK_BITS], "bits": [np.packbits(hit).tobytes()]})

        at = pairs.select(F.shiftrightunsigned("key", 64 - bits).alias("at"))
        blocks = at.groupBy(F.shiftright("at", BLOCK_BITS)).applyInPandas(drawn, "block long, bits binary").collect()
        self.bits = np.zeros(1 << (bits - 3), np.uint8)
        for block, own in blocks:
            self.bits[block << (BLOCK_BITS - 3):(block + 1) << (BLOCK_BITS - 3)] = np.frombuffer(own, np.uint8)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _counted(texts: DataFrame, parts: int, sizes: list[int], repeated: Broadcast | None = None) -> DataFrame:
    """Words (size 1), and pairs and triples seen ``LEAST_SEEN`` times or more: ``size``, ``key``, ``context``, ``shorter`` and ``n``.
    Of triples only those are counted whose pairs are ``repeated``, as no others can be."""
    def keys_of(size: int, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        return context if size == 1 else _joined(context, shorter)

    def packed(size: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        context, shorter = (np.concatenate(x) for x in zip(*held))
        keys, first, counts = np.unique(keys_of(size, context, shorter), return_index=True, return_counts=True)
        context, shorter = context[first], shorter[first]
        if size == 3:  # dealt by their first two words, as ranges of those stay close together
            order = np.argsort(context)
            part = (context[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1).astype(np.uint64)).tolist()
            cuts = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        else:
            by_context = np.argsort(context)
            order, cuts = _by_part(keys[by_context], parts)
            order = by_context[order]
        context, shorter, counts = context[order], shorter[order], counts[order].astype("<u4")
        return pd.DataFrame([(size, p, _steps(context[a:b]), shorter[a:b].tobytes(), counts[a:b].tobytes()) for p, a, b in cuts],
                            columns=["size", "part", "contexts", "shorters", "counts"])

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {size: [] for size in sizes}
        for rows in batches:
            for words in groups(rows["text"], lower=True):
                tokens, of, _ = _tokens(words)
                for size, (context, shorter, _) in enumerate([(tokens, np.zeros(len(tokens), np.uint64), of), *_grams(tokens, of)], 1):
                    if size in held:
                        if size == 3:
                            may = repeated.value.may_have(context) & repeated.value.may_have(shorter)
                            context, shorter = context[may], shorter[may]
                        held[size].append((context, shorter))
                        if sum(len(x) for x, _ in held[size]) > 1 << 21:
                            yield packed(size, held[size])
                            held[size] = []
        for size, own in held.items():
            if own:
                yield packed(size, own)

    def summed(own: pd.DataFrame) -> pd.DataFrame:
        size = own["size"].iloc[0]
        context, shorter = np.concatenate([_from_steps(x) for x in own["contexts"]]), np.frombuffer(b"".join(own["shorters"]), np.uint64)
        keys, first, number = np.unique(keys_of(size, context, shorter), return_index=True, return_inverse=True)
        n = np.bincount(number, np.frombuffer(b"".join(own["counts"]), "<u4"), len(keys)).astype(np.int64)
        kept = n >= (1 if size == 1 else LEAST_SEEN)
        first = first[kept]
        return pd.DataFrame({"size": size, "key": keys[kept].view(np.int64), "context": context[first].view(np.int64), "shorter": shorter[first].view(np.int64), "n": n[kept]})

    chunks = texts.mapInPandas(found, "size int, part long, contexts binary, shorters binary, counts binary")
    return chunks.groupBy("size", "part").applyInPandas(summed, "size int, key long, context long, shorter long, n long")


def _values(short: DataFrame, count_triples: Callable[[], DataFrame], unseen: float, total: int, steps: tuple[Steps, Steps]) -> DataFrame:
    """``key``, ``n`` and the ``value`` it adds to a text's log10 probability, for words, pairs and triples.

    A context's counts less ``DISCOUNT`` give its successors' chances; what is
    left of 1 goes to the next shorter context. Every n-gram adds what its
    context's share left is (``left``), as another word or the text's end
    follows; a known one also adds how much likelier it is than the shorter
    one says (``gain``). Each table is removed as soon as the ones made from it
    are there. ``steps``: for the counts of words and pairs, and for what this returns.
    """
    counted, kept = steps
    def with_left(known: DataFrame, longer: DataFrame) -> DataFrame:
        own = longer.groupBy(F.col("context").alias("key")).agg(F.sum(F.col("n") - DISCOUNT).alias("own"))
        left = F.log10(F.greatest(1 - F.coalesce("own", F.lit(0.0)) / F.col("n"), F.lit(1e-9)))
        return known.join(own, "key", "left").withColumn("left", left).drop("own")

    def with_chance(longer: DataFrame, known: DataFrame, held: Steps, to: Steps) -> DataFrame:
        context = known.select(F.col("key").alias("context"), F.col("n").alias("of"), F.col("left").alias("open"))
        shorter = known.select(F.col("key").alias("shorter"), F.col("log").alias("below"))
        half = Steps(held.spark)
        share = (F.col("n") - DISCOUNT) / F.col("of")
        found = half.stored(longer.join(context, "context").select("key", "shorter", "n", share.alias("share"), "open"), "valued")
        held.clear()
        backed = F.col("open") + F.col("below")
        log = F.log10(F.col("share") + F.pow(F.lit(10.0), backed))
        found = to.stored(found.join(shorter, "shorter").select("key", "n", log.alias("log"), (log - backed).alias("gain")), "valued")
        half.clear()
        return found

    counts, pairs = short.where("size = 1"), short.where("size = 2")
    log = F.log10((1 - unseen) * F.col("n") / total)
    words = kept.stored(with_left(counts.select("key", "n", log.alias("log"), log.alias("gain")), pairs), "valued")
    chances = Steps(kept.spark)
    two = with_chance(pairs, words, counted, chances)
    triples = counted.stored(count_triples(), "grams")
    two = kept.stored(with_left(two, triples), "valued")
    chances.clear()
    three = with_chance(triples, two, counted, kept).select("key", "n", F.col("gain").alias("value"))
    return words.unionByName(two).select("key", "n", (F.col("gain") + F.col("left")).alias("value")).unionByName(three)


def _tables(values: DataFrame, parts: int) -> DataFrame:
    """One row for each part of the hash range, with its keys in order, their counts and values."""
    def packed(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("key")
        return pd.DataFrame({"part": own["part"].iloc[:1], **{c: [own[c].to_numpy(kind).tobytes()] for c, kind in TABLE.items()}})

    part = F.pmod(F.shiftrightunsigned("key", 8), F.lit(parts)).alias("part")
    return values.select("key", "n", "value", part).groupBy("part").applyInPandas(packed, "part long, key binary, n binary, value binary")


def score_texts(docs: DataFrame, learnt: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts and log10 probabilities of all texts, learning from the rows where ``learnt`` holds.

    Tokens are lower-cased words and one end for each text; a null text is only
    its end. ``base_score`` adds one to each word's count, ``score`` is that of
    the trigram model, in which all words not learnt are one event: its chance
    is the share of words that were seen once. Repeated rows are each returned;
    other columns are not read. With nothing learnt, every token is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"))
    texts = rows.where("learnt").select("text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count("*")).first()[0]
    parts = size // (PART_TOKENS * TOKEN_BYTES) + 1
    counted, valued, tabled = Steps(spark), Steps(spark), Steps(spark)
    short = counted.stored(_counted(texts, parts, [1, 2]), "grams")
    total, kinds, once = short.where("size = 1").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    unseen = min(0.5, max(once, 1) / (total + 1)) if total else 1.0
    repeated = spark.sparkContext.broadcast(Repeated(short.where("size = 2")))
    values = _values(short, lambda: _counted(texts, parts, [3], repeated), unseen, max(total, 1), (counted, valued))
    frequent = values.where(F.col("n") >= WORD_SHARE * total).toPandas().sort_values("key")
    tables = tabled.stored(_tables(values.where(F.col("n") < WORD_SHARE * total), parts), "values")
    valued.clear()
    sent = spark.sparkContext.broadcast((frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64), frequent["value"].to_numpy(np.float64)))
    base = float(np.log10(total + kinds + 1))
    unseen_log = float(np.log10(unseen))

    def looked_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether a table sorted by key has each key, and its count and value, 0 if not."""
        known, n, value = table
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
        keys = keys.view(np.int64)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        return hit, np.where(hit, n[at], 0), np.where(hit, value[at], 0)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each text with what frequent words and n-grams add, and the others by part."""
        at = TaskContext.get().partitionId() << 40
        for rows in batches:
            begin = 0
            for words in groups(rows["text"], lower=True):
                own = rows.iloc[begin:begin + words.texts]
                begin += words.texts
                tokens, of, _ = _tokens(words)
                known, count, score = looked_up(tokens, sent.value)
                adding = lambda x, of=of: np.bincount(of, x, words.texts)
                sums, asked = adding(score), [(True, tokens[~known], of[~known])]
                pairs, triples = _grams(tokens, of)
                for context, shorter, place in (pairs, triples):
                    keys = _joined(context, shorter)
                    may = repeated.value.may_have(keys) if place is pairs[2] else repeated.value.may_have(context) & repeated.value.may_have(shorter)
                    keys, place = keys[may], place[may]
                    hit, _, value = looked_up(keys, sent.value)
                    sums += adding(value, place)
                    asked.append((False, keys[~hit], place[~hit]))
                places = at + np.arange(words.texts)
                yield pd.DataFrame({
                    "at": places, "part": places % parts, "doc_id": own["doc_id"].to_numpy(), "learnt": own["learnt"].to_numpy(), "n_tokens": words.counts + 1,
                    "n_known": adding(known).astype(np.int64), "base_score": adding(np.log10(count + 1)) - base * (words.counts + 1), "score": sums,
                }).astype({"doc_id": "Int64"})
                for word, keys, place in asked:
                    order, cuts = _by_part(keys, parts)
                    keys, place = keys[order], place[order].astype("<u2")
                    yield pd.DataFrame([(at, p, word, keys[a:b].tobytes(), place[a:b].tobytes()) for p, a, b in cuts],
                                       columns=["at", "part", "word", "keys", "places"])
                at += words.texts

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in scored(batches):
            yield found.reindex(columns=names)

    sums = "at long, doc_id long, learnt boolean, n_tokens long, n_known long, base_score double, score double"
    schema = f"{sums}, part long, word boolean, keys binary, places binary"
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def completed(asked: pd.DataFrame, valued: pd.DataFrame) -> pd.DataFrame:
        """The rows of texts as they are, and a row for each text with what its rarer words and n-grams of a part add."""
        table = tuple(np.frombuffer(b"".join(valued[c]), kind) for c, kind in TABLE.items())
        whole, asked = asked[asked["keys"].isna()], asked[asked["keys"].notna()]
        found = [whole[names[:7]]]
        for at, word, keys, places in zip(asked["at"], asked["word"], asked["keys"], asked["places"]):
            hit, count, value = looked_up(np.frombuffer(keys, np.uint64), table)
            if word:
                value = np.where(hit, value, unseen_log)
            else:
                hit, count = np.zeros(len(hit), bool), np.zeros(len(hit))
            texts, number = np.unique(np.frombuffer(places, "<u2"), return_inverse=True)
            found.append(pd.DataFrame({"at": at + texts.astype(np.int64), "n_tokens": 0, "n_known": np.bincount(number, hit).astype(np.int64),
                                       "base_score": np.bincount(number, np.log10(count + 1)), "score": np.bincount(number, value)}))
        out = pd.concat([x for x in found if len(x)] or found).reindex(columns=names[:7])
        return out.astype({"doc_id": "Int64", "learnt": "boolean", "n_tokens": "Int64", "n_known": "Int64"})

    runs = min(RUNS, parts)
    out = []
    for run in range(runs):
        own = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(runs)) == run)
        asked = own.mapInPandas(whole, schema)
        found = asked.groupBy("part").cogroup(tables.groupBy("part")).applyInPandas(completed, sums).groupBy("at").agg(
            F.max("doc_id").alias("doc_id"), F.max("learnt").alias("learnt"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
        out.append(stored(found.drop("at"), "scored"))
    tabled.clear()
    return reduce(DataFrame.unionByName, out).select("doc_id", "learnt", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learnt from those outside the held-out fold."""
    scored = score_texts(Tables(spark, folder).documents, fold("doc_id", FOLDS) != HELD_OUT)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), *scored.columns[2:])
