"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within a few differing bits are found by the generalised
pigeonhole principle. Correlated bits are grouped into parts, and every
fingerprint gets its own threshold for each part, which together add up to
``bits - parts + 1``: two fingerprints within ``bits`` must then agree within
the threshold on at least one part. A dynamic programme picks the thresholds
that meet the fewest candidates, by exact counts of each part's values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.components import connected, spanning_stars
from agebook.llm.storage import stored
from agebook.sources.tables import Tables

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Parts of a fingerprint; each has 64 / PARTS bits.
PARTS = 4
WIDTH = 64 // PARTS

#: A value of a part that more fingerprints share or probe is dealt out over several cells of about this many rows.
CELL = 4096

#: Pairs compared at once in a task.
PAIRS = 1 << 21


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 values of a text's word shingles, as an unsigned number."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[k:] for k in range(words))) if len(tokens) >= words else [tokens]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k:k + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return score(text)


def _bit_groups(prints: DataFrame) -> np.ndarray:
    """The 64 bit positions in ``PARTS`` rows, correlated bits together."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((65, 65))
        for rows in batches:
            bits = np.unpackbits(rows["print"].to_numpy(np.int64).view(np.uint8), bitorder="little").reshape(-1, 64)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(65 * 65), "n": both.ravel()})

    sums = prints.mapInPandas(counted, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros(65 * 65)
    both[sums["cell"]] = sums["n"]
    both = both.reshape(65, 65) / max(both[-1], 1)
    mean = both[-1, :64]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tied = np.abs((both[:64, :64] - np.outer(mean, mean)) / np.outer(spread, spread))
    left, groups = list(range(64)), []
    for _ in range(PARTS):
        group = [left.pop(0)]
        while len(group) < WIDTH:
            group.append(left.pop(int(np.argmax(tied[np.ix_(left, group)].sum(axis=1)))))
        groups.append(group)
    return np.array(groups)


def _part_values(prints: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each part, the value that each fingerprint has there."""
    prints = prints.view(np.uint64)
    return np.array([sum(((prints >> np.uint64(b)) & np.uint64(1)).astype(np.int64) << k for k, b in enumerate(g)) for g in groups])


def _balls(bits: int) -> list[np.ndarray]:
    """Masks that change up to 0, 1, ... ``bits`` of a part's bits."""
    out, so_far = [], [0]
    for r in range(bits + 1):
        so_far = so_far + [sum(1 << b for b in c) for c in combinations(range(WIDTH), r)] if r else so_far
        out.append(np.array(so_far))
    return out


def _within(counts: np.ndarray, bits: int) -> np.ndarray:
    """For each part, radius and value: fingerprints within that many bits of the value. From [part, value] counts."""
    exact = np.zeros((bits + 1, *counts.shape), np.int64)
    exact[0] = counts
    values = np.arange(1 << WIDTH)
    for b in range(WIDTH):
        exact[1:] += exact[:-1][:, :, values ^ (1 << b)]
    return np.cumsum(exact, axis=0).transpose(1, 0, 2)


def thresholds(near: np.ndarray, probes: np.ndarray, total: int) -> np.ndarray:
    """The cheapest threshold of every part for each fingerprint, -1 for a part left out.

    ``near``: [part, radius, fingerprint] candidates; ``probes``: values looked
    up by radius. The thresholds of a fingerprint add up to ``total``.
    """
    parts, radii, n = near.shape
    cost = np.concatenate([np.zeros((parts, 1, n)), near + 4.0 * probes[None, :, None]], axis=1)
    span = total + parts  # sums of (threshold + 1)
    best = np.full((span + 1, n), np.inf)
    best[0] = 0
    choice = np.zeros((parts, span + 1, n), np.int8)
    for p in range(parts):
        then = np.full_like(best, np.inf)
        for s in range(span + 1):
            for t in range(min(radii, s) + 1):
                c = best[s - t] + cost[p, t]
                better = c < then[s]
                then[s][better] = c[better]
                choice[p, s][better] = t
        best = then
    out, s, at = np.zeros((parts, n), np.int64), np.full(n, span), np.arange(n)
    for p in reversed(range(parts)):
        out[p] = choice[p, s, at]
        s = s - out[p]
    return out - 1


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``bits`` of each other.

    ``prints`` has one row per distinct fingerprint in column ``print``. The
    links are those of a spanning forest of each task's matches, so a group of
    n near copies gives some n rows, not n squared, and no connection is lost.
    """
    if bits < PARTS - 1:
        raise ValueError(f"bits must be {PARTS - 1} or more")
    spark = prints.sparkSession
    groups, balls = _bit_groups(prints), _balls(bits)

    def valued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(PARTS << WIDTH, np.int64)
        for rows in batches:
            values = _part_values(rows["print"].to_numpy(np.int64), groups)
            np.add.at(counts, (values + (np.arange(PARTS)[:, None] << WIDTH)).ravel(), 1)
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"value": at, "n": counts[at]})

    # at most PARTS * 2 ** WIDTH rows, however many documents there are
    found = prints.mapInPandas(valued, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(PARTS << WIDTH, np.int64)
    counts[found["value"]] = found["n"]
    near = spark.sparkContext.broadcast(_within(counts.reshape(PARTS, -1), bits))
    sizes = np.array([len(b) for b in balls])

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each fingerprint under its own values (to be found) and those it probes.

        A crowded value is a grid of cells: what is to be found goes to one
        row of it, a probe to one column, so each pair meets in one cell.
        """
        within = near.value
        side = np.minimum(np.maximum(within[:, 0] // CELL + 1, 1), 1 << 20)
        wide = np.minimum(np.maximum(within[:, 1] // CELL + 1, 1), 1 << 20)
        for rows in batches:
            prints_ = rows["print"].to_numpy(np.int64)
            values = _part_values(prints_, groups)
            spot = (prints_.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)
            costs = np.stack([within[p][:, values[p]] for p in range(PARTS)])
            limits = thresholds(costs, sizes[: costs.shape[1]], bits - PARTS + 1)
            for p in range(PARTS):
                for r in range(-1, limits[p].max(initial=-1) + 1):
                    own = np.arange(len(prints_)) if r < 0 else np.flatnonzero(limits[p] == r)
                    masks = balls[0] if r < 0 else balls[r]
                    value = (values[p][own][:, None] ^ masks[None, :]).ravel()
                    who = np.repeat(own, len(masks))
                    if r >= 0:
                        full = within[p, 0][value] > 0
                        value, who = value[full], who[full]
                    copies = wide[p][value] if r < 0 else side[p][value]
                    first = spot[who] % (side[p][value] if r < 0 else wide[p][value])
                    other = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    first, value, who = (np.repeat(x, copies) for x in (first, value, who))
                    row, column = (first, other) if r < 0 else (other, first)
                    yield pd.DataFrame({"value": value + (p << WIDTH), "row": row.astype(np.int32), "column": column.astype(np.int32), "asks": np.full(len(who), r >= 0), "print": prints_[who]})

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell, those to be found first; a cell may go on in the next batch."""
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            cell = rows[["value", "row", "column"]].to_numpy()
            new = np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1))
            cut = new[-1] + 1 if len(new) else 0
            rest = rows.iloc[cut:]
            if cut:
                yield from verified(rows.iloc[:cut])
        if rest is not None:
            yield from verified(rest)

    def verified(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        cell = rows[["value", "row", "column"]].to_numpy()
        cell = np.concatenate([[0], np.cumsum((cell[1:] != cell[:-1]).any(axis=1))])
        asks, all_prints = rows["asks"].to_numpy(bool), rows["print"].to_numpy(np.int64)
        there, asked, mine, theirs = cell[~asks], cell[asks], all_prints[~asks], all_prints[asks]
        low, high = np.searchsorted(there, asked), np.searchsorted(there, asked, "right")
        so_far = np.cumsum(high - low)
        begin = 0
        while begin < len(asked):
            end = max(begin + 1, int(np.searchsorted(so_far, (so_far[begin - 1] if begin else 0) + PAIRS, "right")))
            n = (high - low)[begin:end]
            at = np.arange(n.sum()) + np.repeat(low[begin:end] - np.cumsum(n) + n, n)
            a, b = mine[at], np.repeat(theirs[begin:end], n)
            close = (np.bitwise_count((a ^ b).view(np.uint64)) <= bits) & (a != b)
            if close.any():
                yield pd.DataFrame(dict(zip("ab", spanning_stars(a[close], b[close]))))
            begin = end

    cells = ["value", "row", "column"]
    rows = prints.mapInPandas(dealt, "value long, row int, column int, asks boolean, print long")
    return rows.repartition(*cells).sortWithinPartitions(*cells, "asks").mapInPandas(matched, "a long, b long").distinct()


def _rooted(marked: DataFrame, first: Column, bits: int) -> DataFrame:
    """For each ``print``, the ``root`` of its component and the ``least`` value of ``first``."""
    prints = marked.groupBy("print").agg(F.min(first).alias("least"))
    links = connected(near_links(prints.select("print"), bits))
    return prints.join(links.select(F.col("node").alias("print"), "root"), "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, fingerprint (16 hexadecimal digits) and component_id.

    ``component_id`` is the smallest key that links lead to, a link being
    ``bits`` or fewer differing bits. Null and blank texts have fingerprint
    zero and are linked like any other. Repeated rows are each returned; other
    columns are not read. An empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(key), fingerprint(F.col(text), words).alias("print")), "fingerprints")
    rooted = _rooted(marked, F.col(key), bits)
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    owner = rooted.join(least, "root").select("print", "component_id")
    return marked.join(owner, "print").select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest key, null last.

    Keys may repeat, so rows are told apart by a number of their own.
    """
    numbered = stored(docs.select(F.struct("*").alias("doc"), fingerprint(F.col(text), words).alias("print"), F.monotonically_increasing_id().alias("row")), "numbered")
    own = F.col("doc").getField(key)
    marked = numbered.select("print", F.struct(own.isNull().alias("none"), own.alias("key"), "row").alias("first"))
    kept = _rooted(marked, F.col("first"), bits).groupBy("root").agg(F.min("least").alias("least"))
    return numbered.join(kept.select("least.row"), "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(Tables(spark, folder).documents)
