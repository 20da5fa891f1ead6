"""Documents that share most of their word shingles: an exact join of sets by Jaccard similarity.

Equal sets are joined once. A set's rarest shingles, few enough that any
partner must share one of them, go to index lists ordered by set size and by
the shingle's position in the set. Blocks of a list whose sizes and positions
rule out enough common shingles are skipped whole. Of the sets that are left,
short bitmaps bound in how many shingles two of them differ, so that only sets
much alike stay together, as a family.

A family's members meet in one place, where the answers of one set give those
of the next: only the shingles in which the two differ are looked up. Members
already connected need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.llm.components import connected, spanning_stars
from agebook.llm.storage import stored
from agebook.llm.words import groups, mixed
from agebook.sources.tables import Tables

WORDS, PERCENT = 4, 85

#: Shingles are counted by the first bits of their hash, which tells the very common from the rare.
COUNTED_BITS = 17

#: Entries of a list whose blocks are compared one by one.
PAIRED = 64

#: A shingle counted more often than this makes a family of all sets in its list, dealt over this many parts.
CROWD, PARTS = 1 << 20, 64

#: Shingles of a family that one task holds; sets that stand for a larger family in each of its tasks.
HELD, LEADERS = 1 << 21, 64

#: Sets of a family whose answers are kept for others to start from.
ANSWERED = 32


def shingle_sets(texts: Iterable[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes.

    A text of fewer words has one shingle, the whole of it; one without words has none.
    """
    for part in groups(texts, lower=True):
        hashes = part.hashes()
        n = max(len(hashes) - words + 1, 0)
        joined = np.zeros(n, np.uint64)
        for k in range(words):
            joined = mixed(joined + hashes[k:k + n])
        ends = np.cumsum(part.counts)
        for count, end in zip(part.counts.tolist(), ends.tolist()):
            if count >= words:
                yield np.unique(joined[end - count:end - words + 1])
            else:
                short = np.full(min(count, 1), count, np.uint64)
                for k in range(end - count, end):
                    short = mixed(short + hashes[k])
                yield short


def _set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with at least as many bits as there are shingles; each shingle turns over one of them.

    Half a bitmap's words laid over the other half give the bitmap of half the size.
    """
    words = 1 << max(0, int(np.ceil(np.log2(len(shingles) / 64))))
    odd = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


class Bitmaps:
    """Bitmaps of many sets, by their number of words."""

    def __init__(self, bits: list[bytes], sizes: np.ndarray):
        self.sizes, self.words = sizes, np.array([len(b) >> 3 for b in bits])
        self.place, self.of = np.zeros(len(bits), np.int64), {}
        for w in np.unique(self.words).tolist():
            own = np.flatnonzero(self.words == w)
            self.place[own] = np.arange(len(own))
            self.of[w] = np.frombuffer(b"".join([bits[k] for k in own.tolist()]), np.uint64).reshape(-1, w)

    def _rows(self, at: np.ndarray, words: int) -> np.ndarray:
        """Some sets' bitmaps, which have that many words or twice as many."""
        out = np.empty((len(at), words), np.uint64)
        for w in (words, 2 * words):
            if len(own := np.flatnonzero(self.words[at] == w)):
                rows = self.of[w][self.place[at[own]]]
                out[own] = rows if w == words else rows[:, :words] ^ rows[:, words:]
        return out

    def alike(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether each two sets may be linked: they differ in no fewer shingles than bits."""
        out = np.zeros(len(a), bool)
        near = 100 * np.minimum(self.sizes[a], self.sizes[b]) >= percent * np.maximum(self.sizes[a], self.sizes[b])
        less = np.minimum(self.words[a], self.words[b])
        near &= np.maximum(self.words[a], self.words[b]) <= 2 * less
        for w in np.unique(less[near]).tolist():
            own = np.flatnonzero(near & (less == w))
            for at in range(0, len(own), step := max(1, (1 << 20) // w)):
                k = own[at:at + step]
                apart = np.bitwise_count(self._rows(a[k], w) ^ self._rows(b[k], w)).sum(axis=1, dtype=np.int64)
                out[k] = (100 + percent) * apart <= (100 - percent) * (self.sizes[a[k]] + self.sizes[b[k]])
        return out


def _linked(common: np.ndarray, sizes: np.ndarray, size: int, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes + size - common)


def links_of_family(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever all pairs of these sets would connect."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    lists = np.repeat(np.arange(n), sizes)[np.argsort(tokens, kind="stable")]
    ends = np.cumsum(np.bincount(tokens))
    own = np.split(tokens, np.cumsum(sizes)[:-1])

    def counted(shingles: np.ndarray) -> np.ndarray:
        """How many of some shingles each set has."""
        if not len(shingles):
            return np.zeros(n, np.int64)
        return np.bincount(np.concatenate([lists[ends[t - 1] if t else 0:ends[t]] for t in shingles.tolist()]), minlength=n)

    group, done = np.arange(n), np.zeros(n, bool)
    answers: dict[int, np.ndarray] = {}
    alike, near = np.zeros(n, np.int64), np.full(n, -1)
    links: list[tuple[int, int]] = []
    while True:
        # each pair of sets in different groups has one outside the largest
        left = np.flatnonzero(~done & (group != np.bincount(group).argmax()))
        if not len(left):
            break
        x = int(left[np.argmax(alike[left])])
        if near[x] >= 0 and 2 * alike[x] > sizes[x]:
            base = int(near[x])
            common = (answers[base] - counted(np.setdiff1d(own[base], own[x], assume_unique=True))
                      + counted(np.setdiff1d(own[x], own[base], assume_unique=True)))
        else:
            common = counted(own[x])
        done[x] = True
        if len(answers) < ANSWERED:
            answers[x] = common
            closer = common > alike
            alike[closer], near[closer] = common[closer], x
        met = np.flatnonzero(_linked(common, sizes, sizes[x], percent) & (group != group[x]))
        if len(met):
            joined, first = np.unique(group[met], return_index=True)
            links += [(x, int(met[k])) for k in first]
            joined = np.append(joined, group[x])
            group[np.isin(group, joined)] = joined.min()
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return ids[a], ids[b]


def paired_blocks(token: np.ndarray, spot: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of entries, by number, that share a list and may be linked.

    ``spot``: a set's size and the shingle's position in it. Entries come
    sorted by token and spot; those alike in both are one block, and two blocks
    are compared by what their sets can still have in common.
    """
    begin = np.flatnonzero(np.concatenate([[True], (token[1:] != token[:-1]) | (spot[1:] != spot[:-1])]))
    count = np.diff(begin, append=len(token))
    token, size, rest = token[begin], spot[begin] >> 32, (spot[begin] >> 32) - (spot[begin] & 0xFFFFFFFF)
    out = [np.zeros((2, 0), np.int64)]
    for step in range(len(begin)):
        i = np.arange(len(begin) - step)
        i = i[token[i] == token[i + step]]
        if not len(i):
            break
        j = i + step
        fits = (100 + percent) * np.minimum(rest[i], rest[j]) >= percent * (size[i] + size[j])
        i, j = i[fits], j[fits]
        n = count[i] * count[j]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i, j = np.repeat(i, n), np.repeat(j, n)
        pairs = np.stack([begin[i] + at // count[j], begin[j] + at % count[j]])
        out.append(pairs[:, pairs[0] < pairs[1]])
    return tuple(np.concatenate(out, axis=1))


def alike_in_list(maps: Bitmaps, entries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the entries of a long list as comparing all pairs would."""
    group, done, links = np.arange(len(entries)), np.zeros(len(entries), bool), []
    while len(left := np.flatnonzero(~done & (group != np.bincount(group).argmax()))):
        x = left[0]
        done[x] = True
        others = np.flatnonzero(group != group[x])
        met = others[maps.alike(np.full(len(others), entries[x]), entries[others], percent)]
        if len(met):
            joined, first = np.unique(group[met], return_index=True)
            links += [(entries[x], entries[k]) for k in met[first]]
            joined = np.append(joined, group[x])
            group[np.isin(group, joined)] = joined.min()
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def _marked(docs: DataFrame, key: str, text: str, words: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's number of shingles, ``id`` and ``bits`` of its set; how often shingles with the same first bits occur."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for rows in batches:
            sizes, ids, bits = [], [], []
            for s in shingle_sets(rows[text], words):
                counts += np.bincount((s >> np.uint64(64 - COUNTED_BITS)).astype(np.int64), minlength=len(counts))
                sizes.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
                bits.append(parity_bits(s).tobytes() if len(s) else None)
            yield pd.DataFrame({key: rows[key], "n": np.array(sizes, np.int64), "id": pd.array(ids, "Int64"), "bits": bits, "counted": False})
        at = np.flatnonzero(counts)
        yield pd.DataFrame({key: pd.array([None] * len(at), rows_kind), "n": counts[at], "id": at, "bits": None, "counted": True})

    kind = docs.schema[key].dataType.simpleString()
    rows_kind = "Int64" if kind in ("bigint", "int") else object
    rows = stored(docs.select(key, text).mapInPandas(mark, f"`{key}` {kind}, n long, id long, bits binary, counted boolean"), "shingle-sets")
    found = rows.where("counted").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # at most 2 ** COUNTED_BITS rows
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found["id"]] = found["n"]
    return rows.where("not counted").select(key, "n", "id", "bits"), counts


def _families(docs: DataFrame, bits: DataFrame, text: str, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the sets of each family; any two that are to be linked are in the same one."""
    common = docs.sparkSession.sparkContext.broadcast(counts)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for rows in batches:
            parts = []
            for s in shingle_sets(rows[text], words):
                own = _set_id(s) if len(s) else None
                if own is None or own in seen:
                    continue
                seen.add(own)
                often = common.value[(s >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)]
                first = np.lexsort((s, often))[:len(s) - (percent * len(s) + 99) // 100 + 1]
                parts.append((s[first].view(np.int64), np.where(often[first] > CROWD, 1 + own % PARTS, 0), (len(s) << 32) + np.arange(len(first)), np.full(len(first), own)))
            if parts:
                yield pd.DataFrame(dict(zip(("token", "part", "spot", "id"), map(np.concatenate, zip(*parts)))))

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Entries of lists with more than one; the last entry of a batch waits for the next."""
        rest, before = np.zeros((0, 4), np.int64), None
        for rows in batches:
            rows = np.concatenate([rest, rows.to_numpy(np.int64)])
            same = np.concatenate([[before == tuple(rows[0, :2])], (rows[1:, :2] == rows[:-1, :2]).all(axis=1)])
            keep = same[:-1] | same[1:] | (rows[:-1, 1] > 0)  # other parts may hold more of a crowded list
            before = tuple(rows[-2, :2]) if len(rows) > 1 else before
            rest = rows[-1:]
            yield pd.DataFrame(rows[:-1][keep], columns=["token", "part", "spot", "id"])
        if len(rest) and (before == tuple(rest[0, :2]) or rest[0, 1] > 0):
            yield pd.DataFrame(rest, columns=["token", "part", "spot", "id"])

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lists come one after another; the last of a batch may go on in the next."""
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            begin = int(np.searchsorted(rows["token"].to_numpy(), rows["token"].iloc[-1]))
            rest = rows.iloc[begin:]
            if begin:
                yield told(rows.iloc[:begin])
        if rest is not None:
            yield told(rest)

    def told(rows: pd.DataFrame) -> pd.DataFrame:
        token, spot, ids = (rows[c].to_numpy(np.int64) for c in ("token", "spot", "id"))
        maps = Bitmaps(rows["bits"].tolist(), spot >> 32)
        begin = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        count = np.diff(begin, append=len(token))
        short = np.flatnonzero(np.repeat(count <= PAIRED, count))
        a, b = paired_blocks(token[short], spot[short], percent) if len(short) else (short, short)
        fits = maps.alike(short[a], short[b], percent)
        links = [(short[a[fits]], short[b[fits]])]
        links += [alike_in_list(maps, np.arange(k, k + n), percent) for k, n in zip(begin.tolist(), count.tolist()) if n > PAIRED]
        a, b = (ids[np.concatenate(side)] for side in zip(*links))
        return pd.DataFrame(dict(zip("ab", spanning_stars(a, b)))) if len(a) else pd.DataFrame({"a": a, "b": b})

    lists = docs.select(text).mapInPandas(listed, "token long, part long, spot long, id long")
    lists = lists.repartition("token", "part").sortWithinPartitions("token", "part", "spot", "id")
    lists = stored(lists.mapInPandas(shared, "token long, part long, spot long, id long"), "shingle-lists")
    crowds = lists.where("part > 0").select(F.col("id").alias("a"), F.col("token").alias("b"))
    lists = lists.where("part = 0").join(bits, "id").select("token", "spot", "id", "bits").repartition("token").sortWithinPartitions("token", "spot", "id")
    return lists.mapInPandas(met, "a long, b long").union(crowds)


def _in_cells(cells: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each cell ``(family, i, j)``."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        a, b = links_of_family(rows["id"].to_numpy(), rows["shingles"].tolist(), percent)
        return pd.DataFrame({"a": a, "b": b})

    keys = ["family", "i", "j"]
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # little to read, much to compute: no fewer tasks
    return cells.repartition(parts, *keys).groupBy(*keys).applyInPandas(linked, "a long, b long")


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links among the members of each family, ``members(family, id, shingles)``.

    A family too large for one task is dealt over several, each of which also
    gets the family's leaders. Members that this doesn't connect with its
    largest group then meet all others.
    """
    def dealt(own: str) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.col(own)).cast("int")

    size = F.greatest(F.ceil(F.sum(F.size("shingles")) / HELD), F.lit(1)).cast("int")
    blocks = members.groupBy("family").agg(size.alias("blocks"), F.count("*").alias("n"))
    members = members.join(blocks, "family").withColumn("i", dealt("blocks"))
    leads = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.expr(f"n div {LEADERS}"), F.lit(1))) == 0)
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = members.withColumn("i", F.explode(F.when(leads, everywhere).otherwise(F.array("i")))).withColumn("j", F.lit(-1))
    links = stored(_in_cells(first.select("family", "i", "j", "id", "shingles"), percent), "family-links")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    groups_ = connected(links).select(F.col("node").alias("id"), F.col("root").alias("group"))
    large = large.join(groups_, "id", "left").withColumn("group", F.coalesce("group", "id"))
    most = large.groupBy("family", "group").agg(F.count("*").alias("n")).groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("most"))
    rest = large.join(most, "family").where("group != most").drop("n", "blocks")
    held = rest.groupBy("family").agg(size.alias("others"))
    others = F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    all_ = large.join(held, "family").withColumn("j", others)
    rest = rest.join(held, "family").withColumn("j", dealt("others")).join(blocks.select("family", "blocks"), "family").withColumn("i", F.explode(everywhere))
    cells = [x.select("family", "i", "j", "id", "shingles") for x in (all_, rest)]
    return links.union(_in_cells(cells[0].union(cells[1]), percent))


def shingle_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles and component_id.

    ``n_shingles`` counts the distinct shingles of ``words`` words, A to Z
    lower-cased. Two documents are linked if they share ``percent`` or more of
    all shingles in either; ``component_id`` is the smallest key that links
    lead to. Documents without words (null texts too) are linked with nothing.
    Repeated rows are each returned. A document without a key joins equal ones
    only. Shingles are told apart by 64-bit hashes. Other columns are not
    read. An empty table gives an empty result.
    """
    marked, counts = _marked(docs, key, text, words)
    full = marked.where("id is not null")
    distinct = stored(full.groupBy("id").agg(F.min(key).alias("least"), F.first("bits").alias("bits")), "distinct-sets")
    families = stored(connected(_families(docs, distinct.select("id", "bits"), text, counts, words, percent)).toDF("id", "family"), "families")

    # only sets that may have partners are made again, from one document each
    chosen = distinct.join(families, "id", "left_semi").select(F.col("least").alias(key))

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            full = [s for s in shingle_sets(rows[text], words) if len(s)]
            yield pd.DataFrame({"id": np.array([_set_id(s) for s in full], np.int64), "shingles": pd.Series([s.view(np.int64) for s in full], dtype=object)})

    sets = stored(docs.select(key, text).join(chosen, key, "left_semi").mapInPandas(made, "id long, shingles array<long>"), "shingles")
    links = _family_links(sets.join(families, "id").select("family", "id", "shingles"), percent)

    roots = connected(links).toDF("id", "root")
    owner = distinct.select("id", "least").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    least = owner.groupBy("root").agg(F.min("least").alias("component_id"))
    grouped = full.join(owner.join(least, "root").select("id", "component_id"), "id")
    alone = marked.where("id is null").withColumn("component_id", F.col(key))
    return grouped.select(key, F.col("n").alias("n_shingles"), "component_id").union(alone.select(key, "n", "component_id"))


def document_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share most of their shingles."""
    return shingle_groups(Tables(spark, folder).documents)
