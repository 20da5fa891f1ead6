"""How corpus filters interact: what each removes in every order they may run in.

Every document has a mask of the filters it fails. A recursive query extends
each order by the filters not yet used, carrying the bits already applied, and
tells at each level what the next filter does to a document of each mask.
Those few rows meet the counts of documents by part and mask at the end, so
the recursion stays as small for a huge corpus as for a small one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agebook.llm.storage import stored
from agebook.sources.tables import Tables

#: The filters by letter, with their bits.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

#: A text fails A below this many words, B below this share of distinct words in percent,
#: C above this share of capital letters in percent, D if it holds one of these characters.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 50, 65, 5, "#$%&*|"

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes of a text whose words are held at once.
AT_ONCE = 1 << 22

ORDERS = f"""
WITH RECURSIVE steps AS (
  SELECT mask, '' AS prefix, CAST(NULL AS STRING) AS letter, 0 AS applied, 0 AS step,
         0 AS kept, 0 AS removed, 0 AS redundant, 0 AS unique_fails
  FROM {{masks}}
  UNION ALL
  SELECT mask, concat(prefix, f.letter), f.letter, applied | bit, step + 1,
         CAST(mask & (applied | bit) = 0 AS INT),
         CAST(mask & bit <> 0 AND mask & applied = 0 AS INT),
         CAST(mask & bit <> 0 AND mask & applied <> 0 AS INT),
         CAST(mask = bit AS INT)
  FROM steps JOIN (VALUES {', '.join(map(str, FILTERS.items()))}) f(letter, bit) ON applied & bit = 0
)
SELECT mask, prefix, letter, step, kept, removed, redundant, unique_fails FROM steps WHERE step > 0
"""


def _distinct_words(text: bytes) -> tuple[int, int]:
    """Words and distinct words of a text, some megabytes at a time."""
    if len(text) <= AT_ONCE:
        words = text.split()
        return len(words), len(set(words))
    count, seen, rest = 0, set(), b""
    for at in range(0, len(text), AT_ONCE):
        part = rest + text[at:at + AT_ONCE]
        words = part.split()
        rest = words.pop() if words and not part[-1:].isspace() else b""
        count += len(words)
        seen.update(words)
    return count + bool(rest), len(seen | {rest} if rest else seen)


def text_mask(text: str | None) -> int:
    """Bits of the filters A to D that a text fails; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words, distinct = _distinct_words(raw)
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (FILTERS["A"] * (words < LEAST_WORDS) | FILTERS["B"] * (100 * distinct < LEAST_DISTINCT * words)
            | FILTERS["C"] * (100 * capitals > MOST_CAPITALS * len(text)) | FILTERS["D"] * any(c in text for c in SYMBOLS))


def _masks(text: Column) -> Column:
    @F.pandas_udf("int")
    def masks(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((text_mask(t) for t in texts), np.int32, len(texts)))

    return masks(text)


def _is_one(column: str) -> Column:
    return F.coalesce(F.max(F.col(column) == 1), F.lit(False)).cast("int")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (a document's source, null as empty), order of filters and step.

    Counts of documents within the part: ``kept`` after the step, ``removed``
    by it, ``redundant`` (its filter fails them, but they went earlier),
    ``unique_fails`` (only its filter fails them), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``: what its filter removes,
    summed over all orders.

    A null text is empty. E fails documents whose text a smaller ``doc_id``
    has anywhere in the table; repeated rows of one ``doc_id`` don't fail each
    other, nor do rows without one. Repeated labels count if one of them says
    so. Other columns are not read. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    facts = stored(docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                               F.unhex(F.sha2(text, 256)).alias("same"), _masks(text).alias("mask")), "filter-facts")
    first = facts.groupBy("same").agg(F.min("doc_id").alias("first"))
    marks = labels.groupBy("doc_id").agg(_is_one("quality").alias("good"), _is_one("toxic").alias("toxic"))
    repeats = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    cells = (facts.join(first, "same").join(marks, "doc_id", "left")
             .groupBy("part", F.col("mask").bitwiseOR(repeats * FILTERS["E"]).alias("mask"))
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    cells = stored(cells, "filter-cells")

    masks = cells.select("mask").distinct().coalesce(1)  # 32 at most
    steps = stored(docs.sparkSession.sql(ORDERS, masks=masks), "filter-steps")
    counts = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "letter", "step").agg(
        *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")],
        F.sum(F.col("removed") * F.col("good")).alias("good_lost"), F.sum(F.col("removed") * F.col("toxic")).alias("toxic_lost"))
    whole = steps.where(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = whole.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("k"))
    orders = orders.select("filter_order", F.expr("substr(filter_order, 1, k)").alias("prefix"))
    return counts.join(F.broadcast(orders), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' interaction over all documents, for each source."""
    tables = Tables(spark, folder)
    return audit(tables.documents, tables.labels)
