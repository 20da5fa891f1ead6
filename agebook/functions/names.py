"""Customer-name cleaning and the three matching keys.

Names are typed by people, so the same customer appears as ``Acme Sloutions``
and ``ACME SOLUTIONS``. ``name_clean`` collapses white space and fixes known
misspellings word by word (keeping upper or title case and trailing
punctuation); the keys give case-free ways to match names across months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agebook.functions.text import squeeze, strip

TRAILING_PUNCT = ".,!?;:"


class Corrections:
    """A misspelling list (``wrong`` -> ``correct``, both lower case).

    The list is a dictionary kept by hand, which does not grow with the data.
    It becomes a map literal, so cleaning is a projection wherever it is used.
    """

    def __init__(self, typos: DataFrame):
        pairs = sorted((r["wrong"], r["correct"]) for r in typos.select("wrong", "correct").dropna().dropDuplicates(["wrong"]).collect())
        literal = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
        self.map = literal if pairs else literal.cast("map<string,string>")

    def clean(self, df: DataFrame, col: str, out: str) -> DataFrame:
        """Add ``out`` = the cleaned form of ``df[col]``."""
        return df.withColumn(out, name_clean_expr(F.col(col), self.map))


def _fix_word(w: Column, fix: Column) -> Column:
    core = F.regexp_extract(w, r"^(.*?)[.,!?;:]*$", 1)
    punct = F.substring(w, F.length(core) + 1, F.length(w))
    is_upper = (F.upper(w) == w) & (F.lower(w) != w)
    is_title = (F.initcap(F.lower(w)) == w) & (F.lower(w) != w)
    cased = F.when(is_upper, F.upper(fix)).when(is_title, F.initcap(fix)).otherwise(fix)
    return F.when(fix.isNull(), w).otherwise(F.concat(cased, punct))


def _core(w: Column) -> Column:
    return F.lower(F.regexp_extract(w, r"^(.*?)[.,!?;:]*$", 1))


def name_clean_expr(c: Column, corrections: Column) -> Column:
    """Cleaned name as one expression over a map literal of corrections."""
    words = F.split(squeeze(F.coalesce(c, F.lit(""))), " ")
    fixed = F.transform(words, lambda w: _fix_word(w, F.try_element_at(corrections, _core(w))))
    return F.array_join(fixed, " ")


def plain_key(c: Column) -> Column:
    """Trimmed, lower-cased name."""
    return F.lower(strip(c))


def loose_key(c: Column) -> Column:
    """Lower-cased name with runs of - _ , . ; : / \\ read as one space."""
    return squeeze(F.regexp_replace(F.lower(c), r"[-_,.;:/\\]+", " "))


def clean_key_expr(c: Column, corrections: Column) -> Column:
    """Lower-cased cleaned name."""
    return F.lower(name_clean_expr(c, corrections))


def add_clean_key(df: DataFrame, col: str, out: str, corr: Corrections) -> DataFrame:
    """Add ``out`` = lower-cased cleaned form of ``df[col]``."""
    tmp = f"_{out}_clean"
    return corr.clean(df, col, tmp).withColumn(out, F.lower(F.col(tmp))).drop(tmp)
