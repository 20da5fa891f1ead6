"""Month parsing: ledger months, request months and sheet names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored ledger month: four digits, a dash and a two-digit month 01-12.
LEDGER_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
# A requested month: four digits, a dash and a month 1-12 of one or two digits.
REQUEST_MONTH = r"^[0-9]{4}-(0?[1-9]|1[0-2])$"

# Month words accepted in sheet names, by month number.
MONTH_WORDS = {
    1: ["jan", "january"],
    2: ["feb", "february"],
    3: ["mar", "march"],
    4: ["apr", "april"],
    5: ["may"],
    6: ["jun", "june"],
    7: ["jul", "july"],
    8: ["aug", "august"],
    9: ["sep", "sept", "september"],
    10: ["oct", "october"],
    11: ["nov", "november"],
    12: ["dec", "december"],
}


def ledger_month(c: Column) -> Column:
    """First-of-month date of a valid ``YYYY-MM`` text, else null."""
    return F.when(c.rlike(LEDGER_MONTH), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))


def request_month(c: Column) -> Column:
    """First-of-month date of a requested ``YYYY-M`` or ``YYYY-MM``, else null."""
    ok = c.rlike(REQUEST_MONTH)
    return F.when(
        ok,
        F.make_date(
            F.substring(c, 1, 4).cast("int"), F.substring_index(c, "-", -1).cast("int"), F.lit(1)
        ),
    )


def month_text(d: Column) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")


def _word_month(lowered: Column, boundary: bool) -> Column:
    """Month number of the first month word (in calendar order) found."""
    cases = None
    for num, words in MONTH_WORDS.items():
        alt = "|".join(sorted(words, key=len, reverse=True))
        pattern = rf"\b(?:{alt})\b" if boundary else alt
        cond = lowered.rlike(pattern)
        cases = F.when(cond, F.lit(num)) if cases is None else cases.when(cond, F.lit(num))
    return cases


def _valid(year: Column, month: Column) -> Column:
    return F.when(
        year.isNotNull() & month.isNotNull() & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def upload_sheet_month(sheet: Column) -> Column:
    """Month of an uploaded sheet from its name, by a fixed list of formats.

    In order: a whole-word month name with a 19xx/20xx year anywhere; ``20YY-M``
    or ``20YY M``; a month name glued to its year (``dec2020``); ``M YYYY``.
    Names matching none, or giving an impossible month, give null.
    """
    s = F.lower(F.translate(sheet, "_/", "  "))
    all_words = "|".join(sorted((w for ws in MONTH_WORDS.values() for w in ws), key=len, reverse=True))

    year1 = F.regexp_extract(s, r"(20[0-9]{2}|19[0-9]{2})", 1)
    word = _word_month(s, boundary=True)
    rule1 = F.when((year1 != "") & word.isNotNull(), F.make_date(year1.cast("int"), word, F.lit(1)))

    m2 = r"(20[0-9]{2})[- ]([0-9]{1,2})"
    rule2 = _valid(
        F.nullif(F.regexp_extract(s, m2, 1), F.lit("")).cast("int"),
        F.nullif(F.regexp_extract(s, m2, 2), F.lit("")).cast("int"),
    )

    m3 = rf"(?<![a-z])({all_words})((?:19|20)[0-9]{{2}})(?![0-9])"
    glued = F.regexp_extract(s, m3, 1)
    rule3 = F.when(
        glued != "", F.make_date(F.regexp_extract(s, m3, 2).cast("int"), _word_month(glued, False), F.lit(1))
    )

    m4 = r"(?<![0-9])([0-9]{1,2}) ([0-9]{4})(?![0-9])"
    rule4 = _valid(
        F.nullif(F.regexp_extract(s, m4, 2), F.lit("")).cast("int"),
        F.nullif(F.regexp_extract(s, m4, 1), F.lit("")).cast("int"),
    )
    return F.coalesce(rule1, rule2, rule3, rule4)


def batch_sheet_month(sheet: Column) -> Column:
    """Month of a sheet under the strict batch rule: a month name, an optional
    separator and a four-digit year (every calendar month is accepted)."""
    s = F.lower(sheet)
    all_words = "|".join(sorted((w for ws in MONTH_WORDS.values() for w in ws), key=len, reverse=True))
    pat = rf"\b({all_words})[\s_\-/]*([0-9]{{4}})(?![0-9])"
    word = F.regexp_extract(s, pat, 1)
    return F.when(
        word != "", F.make_date(F.regexp_extract(s, pat, 2).cast("int"), _word_month(word, False), F.lit(1))
    )
