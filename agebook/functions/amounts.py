"""Money parsing for the two ingest dialects.

*Upload* is lenient: it extracts the first number from text such as
``CAD 75.25``. *Batch* is strict: anything but a clean literal becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agebook.functions.text import strip

# A decimal literal in the usual programming-language sense: optional sign,
# digits with single underscores, optional fraction and exponent, or the
# special values inf / infinity / nan (any case).
_DIGITS = r"[0-9](?:_?[0-9])*"
DECIMAL_LITERAL = (
    rf"^[+-]?(?:(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:inf|infinity|nan))$"
)

# What most cells hold; it is read without the steps for other notations.
PLAIN_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?\z"

# Text meaning "no value" in the upload dialect (compared lower-cased).
UPLOAD_NULL_TOKENS = ["", "na", "n/a", "nan", "none"]
# A lone dash of any kind means zero.
DASH_TOKENS = ["-", "–", "—"]


def read_decimal(text: Column) -> Column:
    """Parse ``text`` as a decimal literal, null when it is not one."""
    return F.when(text.rlike(DECIMAL_LITERAL), F.regexp_replace(text, "_", "").try_cast("double"))


def upload_amount(value: Column) -> Column:
    """Upload-dialect amount of a cell, or null."""
    s = strip(value)
    body = F.regexp_replace(F.regexp_replace(s, r"[$,]", ""), r"\(", "-")
    body = F.regexp_replace(F.regexp_replace(body, r"\)", ""), r"(?U)\s+", "")
    first = F.regexp_extract(body, r"-?[0-9]+(?:\.[0-9]+)?", 0)
    return (
        F.when(value.rlike(PLAIN_NUMBER), value.try_cast("double"))
        .when(value.isNull() | F.lower(s).isin(UPLOAD_NULL_TOKENS), F.lit(None).cast("double"))
        .when(s.isin(DASH_TOKENS), F.lit(0.0))
        .otherwise(F.coalesce(read_decimal(body), F.when(first != "", first.try_cast("double"))))
    )


def batch_amount(value: Column) -> Column:
    """Batch-dialect amount of text: a clean literal, enclosing parentheses
    negating (``(42)`` is -42, ``( 42)`` is not a number); anything else is 0."""
    s = strip(F.regexp_replace(value, r"[$,]", ""))
    plain = F.when(value.rlike(PLAIN_NUMBER), value.try_cast("double"))
    wrapped = s.startswith("(") & s.endswith(")") & (F.length(s) >= 2)
    negated = strip(F.concat(F.lit("-"), s.substr(F.lit(2), F.length(s) - 2)))
    parsed = F.when(wrapped, read_decimal(negated)).otherwise(read_decimal(s))
    return F.coalesce(plain, parsed, F.lit(0.0))


def positive(x: Column) -> Column:
    """x > 0 with NaN counting as not positive (Spark orders NaN above every number)."""
    return (x > 0) & ~F.isnan(x)


def whole_units(amount: Column) -> Column:
    """Round half-to-even to whole units; non-finite values count as missing."""
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < F.lit(9.0e18))
    return F.when(finite, F.bround(amount, 0).cast("long"))
