"""Text helpers that treat every Unicode white-space character alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Unicode-aware class: includes tabs, no-break and other spaces,
# which Spark's trim() would leave in place.
WS = r"(?U)\s"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind. Printable ASCII
    with none at its ends, the usual case, is seen at once and left as it is."""
    clean = c.rlike(r"^[!-~](?:[ -~]*[!-~])?\z")
    return F.when(clean, c).otherwise(F.regexp_replace(c, r"^(?U)\s+|(?U)\s+$", ""))


def squeeze(c: Column) -> Column:
    """Collapse every white-space run to one space and strip the ends."""
    clean = c.rlike(r"^[!-~](?:[ -~]*[!-~])?\z") & ~c.contains("  ")
    spaced = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.when(clean, c).otherwise(F.regexp_replace(spaced, "^ | $", ""))


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | ~c.rlike(r"(?U)\S")
