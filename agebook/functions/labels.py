"""Header labels that identify a sheet's columns (upload and batch dialects)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agebook.functions.text import squeeze

# Header texts that name the customer column (whole normalised cell).
NAME_SYNONYMS = [
    "description", "desc", "customer", "customer name", "account", "account name",
    "name", "invoice", "detail", "department", "project", "category",
]
# Totals accepted as the total column.
TOTAL_SYNONYMS = ["total", "grand total", "balance", "total balance", "overall total", "amount total"]

# Between the two bounds of a bucket: nothing, '_', or a run of '-', 't', 'o', spaces.
_SEP = r"(?:_|[-to ]*)"
_DAYS = r"(?: days)?"
B0_30 = rf"^[01]{_SEP}30{_DAYS}$"
B31_60 = rf"^31{_SEP}60{_DAYS}$"
B61_90 = rf"^61{_SEP}90{_DAYS}$"
_OVER_90_DETECT = r"90 ?\+?|90 ?plus|over ?90|> ?90|greater ?than ?90|91\+?"
B90_PLUS = rf"^(?:{_OVER_90_DETECT}|91 ?and ?over){_DAYS}$"
CURRENT = r"^(?:current|curr)$"
TOTAL = "^(?:" + "|".join(TOTAL_SYNONYMS) + ")$"

# Labels that mark a header row in the detection step (a narrower list).
HEADER_MARK = (
    rf"^(?:current|total|grand total)$|^[01]{_SEP}30{_DAYS}$|^31{_SEP}60{_DAYS}$"
    rf"|^61{_SEP}90{_DAYS}$|^(?:{_OVER_90_DETECT}){_DAYS}$"
)

ROLE_PATTERNS = {
    "current_col": CURRENT,
    "b0_30_col": B0_30,
    "b31_60_col": B31_60,
    "b61_90_col": B61_90,
    "b90_plus_col": B90_PLUS,
    "total_col": TOTAL,
}

# Batch dialect: substrings of the lower-cased header.
BATCH_SUBSTRINGS = {
    "name_col": ["description", "customer", "name"],
    "current_col": ["current"],
    "b0_30_col": ["1-30", "0-30", "1 – 30", "0 – 30", "1 –30", "0 –30", "1 - 30", "0 - 30"],
    "b31_60_col": ["31-60", "31 – 60", "31 - 60"],
    "b61_90_col": ["61-90", "61 – 90", "61 - 90"],
    "b90_plus_col": ["91 and over", "90+", "90 plus", "90 and over", "over 90"],
    "total_col": ["total"],
}


def normalise_label(c: Column) -> Column:
    """Trimmed, lower-cased, en/em dashes as '-', white space collapsed."""
    return squeeze(F.translate(F.lower(F.coalesce(c, F.lit(""))), "–—", "--"))
