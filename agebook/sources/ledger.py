"""The stored ledger: one row per tenant, month and customer.

``ledger_scan`` reads the stored documents as flat typed rows. Because loads
repeat keys, most reports read ``stored_ledger`` instead: the latest load of
each (tenant, month, customer). Models train on ``training_ledger``, which
also merges spellings that clean to the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.months import ledger_month
from agebook.functions.names import Corrections

# Flat bucket columns and the nested aging fields they come from.
AGING_FIELDS = {
    "b_current": "current",
    "b0_30": "0_30",
    "b31_60": "31_60",
    "b61_90": "61_90",
    "b90_plus": "90_plus",
}
BUCKETS = list(AGING_FIELDS)
AGED = ["b0_30", "b31_60", "b61_90", "b90_plus"]
AUDIT = ["model_version", "approved_at", "approved_by", "approval_comment", "origin"]
KEY = ["client_id", "month", "description"]


def ledger_scan(
    ar_ledger: DataFrame,
    tenants: Sequence[str] | None = None,
    month_from: str | None = None,
    month_to: str | None = None,
    include_predicted: bool = True,
    audit: bool = False,
) -> DataFrame:
    """Flat typed ledger rows; a null aging field (or null aging) reads as 0.

    Rows whose month is not a valid ``YYYY-MM`` are dropped. Tenant and month
    filters are simple column predicates so they reach the parquet scan.
    """
    df = ar_ledger
    if tenants is not None:
        df = df.where(F.col("client_id").isin(list(tenants)))
    if month_from is not None:
        df = df.where(F.col("month") >= month_from)
    if month_to is not None:
        df = df.where(F.col("month") <= month_to)
    if not include_predicted:
        df = df.where(~F.col("predicted"))
    month = ledger_month(F.col("month"))
    cols = [
        "client_id",
        month.alias("month"),
        "description",
        *[F.coalesce(F.col("aging").getField(f), F.lit(0.0)).alias(b) for b, f in AGING_FIELDS.items()],
        "total",
        "predicted",
        "created_at",
    ]
    if audit:
        cols += AUDIT
    return df.where(month.isNotNull()).select(*cols)


def latest_per_key(df: DataFrame, key: Sequence[str], extra_order: Sequence = ()) -> DataFrame:
    """Keep each key's row with the latest ``created_at`` (ties: greatest total).

    ``row_number() = 1`` lets Spark apply a partial per-key limit before the
    shuffle, so repeated loads of a key are thinned map-side.
    """
    order = [F.col("created_at").desc(), F.col("total").desc(), *extra_order]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stored_ledger(ar_ledger: DataFrame, audit: bool = True) -> DataFrame:
    """One row per (client_id, month, description): the latest load wins."""
    rows = ledger_scan(ar_ledger, audit=audit)
    return latest_per_key(rows, KEY, [F.col(b).desc() for b in BUCKETS])


def training_ledger(stored: DataFrame, corrections: Corrections) -> DataFrame:
    """Stored rows with cleaned names; spellings that clean alike are merged
    by keeping the latest load (ties: greatest total)."""
    cleaned = corrections.clean(stored.withColumnRenamed("description", "raw_description"),
                                "raw_description", "description")
    return latest_per_key(cleaned, KEY, [F.col("raw_description").desc()])
