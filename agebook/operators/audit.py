"""The stored ledger against the uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agebook.functions.names import Corrections, add_clean_key
from agebook.sources.ledger import BUCKETS, KEY, latest_per_key, ledger_scan

CUSTOMER = ["client_id", "month", "clean_key"]


def uploaded_balances(rows: DataFrame, resolved: DataFrame, corr: Corrections) -> DataFrame:
    """Balances by customer and month from the newest upload that has them.

    ``rows`` are customer rows with the ``uploaded_at`` of their workbook. In an
    upload the last row of a name counts; other spellings of it add up. Rows of
    names that match no tenant are left out.
    """
    known = resolved.where("matched_id is not null").select("client_name", F.col("matched_id").alias("client_id"))
    named = add_clean_key(rows.join(known, "client_name"), "description", "clean_key", corr)
    file = ["uploaded_at", "upload_id"]
    last = named.repartition(*CUSTOMER).groupBy(*CUSTOMER, *file, "description").agg(
        F.max(F.struct("sheet_idx", "row_idx", *BUCKETS)).alias("b"))
    files = last.groupBy(*CUSTOMER, *file).agg(*[F.sum(f"b.{b}").alias(b) for b in BUCKETS])
    newest = files.groupBy(*CUSTOMER).agg(F.max(F.struct(*file, *BUCKETS)).alias("b"))
    return newest.select(*CUSTOMER, *[F.col(f"b.{b}").alias(b) for b in BUCKETS])


def booked_balances(ar_ledger: DataFrame, corr: Corrections) -> DataFrame:
    """Actual balances by customer and month as stored, in whole units."""
    latest = latest_per_key(ledger_scan(ar_ledger, include_predicted=False), KEY, [F.col(b).desc() for b in BUCKETS])
    named = add_clean_key(latest, "description", "clean_key", corr)
    return named.groupBy(*CUSTOMER).agg(*[F.sum(F.bround(F.col(b), 0).cast("long")).alias(b) for b in BUCKETS])


def ledger_audit(uploaded: DataFrame, booked: DataFrame) -> DataFrame:
    """Customers that are missing, extra, changed or the same in the ledger,
    for the client months that were uploaded."""
    months = uploaded.select("client_id", "month").distinct()
    sides = [df.select(*CUSTOMER, F.struct(*BUCKETS).alias(name), sum((F.col(b) for b in BUCKETS[1:]), F.col(BUCKETS[0])).alias(total))
             for df, name, total in ((uploaded, "_u", "uploaded"), (booked.join(months, ["client_id", "month"], "left_semi"), "_s", "stored"))]
    status = F.when(F.col("_s").isNull(), "missing").when(F.col("_u").isNull(), "extra").when(F.col("_u") == F.col("_s"), "same").otherwise("changed")
    return sides[0].join(sides[1], CUSTOMER, "full").select(*CUSTOMER, status.alias("status"), "uploaded", "stored")
