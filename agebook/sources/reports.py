"""Report records for export: nested aging and provenance flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAGS = ["is_override", "user_added", "auto_generated", "is_new", "is_adjustment"]


def report_records(latest_approvals: DataFrame) -> DataFrame:
    """One record per approved line with a nested aging record (nulls kept)
    and the provenance flags (null read as false)."""
    ex = latest_approvals.select("client_id", "target_month", F.posexplode("predictions").alias("line", "p"))
    aging = F.struct(
        F.col("p.current").alias("current"), F.col("p.b0_30").alias("0_30"), F.col("p.b31_60").alias("31_60"),
        F.col("p.b61_90").alias("61_90"), F.col("p.b90_plus").alias("90_plus"),
    )
    return ex.select(
        "client_id", "target_month", F.col("line").cast("int"), F.col("p.description").alias("description"),
        aging.alias("aging"), F.col("p.total").alias("total"),
        *[F.coalesce(F.col("p")[f], F.lit(False)).alias(f) for f in FLAGS],
    )


AMOUNTS = ["current", "b0_30", "b31_60", "b61_90", "b90_plus", "total"]
CSV_HEADER = {
    "description": "Description", "current": "Current", "b0_30": "0-30 Days", "b31_60": "31-60 Days",
    "b61_90": "61-90 Days", "b90_plus": "90+ Days", "total": "Total", "source": "Source",
}


def csv_lines(latest_approvals: DataFrame) -> DataFrame:
    """The lines of each approved report in whole amounts, cut toward zero,
    with where each line comes from, and a total line (null ``line``).

    NaN and infinite amounts count as missing: a missing bucket is 0, a missing
    current is the 0-30 bucket, a missing total is the sum of the aged buckets.
    """
    ex = latest_approvals.select("client_id", "target_month", F.posexplode("predictions").alias("line", "p"))

    def known(name: str) -> Column:
        x = F.col("p")[name]
        return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)

    aged = {b: F.coalesce(known(b), F.lit(0.0)) for b in AMOUNTS[1:5]}
    amounts = {"current": F.coalesce(known("current"), aged["b0_30"]), **aged,
               "total": F.coalesce(known("total"), sum(list(aged.values())[1:], aged["b0_30"]))}
    flags = F.concat_ws("+", *[F.when(F.col("p")[f], F.lit(f)) for f in FLAGS])
    lines = ex.select(
        "client_id", "target_month", F.col("line").cast("int"), F.col("p.description").alias("description"),
        *[a.cast("long").alias(n) for n, a in amounts.items()],
        F.when(flags == "", F.lit("carried")).otherwise(flags).alias("source"))
    totals = lines.groupBy("client_id", "target_month").agg(*[F.sum(n).alias(n) for n in AMOUNTS])
    totals = totals.withColumns({"line": F.lit(None).cast("int"), "description": F.lit("Total"), "source": F.lit("total")})
    return lines.unionByName(totals)
