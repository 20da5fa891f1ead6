"""Approved forecasts as inputs to the balancing steps.

An approved forecast is the newest approval of a (tenant, target month): its
prediction list exploded to one row per line. The prior month is the stored
ledger of the calendar month before the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.months import ledger_month
from agebook.functions.names import Corrections, add_clean_key
from agebook.sources.ledger import AGED

FLAGS = ["is_override", "user_added", "auto_generated", "is_new", "is_adjustment"]
NUMS = {"b_current": "current", "b0_30": "b0_30", "b31_60": "b31_60", "b61_90": "b61_90",
        "b90_plus": "b90_plus", "total": "total"}


def newest_approvals(approvals: DataFrame) -> DataFrame:
    """The newest approval of each (client_id, target_month)."""
    w = Window.partitionBy("client_id", "target_month").orderBy(F.col("approved_at").desc(),
                                                                F.col("approval_id").desc())
    return approvals.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def approved_forecast(approvals: DataFrame) -> DataFrame:
    """One row per line of each newest approval; null numbers read as 0 and
    null flags as false; ``fresh`` marks user-added or generated lines."""
    latest = newest_approvals(approvals)
    ex = latest.select(
        "approval_id", "client_id", "target_month", ledger_month(F.col("target_month")).alias("month"),
        F.posexplode("predictions").alias("line", "p"),
    )
    df = ex.select(
        "approval_id", "client_id", "target_month", "month", F.col("line").cast("int"),
        F.col("p.description").alias("description"),
        *[F.coalesce(F.col("p")[src], F.lit(0.0)).alias(dst) for dst, src in NUMS.items()],
        *[F.coalesce(F.col("p")[f], F.lit(False)).alias(f) for f in FLAGS],
    )
    return df.withColumn("fresh", F.col("user_added") | F.col("auto_generated"))


def column_targets(forecast: DataFrame) -> DataFrame:
    """Control totals derived from a forecast's own column sums S:
    0-30 floor(1.1 S) + 1, 31-60 and 61-90 floor(0.9 S), 90+ S + 7 rounded half to even."""
    s = forecast.groupBy("approval_id").agg(*[F.sum(c).alias(c) for c in AGED])
    return s.select(
        "approval_id",
        (F.floor(F.col("b0_30") * 1.1) + 1).cast("long").alias("t0_30"),
        F.floor(F.col("b31_60") * 0.9).cast("long").alias("t31_60"),
        F.floor(F.col("b61_90") * 0.9).cast("long").alias("t61_90"),
        F.bround(F.col("b90_plus") + 7, 0).cast("long").alias("t90_plus"),
    )


def approval_prior(forecast: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows of the month before each approval's target, numbered by
    load time then name (``row_ord``)."""
    keys = forecast.select("approval_id", "client_id", F.add_months("month", -1).alias("month")).distinct()
    rows = keys.join(stored, ["client_id", "month"])
    w = Window.partitionBy("approval_id").orderBy("created_at", "description")
    return rows.withColumn("row_ord", F.row_number().over(w).cast("int"))


def caps_attach(forecast: DataFrame, prior: DataFrame, corr: Corrections) -> DataFrame:
    """Aging caps from the prior-month customer with the same clean key (the
    latest such row): debt ages one bucket a month and totals cannot grow."""
    f = add_clean_key(forecast.select("approval_id", "line", "description"), "description", "ckey", corr)
    p = add_clean_key(prior, "description", "ckey", corr)
    best = p.groupBy("approval_id", "ckey").agg(
        F.max_by(F.struct("b0_30", "b31_60", "b61_90", "b90_plus", "total"), F.col("row_ord")).alias("c")
    )
    return f.join(best, ["approval_id", "ckey"], "left").select(
        "approval_id", "line",
        F.col("c.b0_30").alias("cap31_60"), F.col("c.b31_60").alias("cap61_90"),
        (F.col("c.b61_90") + F.col("c.b90_plus")).alias("cap90_plus"), F.col("c.total").alias("cap_total"),
    )


def new_row_rule(forecast: DataFrame, prior: DataFrame, corr: Corrections) -> DataFrame:
    """Mark lines whose customer was absent last month; new and fresh lines
    keep only their 0-30 balance."""
    f = add_clean_key(forecast, "description", "ckey", corr)
    p = add_clean_key(prior.select("approval_id", "description"), "description", "ckey", corr)
    known = p.select("approval_id", "ckey").distinct().withColumn("_known", F.lit(True))
    df = f.join(known, ["approval_id", "ckey"], "left").withColumn("is_new", F.col("_known").isNull())
    young = F.col("is_new") | F.col("fresh")
    return df.select(
        "approval_id", "line", "is_new", "b0_30",
        *[F.when(young, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in ["b31_60", "b61_90", "b90_plus"]],
    )


def report_order(forecast: DataFrame, prior: DataFrame, corr: Corrections) -> DataFrame:
    """Report position: last month's customers first in their earlier order,
    then the others in line order."""
    f = add_clean_key(forecast.select("approval_id", "line", "description"), "description", "ckey", corr)
    p = add_clean_key(prior.select("approval_id", "description", "row_ord"), "description", "ckey", corr)
    pos = p.groupBy("approval_id", "ckey").agg(F.min("row_ord").alias("prior_pos"))
    df = f.join(pos, ["approval_id", "ckey"], "left")
    w = Window.partitionBy("approval_id").orderBy(F.col("prior_pos").asc_nulls_last(), F.col("line"))
    return df.select("approval_id", "line", F.col("prior_pos").cast("int"),
                     F.row_number().over(w).cast("int").alias("position"))


def empty_bucket_repair(forecast: DataFrame) -> DataFrame:
    """A line with a positive total but empty aged buckets gets the whole
    total as its 0-30 and current balance."""
    aged = sum((F.col(c) for c in AGED[1:]), F.col(AGED[0]))
    fix = (F.col("total") > 0) & (aged == 0)
    return forecast.select(
        "approval_id", "line",
        F.when(fix, F.col("total")).otherwise(F.col("b_current")).alias("b_current"),
        F.when(fix, F.col("total")).otherwise(F.col("b0_30")).alias("b0_30"),
        "b31_60", "b61_90", "b90_plus", "total", fix.alias("repaired"),
    )


def gap_candidates(forecast: DataFrame, ranking: DataFrame, corr: Corrections,
                   top: int = 100, keep: int = 50) -> DataFrame:
    """Up to ``keep`` best-ranked historical customers of the tenant (from the
    top ``top``) that are not already in the forecast."""
    heads = forecast.select("approval_id", "client_id").distinct()
    cands = heads.join(ranking.where(F.col("rank") <= top).select("client_id", "description", "rank"), "client_id")
    cands = add_clean_key(cands, "description", "ckey", corr)
    present = add_clean_key(forecast.select("approval_id", "description"), "description", "ckey", corr)
    present = present.select("approval_id", "ckey").distinct()
    left = cands.join(present, ["approval_id", "ckey"], "left_anti")
    w = Window.partitionBy("approval_id").orderBy("rank")
    return left.withColumn("cand_ord", F.row_number().over(w).cast("int")).where(F.col("cand_ord") <= keep).select(
        "approval_id", "cand_ord", "description", "rank"
    )


def adjustment_candidate(forecast: DataFrame, prior: DataFrame, stored: DataFrame, adjusted: DataFrame,
                         corr: Corrections, fallback: str = "Adjustment Client") -> DataFrame:
    """For approvals that needed an adjustment line, suggest the dormant
    customer seen earliest who is in neither the prior month nor the forecast."""
    heads = forecast.select("approval_id", "client_id", "month").distinct().join(
        adjusted.select("approval_id").distinct(), "approval_id"
    )
    hist = stored.select("client_id", F.col("month").alias("m"), "description")
    past = heads.join(hist, "client_id").where(F.col("m") < F.col("month"))
    past = past.groupBy("approval_id", "description").agg(F.min("m").alias("first_month"))
    past = add_clean_key(past, "description", "ckey", corr)
    seen = add_clean_key(prior.select("approval_id", "description"), "description", "ckey", corr).select(
        "approval_id", "ckey"
    ).unionByName(
        add_clean_key(forecast.select("approval_id", "description"), "description", "ckey", corr).select(
            "approval_id", "ckey")
    ).distinct()
    cands = past.join(seen, ["approval_id", "ckey"], "left_anti")
    best = cands.groupBy("approval_id").agg(
        F.min(F.struct("first_month", "description")).alias("b")
    ).select("approval_id", F.col("b.description").alias("suggestion"))
    return heads.select("approval_id").join(best, "approval_id", "left").select(
        "approval_id", F.coalesce("suggestion", F.lit(fallback)).alias("suggestion")
    )
