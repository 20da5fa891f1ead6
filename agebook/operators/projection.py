"""Projecting next month's aging report from the prior month.

Debt ages one bucket a month: current becomes 0-30, 0-30 becomes 31-60 and
so on, with roll, retention and loss rates drawn per row from a hash of the
row key (``agebook.functions.hashing``), so a projection is reproducible on
any cluster. Every operator here is a projection or an equi-join over the
prior rows of all requests at once; windows are partitioned by request.

Column names: prior buckets ``p_current, p0_30, p31_60, p61_90, p90_plus``
and prior total ``pt``; projected buckets ``n0_30, n31_60, n61_90, n90_plus``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.hashing import SEED, uniform
from agebook.functions.months import month_text
from agebook.functions.names import Corrections, add_clean_key, loose_key, plain_key
from agebook.operators.allocate import largest_remainder

NEW = ["n0_30", "n31_60", "n61_90", "n90_plus"]
SOURCES = ["p_current", "p0_30", "p31_60"]


def _u(a: float, b: float, tag: str) -> Column:
    return uniform(a, b, SEED, F.col("client_id"), month_text(F.col("target_month")), F.col("description"), tag)


def _source(k: int) -> Column:
    return F.col(SOURCES[k]) if k < 3 else F.col("p61_90") + F.col("p90_plus")


def roll_forward(prior: DataFrame) -> DataFrame:
    """Age each prior balance one bucket with hash-derived rates; positive
    results lose 5-10%, the first three are capped at 80% of their source,
    and positive results are truncated to whole units."""
    rates = {
        "_r0": _u(0.6, 0.8, "r0"), "_r1": _u(0.6, 0.8, "r1"), "_r2": _u(0.6, 0.8, "r2"),
        "_r3": _u(0.5, 0.7, "r3"),
        "_ret": F.when(F.col("pt") < 1000, _u(0.7, 0.9, "ret")).otherwise(_u(0.8, 0.95, "ret")),
        **{f"_l{k}": _u(0.05, 0.10, f"l{k}") for k in range(4)},
    }
    df = prior.withColumns(rates).withColumns({
        "_v0": F.col("p_current") * F.col("_r0"),
        "_v1": F.col("p0_30") * F.col("_r1"),
        "_v2": F.col("p31_60") * F.col("_r2"),
        "_v3": F.col("p61_90") * F.col("_r3") + F.col("p90_plus") * F.col("_ret"),
    })
    df = df.withColumns({f"_v{k}": F.when(F.col(f"_v{k}") > 0, F.col(f"_v{k}") * (1 - F.col(f"_l{k}")))
                         .otherwise(F.col(f"_v{k}")) for k in range(4)})
    df = df.withColumns({f"_v{k}": F.least(F.col(f"_v{k}"), F.col(SOURCES[k]) * 0.8) for k in range(3)})
    df = df.withColumns({NEW[k]: F.when(F.col(f"_v{k}") > 0, F.floor(F.col(f"_v{k}")))
                         .otherwise(F.col(f"_v{k}")).cast("double") for k in range(4)})
    return df.drop(*rates, *[f"_v{k}" for k in range(4)])


def _cap90(k: int) -> Column:
    return F.greatest(F.floor(_source(k) * 0.9), F.lit(0))


def carry_limits(rolled: DataFrame) -> DataFrame:
    """A further hash-derived cut of up to 10%, truncation, a floor at 0 and
    a cap at 90% of the source bucket."""
    cuts = {f"_c{k}": _u(0.0, 0.10, f"c{k}") for k in range(4)}
    df = rolled.withColumns(cuts)
    df = df.withColumns({c: (F.col(c) * (1 - F.col(f"_c{k}"))).cast("long") for k, c in enumerate(NEW)})
    df = df.withColumns({c: F.least(F.greatest(F.col(c), F.lit(0)), _cap90(k)).cast("long")
                         for k, c in enumerate(NEW)})
    return df.drop(*cuts)


def total_limit(df: DataFrame) -> DataFrame:
    """Scale a row down pro rata when its aged sum exceeds a positive prior
    total; drop rows left with nothing."""
    s = sum((F.col(c) for c in NEW[1:]), F.col(NEW[0]))
    over = (F.col("pt") > 0) & (s > F.col("pt"))
    scaled = df.withColumns({c: F.when(over, F.bround(F.col(c) * F.col("pt") / s, 0)).otherwise(F.col(c))
                             .cast("long") for c in NEW})
    s2 = sum((F.col(c) for c in NEW[1:]), F.col(NEW[0]))
    return scaled.where(s2 > 0)


def latest_entry_per_key(matched: DataFrame) -> DataFrame:
    """Per request and clean key, the entry given last (greatest entry_ord)."""
    return matched.groupBy("request_id", "ckey").agg(
        F.max_by("amount", "entry_ord").alias("amount"), F.max("entry_ord").alias("entry_ord"))


def override_capped(limited: DataFrame, overrides: DataFrame, corr: Corrections) -> DataFrame:
    """Manual amounts on matching rows as a protected 0-30 balance capped at
    the customer's prior current balance."""
    df = add_clean_key(limited, "description", "ckey", corr).join(
        overrides.select("request_id", "ckey", F.col("amount").alias("_ov")), ["request_id", "ckey"], "left")
    hit = F.col("_ov").isNotNull()
    capped = F.least(F.bround(F.col("_ov"), 0), F.col("p_current")).cast("long")
    return df.withColumn("n0_30", F.when(hit, capped).otherwise(F.col("n0_30")).cast("long")).withColumn(
        "is_override", hit).withColumn("protected_0_30", hit).drop("_ov", "ckey")


def override_revive(prior_rolled: DataFrame, remaining: DataFrame, overrides: DataFrame,
                    corr: Corrections) -> DataFrame:
    """Prior customers with a manual amount whose projected row was dropped
    get one again: the capped override in 0-30 and the rolled older buckets
    within 90% of their sources."""
    pr = add_clean_key(prior_rolled, "description", "ckey", corr)
    pr = pr.join(overrides.select("request_id", "ckey", F.col("amount").alias("_ov")), ["request_id", "ckey"])
    gone = pr.join(remaining.select("request_id", "row_ord"), ["request_id", "row_ord"], "left_anti")
    out = {"n0_30": F.least(F.bround(F.col("_ov"), 0), F.col("p_current")).cast("long")}
    for k in (1, 2, 3):
        c = NEW[k]
        out[c] = F.least(F.greatest(F.col(c).cast("long"), F.lit(0)), _cap90(k)).cast("long")
    return gone.withColumns(out).withColumn("is_override", F.lit(True)).withColumn(
        "protected_0_30", F.lit(True)).drop("_ov", "ckey")


def shift_forward(prior: DataFrame, resolved: DataFrame, weights: DataFrame) -> DataFrame:
    """Model-free forecast: every prior balance ages one bucket, and what is
    left of the target goes to 0-30 by recent-history weights (largest
    remainder, so the shares sum exactly)."""
    w = weights.select("client_id", "description", F.col("weight").alias("_w"))
    df = prior.join(w, ["client_id", "description"], "left").join(
        resolved.select("request_id", "effective_total"), "request_id")
    df = df.withColumn("_w", F.when(F.col("_w") > 0, F.col("_w")).otherwise(F.lit(1.0)))
    df = df.withColumns({"n31_60": F.col("p0_30"), "n61_90": F.col("p31_60"),
                         "n90_plus": F.col("p61_90") + F.col("p90_plus")})
    aged = F.col("n31_60") + F.col("n61_90") + F.col("n90_plus")
    df = df.withColumn("_N", F.floor(F.col("effective_total") - F.sum(aged).over(Window.partitionBy("request_id"))))
    df = largest_remainder(df, ["request_id"], "_w", "_N", "row_ord", out="_share")
    return df.withColumn("n0_30", F.when(F.col("_N") > 0, F.col("_share")).otherwise(0).cast("double")).drop(
        "_w", "_N", "_share")


def override_exact(forecast: DataFrame, overrides: DataFrame, corr: Corrections) -> DataFrame:
    """Matched manual amounts as exact (uncapped) 0-30 balances on the first
    row with the key; older buckets capped at 90% of their sources."""
    df = add_clean_key(forecast, "description", "ckey", corr)
    first = Window.partitionBy("request_id", "ckey").orderBy("row_ord")
    df = df.withColumn("_first", F.row_number().over(first) == 1).join(
        overrides.select("request_id", "ckey", F.col("amount").alias("_ov")), ["request_id", "ckey"], "left")
    hit = F.col("_first") & F.col("_ov").isNotNull()
    return df.withColumns({
        "n0_30": F.when(hit, F.col("_ov")).otherwise(F.col("n0_30")),
        "n31_60": F.when(hit, F.least(F.col("n31_60"), F.col("p0_30") * 0.9)).otherwise(F.col("n31_60")),
        "n61_90": F.when(hit, F.least(F.col("n61_90"), F.col("p31_60") * 0.9)).otherwise(F.col("n61_90")),
        "n90_plus": F.when(hit, F.least(F.col("n90_plus"), (F.col("p61_90") + F.col("p90_plus")) * 0.9))
        .otherwise(F.col("n90_plus")),
        "is_override": hit,
    }).drop("_first", "_ov", "ckey")


def entry_merge(forecast: DataFrame, new_entries: DataFrame) -> DataFrame:
    """New manual entries: replace the forecast row matched by plain, else
    loose, name with a 0-30-only balance, or append a user-added row. Entries
    with one plain key merge: first spelling, last amount."""
    groups = new_entries.withColumn("pkey", plain_key(F.col("description"))).groupBy("request_id", "pkey").agg(
        F.min_by("description", "entry_ord").alias("g_desc"),
        F.max_by("amount", "entry_ord").alias("g_amount"),
        F.min("entry_ord").alias("g_first"),
        F.max("entry_ord").alias("g_last"),
    ).withColumn("lkey", loose_key(F.col("g_desc")))
    fk = forecast.select("request_id", "row_ord", plain_key(F.col("description")).alias("pkey"),
                         loose_key(F.col("description")).alias("lkey"))
    by_plain = fk.groupBy("request_id", "pkey").agg(F.min("row_ord").alias("_rp"))
    by_loose = fk.groupBy("request_id", "lkey").agg(F.min("row_ord").alias("_rl"))
    g = groups.join(by_plain, ["request_id", "pkey"], "left").join(by_loose, ["request_id", "lkey"], "left")
    g = g.withColumn("_target", F.coalesce("_rp", "_rl"))
    hits = g.where(F.col("_target").isNotNull()).groupBy("request_id", F.col("_target").alias("row_ord")).agg(
        F.max_by("g_amount", "g_last").alias("_amt"))
    upd = forecast.join(hits, ["request_id", "row_ord"], "left")
    hit = F.col("_amt").isNotNull()
    upd = upd.select(
        "request_id", "row_ord", "description",
        F.when(hit, F.col("_amt")).otherwise(F.col("n0_30")).alias("n0_30"),
        *[F.when(hit, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in NEW[1:]],
        (F.coalesce(F.col("is_override"), F.lit(False)) | hit).alias("is_override"),
        F.lit(False).alias("user_added"),
    )
    top = forecast.groupBy("request_id").agg(F.max("row_ord").alias("_top"))
    extra = g.where(F.col("_target").isNull()).join(top, "request_id", "left")
    w = Window.partitionBy("request_id").orderBy("g_first")
    extra = extra.select(
        "request_id", (F.coalesce("_top", F.lit(0)) + F.row_number().over(w)).cast("int").alias("row_ord"),
        F.col("g_desc").alias("description"), F.col("g_amount").alias("n0_30"),
        *[F.lit(0.0).alias(c) for c in NEW[1:]], F.lit(True).alias("is_override"), F.lit(True).alias("user_added"),
    )
    return upd.unionByName(extra)


def gap_fill(forecast: DataFrame, candidates: DataFrame, resolved: DataFrame, gid: str = "request_id",
             min_gap: float = 500.0, min_share: int = 500) -> DataFrame:
    """When a projection falls short of its target by more than ``min_gap``,
    spread the gap as generated 0-30 balances over the candidates.

    Weights are U(2000, 10000) for the first third of candidates and
    U(500, 2000) for the rest; shares are truncated with a floor of
    ``min_share``, the first candidate absorbs the rounding difference, and
    each share then moves by +-U(5%, 10%). The rows are flagged
    ``auto_generated`` and ``protected_0_30``.
    """
    s = sum((F.col(c) for c in NEW[1:]), F.col(NEW[0]))
    have = forecast.groupBy(gid).agg(F.sum(s).alias("_have"))
    gaps = resolved.select(gid, "effective_total").join(have, gid, "left").withColumn(
        "_gap", F.floor(F.col("effective_total") - F.coalesce("_have", F.lit(0))))
    df = candidates.join(gaps.where(F.col("_gap") > min_gap), gid)
    n = F.count(F.lit(1)).over(Window.partitionBy(gid))
    tag = F.concat_ws("|", F.lit(SEED), F.col(gid).cast("string"), F.col("description"))
    big = uniform(2000, 10000, tag, "gw")
    small = uniform(500, 2000, tag, "gw")
    df = df.withColumn("_wt", F.when(F.col("cand_ord") <= F.floor(n / 3), big).otherwise(small))
    share = F.greatest(F.floor(F.col("_gap") * F.col("_wt") / F.sum("_wt").over(Window.partitionBy(gid))),
                       F.lit(min_share))
    df = df.withColumn("_sh", share)
    rest = F.col("_gap") - F.sum(F.when(F.col("cand_ord") > 1, F.col("_sh")).otherwise(0)).over(
        Window.partitionBy(gid))
    df = df.withColumn("_sh", F.when(F.col("cand_ord") == 1, F.greatest(rest, F.lit(min_share))).otherwise(F.col("_sh")))
    jitter = uniform(0.05, 0.10, tag, "gj") * F.when(uniform(0, 1, tag, "gs") < 0.5, -1).otherwise(1)
    df = df.withColumn("n0_30", F.floor(F.col("_sh") * (1 + jitter)).cast("long"))
    return df.select(
        gid, "cand_ord", "description", "n0_30", *[F.lit(0).cast("long").alias(c) for c in NEW[1:]],
        F.lit(True).alias("auto_generated"), F.lit(True).alias("protected_0_30"),
    )
