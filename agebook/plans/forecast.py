"""Next-month forecasts for many requests at once.

``project`` is the model-driven projection (carry score, roll-forward,
limits, gap fill, consolidation); ``forecast_report`` serves requests end to
end (entries, caps, reconciliation, checks); ``generate_month`` projects
every tenant's month after its last actuals. All requests share one plan:
every window is partitioned by request, so requests spread over the cluster
and each request's rows are balanced inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agebook.functions.names import Corrections, add_clean_key
from agebook.operators import projection as pj
from agebook.operators import reconcile as rc
from agebook.operators import requests as rq
from agebook.operators.allocate import largest_remainder
from agebook.plans.balance import reconcile_report
from agebook.session import cut_lineage

GID = "request_id"
FLAGS = ["is_override", "user_added", "auto_generated", "protected_0_30"]
PRIOR = ["p0_30", "p31_60", "p61_90", "p90_plus", "pt"]


def request_candidates(forecast: DataFrame, valid: DataFrame, ranking: DataFrame, corr: Corrections,
                       top: int = 100, keep: int = 50) -> DataFrame:
    """Up to ``keep`` of the tenant's ``top`` ranked customers absent from the forecast."""
    heads = valid.select(GID, "client_id")
    cands = heads.join(ranking.where(F.col("rank") <= top).select("client_id", "description", "rank"), "client_id")
    cands = add_clean_key(cands, "description", "ckey", corr)
    present = add_clean_key(forecast.select(GID, "description"), "description", "ckey", corr)
    left = cands.join(present.select(GID, "ckey").distinct(), [GID, "ckey"], "left_anti")
    w = Window.partitionBy(GID).orderBy("rank")
    return left.withColumn("cand_ord", F.row_number().over(w).cast("int")).where(F.col("cand_ord") <= keep)


def _as_lines(df: DataFrame) -> DataFrame:
    """Projection rows in the balancing layout (b* buckets, line, flags)."""
    return df.select(
        GID, F.col("row_ord").alias("line"), "description",
        *[F.col(n).cast("double").alias("b" + n[1:]) for n in pj.NEW],
        *[(F.coalesce(F.col(f), F.lit(False)) if f in df.columns else F.lit(False)).alias(f) for f in FLAGS],
    ).withColumn("fresh", F.col("user_added") | F.col("auto_generated")).withColumn("is_new", F.lit(False))


def project(prior_p: DataFrame, prior: DataFrame, valid: DataFrame, resolved: DataFrame, ranking: DataFrame,
            corr: Corrections, scores: DataFrame | None = None, max_small: int = 40) -> DataFrame:
    """Carried rows rolled forward and limited, gaps filled with generated
    lines, small lines consolidated. ``scores`` may carry a trained model's
    (request_id, row_ord, carry_proba); otherwise a key hash stands in."""
    keep = rq.carry_score(prior, valid, scores).select(GID, "row_ord")
    rolled = pj.roll_forward(prior_p.join(keep, [GID, "row_ord"]))
    limited = cut_lineage(pj.total_limit(cut_lineage(pj.carry_limits(rolled))))
    cands = request_candidates(limited, valid, ranking, corr)
    gaps = pj.gap_fill(limited, cands, resolved)
    top = limited.groupBy(GID).agg(F.max("row_ord").alias("_top"))
    gap_rows = gaps.join(top, GID, "left").select(
        GID, (F.coalesce("_top", F.lit(0)) + F.col("cand_ord")).cast("int").alias("row_ord"), "description",
        *pj.NEW, "auto_generated", "protected_0_30")
    lines = _as_lines(limited.select(GID, "row_ord", "description", *pj.NEW)).unionByName(
        _as_lines(gap_rows.withColumn("is_override", F.lit(False)).withColumn("user_added", F.lit(False))))
    lines = cut_lineage(lines.join(prior_p.select(GID, F.col("row_ord").alias("line"), *PRIOR), [GID, "line"], "left"))
    return rc.consolidate_small(lines.withColumn("merged", F.lit(False)), max_small=max_small, gid=GID, summed=PRIOR).join(
        lines.select(GID, "line", "protected_0_30", "fresh", "is_new"), [GID, "line"], "left").withColumns({
            "protected_0_30": F.coalesce("protected_0_30", F.col("auto_generated")),
            "fresh": F.col("user_added") | F.col("auto_generated"),
            "is_new": F.lit(False)})


def split_targets(resolved: DataFrame, lines: DataFrame) -> DataFrame:
    """Column targets: the request's own, or its total split in proportion
    to the projected column sums (all to 0-30 when they are zero)."""
    sums = lines.groupBy(GID).agg(*[F.sum(c).alias(c) for c in rc.AGED])
    cols = resolved.join(sums, GID, "left").select(
        GID, "has_columns", "effective_total", *rc.TARGET_OF.values(),
        F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.lit(c).alias("c"),
                                     F.coalesce(F.col(c), F.lit(0.0)).alias("w")) for i, c in enumerate(rc.AGED)]))
        .alias("_x")).select("*", "_x.*").drop("_x")
    tot = F.sum("w").over(Window.partitionBy(GID))
    cols = cols.withColumn("w", F.when(tot > 0, F.col("w")).otherwise(F.when(F.col("k") == 0, 1.0).otherwise(0.0)))
    cols = cols.withColumn("_N", F.floor("effective_total").cast("long"))
    cols = largest_remainder(cols, [GID], "w", "_N", "k", out="_t")
    split = cols.groupBy(GID).agg(*[F.max(F.when(F.col("c") == c, F.col("_t"))).alias("_s" + c) for c in rc.AGED])
    out = resolved.join(split, GID, "left")
    return out.select(GID, "has_columns", *[
        F.when(F.col("has_columns"), F.floor(F.col(t))).otherwise(F.col("_s" + c)).cast("long").alias(t)
        for c, t in rc.TARGET_OF.items()])


def forecast_report(valid: DataFrame, resolved: DataFrame, prior: DataFrame, stored: DataFrame,
                    weights: DataFrame, ranking: DataFrame, corr: Corrections,
                    scores: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Serve forecast requests in bulk. Returns (rows, summary).

    Requests whose tenant has no rows in the month before are not served:
    there is nothing to project from."""
    prior = cut_lineage(prior)
    served = prior.select(GID).distinct()
    valid, resolved = (cut_lineage(df.join(served, GID, "left_semi")) for df in (valid, resolved))
    prior_p = rq.prior_rows(prior)
    lines = project(prior_p, prior, valid, resolved, ranking, corr, scores)
    # requests whose projection came out empty fall back to the model-free forecast
    empty = resolved.select(GID).join(lines.select(GID).distinct(), GID, "left_anti")
    fallback = pj.shift_forward(prior_p.join(empty, GID), resolved, weights)
    lines = lines.unionByName(_as_lines(fallback.withColumn("is_override", F.lit(False))
                                        .withColumn("user_added", F.lit(False))
                                        .withColumn("auto_generated", F.lit(False))
                                        .withColumn("protected_0_30", F.lit(False))).withColumn(
        "merged", F.lit(False)), allowMissingColumns=True)
    lines = cut_lineage(lines)
    # a merged line has no customer of its own last month: its members' balances count together
    members = lines.where("merged").select(GID, "line", F.struct(*[F.col(p).alias(b) for p, b in zip(PRIOR, [*rc.AGED, "total"])]).alias("m"))
    lines = lines.drop(*PRIOR)
    # manual entries: matched ones become exact 0-30 amounts, new ones merge or append
    split = rq.entry_split(valid, prior, corr)
    ov = pj.latest_entry_per_key(split.where("matched"))
    as_proj = lines.select(GID, F.col("line").alias("row_ord"), "description",
                           *[F.col("b" + n[1:]).alias(n) for n in pj.NEW], "user_added", "auto_generated",
                           "protected_0_30")
    with_prior = as_proj.join(prior_p.select(GID, "row_ord", "p0_30", "p31_60", "p61_90", "p90_plus"),
                              [GID, "row_ord"], "left").na.fill(0.0, ["p0_30", "p31_60", "p61_90", "p90_plus"])
    exact = pj.override_exact(with_prior, ov, corr)
    merged = pj.entry_merge(exact, split.where(~F.col("matched")))
    flags = as_proj.select(GID, "row_ord", F.col("auto_generated").alias("_gen"), F.col("protected_0_30").alias("_prot"))
    merged = merged.join(flags, [GID, "row_ord"], "left").withColumns({
        "auto_generated": F.coalesce("_gen", F.lit(False)),
        "protected_0_30": F.coalesce("_prot", F.lit(False)) | F.col("is_override")}).drop("_gen", "_prot")
    lines = _as_lines(merged)
    # caps from the prior month and the new-row rule, before balancing
    keyed_prior = add_clean_key(prior, "description", "ckey", corr)
    best = keyed_prior.groupBy(GID, "ckey").agg(
        F.max_by(F.struct("b0_30", "b31_60", "b61_90", "b90_plus", "total"), F.col("row_ord")).alias("c"))
    keyed = add_clean_key(lines, "description", "ckey", corr).join(best, [GID, "ckey"], "left")
    # read for the lines, their targets and their caps
    keyed = cut_lineage(keyed.join(members, [GID, "line"], "left").withColumn("c", F.coalesce("c", "m")).drop("m"))
    lines = keyed.withColumn("is_new", F.col("c").isNull()).withColumns({
        c: F.when(F.col("is_new") | F.col("fresh"), F.lit(0.0)).otherwise(F.col(c)) for c in rc.OLDER})
    targets = split_targets(resolved, lines)
    capped = targets.where("has_columns").select(GID)
    caps = keyed.join(capped, GID).select(
        GID, "line", F.col("c.b0_30").alias("cap31_60"), F.col("c.b31_60").alias("cap61_90"),
        (F.col("c.b61_90") + F.col("c.b90_plus")).alias("cap90_plus"), F.col("c.total").alias("cap_total"))
    rows, checks = reconcile_report(lines.drop("ckey", "c"), targets.drop("has_columns"), caps, gid=GID, with_columns=True)
    # report order: prior customers first in their earlier order, then the rest
    pos = keyed_prior.groupBy(GID, "ckey").agg(F.min("row_ord").alias("prior_pos"))
    rows = add_clean_key(rows, "description", "ckey", corr).join(pos, [GID, "ckey"], "left")
    w = Window.partitionBy(GID).orderBy(F.col("prior_pos").asc_nulls_last(), F.col("line"))
    rows = rows.withColumn("position", F.row_number().over(w).cast("int")).drop("ckey")
    summary = rc.target_check(rows.select(GID, *rc.AGED), resolved)
    return rows, summary


def next_month_requests(stored: DataFrame, threshold: float = 0.2) -> DataFrame:
    """One projection request per tenant: the month after its last actuals,
    targeting that month's total."""
    actual = stored.where(~F.col("predicted"))
    last = actual.groupBy("client_id").agg(F.max("month").alias("last"))
    totals = actual.join(last, "client_id").where(F.col("month") == F.col("last")).groupBy("client_id", "last").agg(
        F.sum("total").alias("target_total"))
    month = F.add_months("last", 1)
    return totals.select(
        F.concat_ws("|", "client_id", F.date_format(month, "yyyy-MM")).alias(GID), "client_id",
        month.alias("month"), "target_total", F.lit(threshold).alias("threshold"),
        F.lit(None).cast("struct<b0_30:double,b31_60:double,b61_90:double,b90_plus:double>").alias("column_targets"),
        F.lit(None).cast("array<struct<description:string,amount:string>>").alias("additional_entries"))


def generate_month(stored: DataFrame, ranking: DataFrame, corr: Corrections, scores: DataFrame | None = None,
                   max_small: int = 40) -> DataFrame:
    """Each tenant's next month projected from its last actual month,
    reconciled to that month's total."""
    valid = next_month_requests(stored)
    valid = cut_lineage(valid)
    resolved = rq.target_resolve(valid)
    prior = cut_lineage(rq.prior_month(valid, stored)[0])
    lines = cut_lineage(project(rq.prior_rows(prior), prior, valid, resolved, ranking, corr, scores, max_small).drop(*PRIOR))
    targets = split_targets(resolved, lines)
    rows, _ = reconcile_report(lines, targets.drop("has_columns"), None, gid=GID, with_columns=False)
    return rows
