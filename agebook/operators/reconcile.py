"""Reconciling a projected report to control totals.

Each step is a fixed set of window expressions partitioned by the report
(``gid``: an approval or a request); nothing loops to convergence. A report's
rows are balanced inside one task, while different reports, and the columns
of one report in long form, spread over the cluster.

Values are whole units (bigint). Flags used: ``is_override`` (a manual 0-30
amount that must not move), ``fresh`` (user-added or generated line, which
holds no older debt) and ``is_new`` (customer absent last month).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agebook.operators.allocate import level_fill, ordered_take
from agebook.sources.ledger import AGED

OLDER = ["b31_60", "b61_90", "b90_plus"]
CAP_OF = {"b31_60": "cap31_60", "b61_90": "cap61_90", "b90_plus": "cap90_plus"}
DRIFT_ORDER = ["b31_60", "b61_90", "b90_plus", "b0_30"]
TARGET_OF = {c: "t" + c[1:] for c in AGED}
ADJUSTMENT_LABEL = "Adjustment_0_30"


def _aged_sum(prefix: str = "") -> Column:
    return sum((F.col(prefix + c) for c in AGED[1:]), F.col(prefix + AGED[0]))


def row_totals(forecast: DataFrame, gid: str = "approval_id") -> DataFrame:
    """Round buckets half-to-even to whole units, floor at 0, and set total
    and current to the four aged buckets' sum."""
    df = forecast.withColumns({c: F.greatest(F.bround(F.col(c), 0), F.lit(0.0)).cast("long") for c in AGED})
    s = _aged_sum()
    return df.withColumn("b_current", s).withColumn("total", s)


def scale_columns(values: DataFrame, targets: DataFrame, gid: str = "approval_id") -> DataFrame:
    """Scale each column's free rows to its target minus the pinned override
    amounts (0-30 only); an empty column shares a positive target evenly."""
    df = values.join(targets, gid)
    w = Window.partitionBy(gid)
    new = {}
    for c in AGED:
        free = ~F.col("is_override") if c == "b0_30" else F.lit(True)
        v = F.col(c)
        pinned = F.coalesce(F.sum(F.when(~free, v)).over(w), F.lit(0))
        r = F.col(TARGET_OF[c]) - pinned
        sf = F.coalesce(F.sum(F.when(free, v)).over(w), F.lit(0))
        nf = F.sum(F.when(free, 1).otherwise(0)).over(w)
        new[c] = (
            F.when(~free, v)
            .when(sf > 0, F.greatest(F.bround(v * r / sf, 0), F.lit(0.0)))
            .when((r > 0) & (nf > 0), F.bround(r / nf, 0))
            .otherwise(F.lit(0))
        ).cast("long")
    return df.withColumns(new).drop(*TARGET_OF.values())


def spread_residual(values: DataFrame, targets: DataFrame, gid: str = "approval_id") -> DataFrame:
    """One pass per column, rows by descending row total: each eligible row
    moves up to max(1, |diff| div n) toward the target, never below 0."""
    df = values.join(targets, gid).withColumn("_rs", _aged_sum())
    wall = Window.partitionBy(gid)
    order = Window.partitionBy(gid).orderBy(F.col("_rs").desc(), F.col("line"))
    new = {}
    for c in AGED:
        elig = ~F.col("is_override") if c == "b0_30" else F.lit(True)
        v = F.col(c)
        diff = F.col(TARGET_OF[c]) - F.sum(v).over(wall)
        n = F.sum(F.when(elig, 1).otherwise(0)).over(wall)
        step = F.greatest(F.lit(1), F.when(n > 0, F.floor(F.abs(diff) / n)).otherwise(F.lit(1)))
        i = F.sum(F.when(elig, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
        up = F.when(elig, F.least(step, F.greatest(F.abs(diff) - (i - 1) * step, F.lit(0)))).otherwise(0)
        down = ordered_take(order, elig, F.least(step, v), F.abs(diff))
        new[c] = F.when(diff > 0, v + up).when(diff < 0, v - down).otherwise(v).cast("long")
    return df.withColumns(new).drop("_rs", *TARGET_OF.values())


def trim_excess(values: DataFrame, targets: DataFrame, gid: str = "approval_id") -> DataFrame:
    """Remove any 0-30 excess over target from non-override rows by level fill."""
    df = values.join(targets.select(gid, "t0_30"), gid)
    df = df.withColumn("_excess", F.sum("b0_30").over(Window.partitionBy(gid)) - F.col("t0_30"))
    df = df.withColumn("_room", F.when(~F.col("is_override"), F.col("b0_30")).otherwise(0))
    df = level_fill(df, [gid], "_room", "_excess", "line", take="_take", shortfall="_short")
    return df.withColumn("b0_30", (F.col("b0_30") - F.col("_take")).cast("long")).drop(
        "_excess", "_room", "_take", "_short", "t0_30")


def adjustment_row(values: DataFrame, targets: DataFrame, gid: str = "approval_id") -> DataFrame:
    """One labelled 0-30 line for any remaining shortfall against the 0-30
    target; never negative and never in older buckets."""
    sums = values.groupBy(gid).agg(F.sum("b0_30").alias("_s"))
    df = targets.select(gid, "t0_30").join(sums, gid, "left")
    short = (F.col("t0_30") - F.coalesce("_s", F.lit(0))).cast("long")
    return df.where(short > 0).select(
        gid, F.lit(ADJUSTMENT_LABEL).alias("description"), short.alias("b0_30"),
        *[F.lit(0).cast("long").alias(c) for c in OLDER], short.alias("total"),
        F.lit(True).alias("is_adjustment"),
    )


def _long(values: DataFrame, gid: str, cols=OLDER) -> DataFrame:
    """Older columns in long form: (gid, line, column, value, cap, flags).
    Caps are whole and not negative; null means none."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                 F.greatest(F.bround(F.col(CAP_OF[c]).cast("double"), 0), F.when(F.col(CAP_OF[c]).isNotNull(), 0.0)).alias("cap")) for c in cols
    ]))
    keep = [gid, "line", "fresh", "is_new", "is_override"]
    return values.select(*keep, stack.alias("_x")).select(*keep, "_x.*")


def _long_output(df: DataFrame, gid: str) -> DataFrame:
    vals = df.select(gid, "line", "column", F.col("value").cast("long"), F.lit(None).cast("long").alias("shortfall"))
    shorts = df.groupBy(gid, "column").agg(F.max("shortfall").alias("shortfall")).select(
        gid, F.lit(None).cast("int").alias("line"), "column", F.lit(None).cast("long").alias("value"),
        F.col("shortfall").cast("long"))
    return vals.unionByName(shorts)


def cap_redistribute(values: DataFrame, caps: DataFrame, gid: str = "approval_id",
                     long_output: bool = True) -> DataFrame:
    """Clamp older buckets to their caps and pour the removed amount into
    non-fresh rows with headroom (level fill); report any shortfall."""
    df = _long(values.join(caps, [gid, "line"], "left"), gid)
    clamped = F.when(F.col("cap").isNotNull() & (F.col("value") > F.col("cap")), F.col("cap")).otherwise(F.col("value"))
    df = df.withColumn("_v", clamped).withColumn("_removed", F.col("value") - F.col("_v"))
    g = [gid, "column"]
    df = df.withColumn("_e", F.sum("_removed").over(Window.partitionBy(*g)))
    room = F.when(F.col("fresh"), F.lit(0)).when(F.col("cap").isNull(), F.col("_e")).otherwise(F.col("cap") - F.col("_v"))
    df = df.withColumn("_room", F.floor(room))
    df = level_fill(df, g, "_room", "_e", "line", take="_take", shortfall="shortfall", first_spare=True)
    df = df.withColumn("value", F.floor(F.col("_v") + F.col("_take")))
    df = df.drop("_v", "_removed", "_e", "_room", "_take")
    return _long_output(df, gid) if long_output else df


def fresh_sweep(values: DataFrame, caps: DataFrame, targets: DataFrame, gid: str = "approval_id",
                long_output: bool = True) -> DataFrame:
    """Zero fresh rows' older buckets, then restore each older column's target
    from the other rows within their caps (level fill either way)."""
    df = _long(values.join(caps, [gid, "line"], "left"), gid)
    t = targets.select(gid, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(TARGET_OF[c]).alias("_t")) for c in OLDER])).alias("_x")
    ).select(gid, "_x.*")
    df = df.join(t, [gid, "column"])
    g = [gid, "column"]
    df = df.withColumn("_v", F.when(F.col("fresh"), F.lit(0)).otherwise(F.col("value")))
    df = df.withColumn("_gap", F.col("_t") - F.sum("_v").over(Window.partitionBy(*g)))
    grow_room = F.when(F.col("cap").isNull(), F.col("_gap")).otherwise(F.col("cap") - F.col("_v"))
    room = F.when(F.col("fresh"), F.lit(0)).when(F.col("_gap") > 0, F.floor(grow_room)).otherwise(F.col("_v"))
    df = df.withColumn("_room", room).withColumn("_need", F.abs(F.col("_gap")))
    df = level_fill(df, g, "_room", "_need", "line", take="_take", shortfall="shortfall", first_spare=True)
    df = df.withColumn("value", F.when(F.col("_gap") > 0, F.col("_v") + F.col("_take"))
                       .otherwise(F.col("_v") - F.col("_take")))
    df = df.drop("_v", "_gap", "_room", "_need", "_take", "_t")
    return _long_output(df, gid) if long_output else df


def to_wide(long_df: DataFrame, base: DataFrame, gid: str = "approval_id") -> DataFrame:
    """Put long older-column values back onto the wide rows of ``base``."""
    vals = long_df.where(F.col("line").isNotNull()).groupBy(gid, "line").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in OLDER])
    return base.drop(*OLDER).join(vals, [gid, "line"], "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in OLDER})


def unit_drift(values: DataFrame, caps: DataFrame, targets: DataFrame, gid: str = "approval_id") -> DataFrame:
    """Fix columns, then the grand total, that miss their targets by exactly
    one unit, on the first row (by line) allowed to move."""
    df = values.join(caps, [gid, "line"], "left").join(targets, gid)
    w = Window.partitionBy(gid)

    def cap(c):
        return F.lit(None).cast("double") if c == "b0_30" else F.col(CAP_OF[c])

    def movable(c, d):
        base = ~F.col("is_override") if c == "b0_30" else ~F.col("fresh") & ~F.col("is_new")
        can_add = F.coalesce(F.col(c) + 1 <= cap(c), F.lit(True))
        return base & F.when(d == 1, can_add).when(d == -1, F.col(c) >= 1).otherwise(F.lit(False))

    # pass 1: each column on its own
    for c in DRIFT_ORDER:
        d = F.col(TARGET_OF[c]) - F.sum(c).over(w)
        df = df.withColumn("_d", d)
        first = F.min(F.when(movable(c, F.col("_d")), F.col("line"))).over(w)
        df = df.withColumn(c, (F.col(c) + F.when((F.col("line") == first) & (F.abs("_d") == 1), F.col("_d"))
                               .otherwise(0)).cast("long"))
    # pass 2: the grand total
    total_t = sum((F.col(TARGET_OF[c]) for c in AGED[1:]), F.col(TARGET_OF[AGED[0]]))
    df = df.withColumn("_d", total_t - F.sum(_aged_sum()).over(w))
    for c in DRIFT_ORDER:
        df = df.withColumn(f"_f_{c}", F.min(F.when(movable(c, F.col("_d")), F.col("line"))).over(w))
    chosen = F.coalesce(*[F.when(F.col(f"_f_{c}").isNotNull(), F.lit(c)) for c in DRIFT_ORDER])
    df = df.withColumn("_c", chosen)
    for c in DRIFT_ORDER:
        hit = (F.abs("_d") == 1) & (F.col("_c") == c) & (F.col("line") == F.col(f"_f_{c}"))
        df = df.withColumn(c, (F.col(c) + F.when(hit, F.col("_d")).otherwise(0)).cast("long"))
    return df.drop("_d", "_c", *[f"_f_{c}" for c in DRIFT_ORDER], *TARGET_OF.values(),
                   *CAP_OF.values(), "cap_total")


def capped_rebalance(values: DataFrame, caps: DataFrame, targets: DataFrame, gid: str = "approval_id",
                     use_total_cap: bool = False) -> DataFrame:
    """Grow a short column within bucket caps (and, optionally, row-total
    caps) by level fill, or shrink a long one draining the largest rows
    first; columns in the order 31-60, 61-90, 90+, 0-30. Protected rows keep
    their 0-30 and fresh rows take no older debt. Adds ``short_<column>``."""
    df = values.join(caps, [gid, "line"], "left").join(targets, gid)
    w = Window.partitionBy(gid)
    for c in DRIFT_ORDER:
        elig = ~F.col("is_override") if c == "b0_30" else ~F.col("fresh")
        gap = F.col(TARGET_OF[c]) - F.sum(c).over(w)
        df = df.withColumn("_gap", gap)
        room = F.when(F.col("_gap") > 0, F.col("_gap"))
        if c != "b0_30":
            room = F.least(room, F.col(CAP_OF[c]) - F.col(c))
        if use_total_cap:
            room = F.least(room, F.col("cap_total") - _aged_sum())
        df = df.withColumn("_room", F.when(elig & (F.col("_gap") > 0), F.floor(F.coalesce(room, F.col("_gap"))))
                           .otherwise(0))
        df = df.withColumn("_need", F.greatest(F.col("_gap"), F.lit(0)))
        df = level_fill(df, [gid], "_room", "_need", "line", take="_grow", shortfall="_gs")
        order = Window.partitionBy(gid).orderBy(F.col(c).desc(), F.col("line"))
        shrink = ordered_take(order, elig & (F.col("_gap") < 0), F.col(c), F.greatest(-F.col("_gap"), F.lit(0)))
        df = df.withColumn("_shrink", shrink)
        left = F.col("_gap") - F.sum(F.col("_grow") - F.col("_shrink")).over(w)
        df = df.withColumn(f"short_{c}", left.cast("long"))
        df = df.withColumn(c, (F.col(c) + F.col("_grow") - F.col("_shrink")).cast("long"))
        df = df.drop("_gap", "_room", "_need", "_grow", "_gs", "_shrink")
    s = _aged_sum()
    return df.withColumn("b_current", s).withColumn("total", s).drop(
        *TARGET_OF.values(), *CAP_OF.values(), "cap_total")


def consolidate_small(forecast: DataFrame, max_small: int = 25, gid: str = "approval_id", summed: Sequence[str] = ()) -> DataFrame:
    """Merge many small lines (0 < sum < 1,000, not overrides) into groups of
    five named '<largest> & Others'; the largest ``max_small div 2`` stay.
    Fresh and carried lines are grouped apart; fresh groups keep only 0-30.
    Columns named in ``summed`` are added up for each group too."""
    s = _aged_sum()
    df = forecast.withColumn("_s", s).withColumn("_small", ~F.col("is_override") & (F.col("_s") > 0) & (F.col("_s") < 1000))
    df = df.withColumn("_nsmall", F.sum(F.col("_small").cast("int")).over(Window.partitionBy(gid)))
    rk = Window.partitionBy(gid, "_small").orderBy(F.col("_s").desc(), F.col("line"))
    df = df.withColumn("_rk", F.row_number().over(rk))
    merge = F.col("_small") & (F.col("_nsmall") > max_small) & (F.col("_rk") > max_small // 2)
    df = df.withColumn("_merge", merge)
    flags = ["is_override", "user_added", "auto_generated"]
    keep_cols = [gid, "line", "description", *AGED, *flags]
    kept = df.where(~F.col("_merge")).select(*keep_cols, F.lit(False).alias("merged"), *summed)
    pool = df.where(F.col("_merge"))
    gw = Window.partitionBy(gid, "fresh").orderBy(F.col("_s").desc(), F.col("line"))
    pool = pool.withColumn("_grp", F.floor((F.row_number().over(gw) - 1) / 5))
    grouped = pool.groupBy(gid, "fresh", "_grp").agg(
        F.min_by("description", F.struct(F.col("_s") * -1, F.col("line"))).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.min("line").alias("line"),
        *[F.sum(c).alias(c) for c in AGED],
        *[F.max(F.col(f).cast("int")).cast("boolean").alias(f) for f in flags], *[F.sum(c).alias(c) for c in summed],
    )
    grouped = grouped.withColumns({c: F.when(F.col("fresh"), F.lit(0.0)).otherwise(F.col(c)) for c in OLDER})
    grouped = grouped.where(_aged_sum() > 0).select(
        gid, "line",
        F.when(F.col("_n") >= 2, F.concat(F.col("_first"), F.lit(" & Others"))).otherwise(F.col("_first"))
        .alias("description"),
        *[F.col(c).cast("double") for c in AGED], *flags, (F.col("_n") >= 2).alias("merged"), *summed,
    )
    return kept.select(gid, "line", "description", *[F.col(c).cast("double") for c in AGED], *flags, "merged", *summed) \
        .unionByName(grouped)


def target_check(forecast: DataFrame, resolved: DataFrame, gid: str = "request_id") -> DataFrame:
    """Compare column sums and the grand total with targets; met within 1."""
    sums = forecast.groupBy(gid).agg(*[F.sum(c).alias(c) for c in AGED])
    df = resolved.join(sums, gid)
    grand = _aged_sum()
    parts = [F.struct(F.lit("grand").alias("part"), F.col("effective_total").alias("target"),
                      grand.cast("double").alias("actual"))]
    parts += [F.when(F.col("has_columns"), F.struct(F.lit(c).alias("part"), F.col(TARGET_OF[c]).alias("target"),
                                                    F.col(c).cast("double").alias("actual"))) for c in AGED]
    out = df.select(gid, F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("_p")).select(
        gid, "_p.*")
    out = out.withColumn("diff", F.col("actual") - F.col("target"))
    return out.withColumn("met", F.abs("diff") <= 1)
