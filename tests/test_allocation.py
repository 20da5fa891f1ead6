"""Literal cases of the balancing rules, on small frames made up for the test."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from agebook import jobs
from agebook.operators import reconcile as rc


def _lines(spark, rows, extra=None):
    schema = ("approval_id string, line int, b0_30 long, b31_60 long, b61_90 long, b90_plus long, "
              "is_override boolean, fresh boolean, is_new boolean")
    return spark.createDataFrame(rows, schema)


def _targets(spark, t0, t1=0, t2=0, t3=0):
    return spark.createDataFrame([("a", t0, t1, t2, t3)], "approval_id string, t0_30 long, t31_60 long, "
                                                          "t61_90 long, t90_plus long")


def test_scale_then_spread_three_equal_rows(spark):
    v = _lines(spark, [("a", i, 1, 0, 0, 0, False, False, False) for i in range(3)])
    t = _targets(spark, 10)
    scaled = rc.scale_columns(v, t)
    assert sorted(r["b0_30"] for r in scaled.collect()) == [3, 3, 3]
    spread = rc.spread_residual(scaled, t)
    assert sorted((r["line"], r["b0_30"]) for r in spread.collect()) == [(0, 4), (1, 3), (2, 3)]


def test_scale_empty_column_shares_target(spark):
    v = _lines(spark, [("a", i, 0, 0, 0, 0, False, False, False) for i in range(2)])
    t = _targets(spark, 5)
    scaled = rc.scale_columns(v, t)
    assert sorted(r["b0_30"] for r in scaled.collect()) == [2, 2]
    spread = rc.spread_residual(scaled, t)
    assert sorted((r["line"], r["b0_30"]) for r in spread.collect()) == [(0, 3), (1, 2)]


def test_adjustment_row_books_shortfall(spark):
    v = _lines(spark, [("a", 0, 300, 0, 0, 0, True, False, False)])
    adj = rc.adjustment_row(v, _targets(spark, 1000)).collect()
    assert len(adj) == 1 and adj[0]["b0_30"] == 700 and adj[0]["description"] == "Adjustment_0_30"


def _caps(spark, rows):
    return spark.createDataFrame(rows, "approval_id string, line int, cap31_60 double, cap61_90 double, "
                                       "cap90_plus double, cap_total double")


def test_cap_redistribute_moves_excess(spark):
    v = _lines(spark, [("a", 0, 0, 80, 0, 0, False, False, False), ("a", 1, 0, 20, 0, 0, False, False, False)])
    out = rc.cap_redistribute(v, _caps(spark, [("a", 0, 50.0, None, None, None), ("a", 1, 100.0, None, None, None)]))
    vals = {r["line"]: r["value"] for r in out.where("column = 'b31_60' AND line IS NOT NULL").collect()}
    assert vals == {0: 50, 1: 50}


def test_cap_redistribute_reports_shortfall(spark):
    v = _lines(spark, [("a", 0, 0, 80, 0, 0, False, False, False), ("a", 1, 0, 20, 0, 0, False, False, False)])
    out = rc.cap_redistribute(v, _caps(spark, [("a", 0, 50.0, None, None, None), ("a", 1, 30.0, None, None, None)]))
    rows = out.where("column = 'b31_60'").collect()
    assert {r["line"]: r["value"] for r in rows if r["line"] is not None} == {0: 50, 1: 30}
    assert [r["shortfall"] for r in rows if r["line"] is None] == [20]


def test_consolidate_small_groups_of_five(spark):
    rows = [("a", i, "c%02d" % i, float(999 - i * 10), 0.0, 0.0, 0.0, False, False, False, False)
            for i in range(41)]
    df = spark.createDataFrame(rows, "approval_id string, line int, description string, b0_30 double, "
                                     "b31_60 double, b61_90 double, b90_plus double, is_override boolean, "
                                     "user_added boolean, auto_generated boolean, fresh boolean")
    out = rc.consolidate_small(df, max_small=40).collect()
    assert len(out) == 25
    assert sum(r["b0_30"] for r in out) == sum(r[3] for r in rows)
    assert sum(r["merged"] for r in out) == 4
    assert any(r["description"] == "c20 & Others" for r in out)


def test_unit_drift_fixes_one_unit(spark):
    v = _lines(spark, [("a", 0, 10, 5, 0, 0, False, False, False), ("a", 1, 10, 5, 0, 0, False, False, False)])
    caps = _caps(spark, [("a", 0, None, None, None, None), ("a", 1, None, None, None, None)])
    out = rc.unit_drift(v, caps, _targets(spark, 21, 9)).orderBy("line").collect()
    assert [r["b0_30"] for r in out] == [11, 10]
    assert [r["b31_60"] for r in out] == [4, 5]


def test_capped_rebalance_keeps_row_total_caps(spark, monkeypatch):
    lines = _lines(spark, [("a", 0, 50, 10, 0, 0, False, False, False), ("a", 1, 0, 10, 0, 0, False, False, False)])
    caps = _caps(spark, [("a", 0, 90.0, None, None, 70.0), ("a", 1, 90.0, None, None, 40.0)])
    approved = SimpleNamespace(rt=lines.withColumn("description", F.lit("x")), caps=lambda: caps,
                               targets=_targets(spark, 50, 100))
    monkeypatch.setattr(jobs, "Context", lambda *_: None)
    monkeypatch.setattr(jobs, "Approved", lambda _: approved)
    rows = {r["line"]: r for r in jobs.capped_rebalance(spark, "").collect()}
    assert {k: (r["b31_60"], r["total"]) for k, r in rows.items()} == {0: (20, 70), 1: (40, 40)}
    assert rows[0]["short_b31_60"] == 40
