"""Single rules of imports, approvals and balancing, on rows made up for the tests."""

import datetime as dt

from agebook.functions.names import Corrections
from agebook.operators import forecasts as fc
from agebook.operators import ingest as ig
from agebook.operators import merges as mg
from agebook.operators import reconcile as rc

LINES = "approval_id string, line int, b0_30 long, b31_60 long, b61_90 long, b90_plus long, is_override boolean, fresh boolean, is_new boolean"
CAPS = "approval_id string, line int, cap31_60 double, cap61_90 double, cap90_plus double, cap_total double"


def older(rows, column="b31_60"):
    return {r.line: r.value if r.line is not None else r.shortfall for r in rows.collect() if r.column == column}


def corrections(spark):
    return Corrections(spark.createDataFrame([], "wrong string, correct string"))


def test_spare_units_go_to_the_first_of_equal_lines(spark):
    lines = spark.createDataFrame([("a", k, 0, v, 0, 0, False, False, False) for k, v in enumerate((30, 10, 10, 10))], LINES)
    caps = spark.createDataFrame([("a", 0, 25.0, None, None, None), *[("a", k, 20.0, None, None, None) for k in (1, 2, 3)]], CAPS)
    assert older(rc.cap_redistribute(lines, caps)) == {0: 25, 1: 12, 2: 12, 3: 11, None: 0}
    targets = spark.createDataFrame([("a", 0, 58, 0, 0)], "approval_id string, t0_30 long, t31_60 long, t61_90 long, t90_plus long")
    free = caps.select("approval_id", "line", *[caps[c] * None for c in CAPS.replace(" double", "").split(", ")[2:]]).toDF(*caps.columns)
    grown = older(rc.fresh_sweep(lines.where("line > 0"), free, targets))
    assert grown == {1: 20, 2: 19, 3: 19, None: 0}


def test_caps_are_whole_and_not_negative(spark):
    lines = spark.createDataFrame([("a", 0, 0, 9, 5, 9, False, False, False)], LINES)
    caps = spark.createDataFrame([("a", 0, 2.5, -4.0, 3.5, None)], CAPS)
    found = rc.cap_redistribute(lines, caps)
    assert [older(found, c)[0] for c in rc.OLDER] == [2, 0, 4]


def test_control_totals_round_half_to_even(spark):
    rows = spark.createDataFrame([("a", 0.0, 0.0, 0.0, 1.5), ("b", 0.0, 0.0, 0.0, 2.5)], "approval_id string, b0_30 double, b31_60 double, b61_90 double, b90_plus double")
    assert {r.approval_id: r.t90_plus for r in fc.column_targets(rows).collect()} == {"a": 8, "b": 10}


def test_new_rows_take_no_unit_of_older_debt(spark):
    lines = spark.createDataFrame([("a", 0, 0, 5, 0, 0, False, False, True), ("a", 1, 0, 5, 0, 0, False, False, False)], LINES)
    caps = spark.createDataFrame([("a", 0, None, None, None, None), ("a", 1, None, None, None, None)], CAPS)
    targets = spark.createDataFrame([("a", 0, 11, 0, 0)], "approval_id string, t0_30 long, t31_60 long, t61_90 long, t90_plus long")
    assert {r.line: r.b31_60 for r in rc.unit_drift(lines, caps, targets).collect()} == {0: 5, 1: 6}


def test_merged_lines_add_up_extra_columns(spark):
    rows = [("a", k, f"n{k}", 10.0 + k, 0.0, 0.0, 1.0, False, False, False, False, float(k)) for k in range(8)]
    df = spark.createDataFrame(rows, "approval_id string, line int, description string, b0_30 double, b31_60 double, b61_90 double, b90_plus double, "
                                     "is_override boolean, user_added boolean, auto_generated boolean, fresh boolean, cap double")
    found = {r.description: r for r in rc.consolidate_small(df, max_small=4, summed=["cap"]).collect()}
    assert found["n7"].cap == 7 and found["n5 & Others"].cap == 5 + 4 + 3 + 2 + 1 and found["n0"].cap == 0


def records(spark, texts):
    rows = [(k, 1, "c", "2024-01", dt.datetime(2024, 1, 1), t) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "record_id long, batch_id long, client_id string, month string, received_at timestamp, record string")


def test_older_approvals_replace_nothing_newer(spark):
    day = lambda k: dt.datetime(2024, 1, k)
    schema = "client_id string, month date, description string, total double, predicted boolean, created_at timestamp, approved_at timestamp"
    month = dt.date(2024, 1, 1)
    stored = spark.createDataFrame([("c", month, "new", 1.0, True, day(9), day(9)), ("c", month, "old", 1.0, True, day(1), day(1)), ("c", month, "actual", 1.0, False, day(1), None)], schema)
    approved = spark.createDataFrame([("c", month, n, 2.0, True, day(5)) for n in ("new", "old", "actual", "extra")], "client_id string, month date, description string, total double, predicted boolean, approved_at timestamp")
    found = {r.description: (r.total, r.created_at.day) for r in mg.apply_approvals(stored, approved).collect()}
    assert found == {"new": (1, 9), "old": (2, 1), "actual": (1, 1), "extra": (2, 5)}


def test_workbooks_without_customers_fail(spark):
    cells = spark.createDataFrame([(1, "a.xlsx", "A"), (1, "a.xlsx", "A"), (2, "notes.xlsx", "B"), (3, "c.xlsx", "C")], "upload_id long, path string, client_name string")
    rows = spark.createDataFrame([(1, True), (1, False), (3, False)], "upload_id long, keep_upload boolean")
    assert sorted(r.upload_id for r in ig.failed_workbooks(cells, rows).collect()) == [2, 3]
