"""Imports, upserts, approvals and CSV reports on rows made up for the test."""

import datetime as dt
import math
from agebook.operators import merges
from agebook.sources.reports import csv_lines
from agebook.sources.store import write_report_csv

NO_TYPOS = ([], "wrong string, correct string")
DAY = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def test_load_counts(spark):
    loads = spark.createDataFrame([("c", "2024-01", n, t) for n, t in (("a", DAY[0]), ("b", DAY[0]), ("a", DAY[1]), ("d", DAY[1]), ("old", DAY[1]))], "client_id string, month string, description string, created_at timestamp")
    stored = loads.where("description = 'old'")
    got = {r.created_at: (r.touched, r.inserted) for r in merges.load_counts(stored, loads).collect()}
    assert got == {DAY[0]: (2, 2), DAY[1]: (3, 1)}


def test_approved_rows_keep_their_first_load_time(spark):
    schema = "client_id string, month string, description string, predicted boolean"
    stored = spark.createDataFrame([("c", "m", "old", True, DAY[0])], f"{schema}, created_at timestamp")
    approved = spark.createDataFrame([("c", "m", "old", True, DAY[2]), ("c", "m", "new", True, DAY[2])], f"{schema}, approved_at timestamp")
    got = {r.description: r.created_at for r in merges.apply_approvals(stored, approved).collect()}
    assert got == {"old": DAY[0], "new": DAY[2]}


def test_report_csv_reads_back(spark, tmp_path):
    flags = "is_override boolean, user_added boolean, auto_generated boolean, is_new boolean, is_adjustment boolean"
    line = "description string, current double, b0_30 double, b31_60 double, b61_90 double, b90_plus double, total double"
    fields = ", ".join(f.replace(" ", ":", 1) for f in f"{line}, {flags}".split(", "))
    names = ['A, "B"\nC', "Total"]
    lines = [(names[0], None, 1.9, -2.9, math.nan, 3.0, None, True, None, None, True, False), (names[1], 5.5, 5.0, 0.0, 0.0, math.inf, 7.7, *[None] * 5)]
    reports = spark.createDataFrame([("c", "2024-02", lines)], f"client_id string, target_month string, predictions array<struct<{fields}>>")
    out = csv_lines(reports)
    got = {r.line: tuple(r)[3:] for r in out.collect()}
    assert got[0] == (names[0], 1, 1, -2, 0, 3, 2, "is_override+is_new")
    assert got[1] == ("Total", 5, 5, 0, 0, 0, 7, "carried")
    assert got[None] == ("Total", 6, 6, -2, 0, 3, 9, "total")
    path = write_report_csv(out, str(tmp_path / "reports"))
    back = spark.read.csv(path, header=True, multiLine=True, escape='"').toPandas()
    assert back["Description"].tolist() == [*names, "Total"] and back["Source"].tolist()[-1] == "total"
