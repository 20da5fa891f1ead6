"""Workbook steps on cells made up for the test: their rules, and that cells are neither kept nor sorted to date a sheet."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agebook import jobs
from agebook.functions.text import squeeze, strip
from agebook.operators import ingest as ig

CELLS = "path string, upload_id long, client_name string, uploaded_at timestamp, sheet string, sheet_idx int, row_idx int, col_idx int, value string"


def made_up(spark, sheets):
    """Sheets given as {row: values}, each cell twice."""
    cells = [("a.xlsx", 1, "T", dt.datetime(2024, 2, 1), "Jan 2024", s, r, c, v) for s, rows in enumerate(sheets) for r, row in rows.items() for c, v in enumerate(row)]
    return spark.createDataFrame(cells * 2, CELLS)


def test_header_rows(spark):
    cells = made_up(spark, [
        {0: ["Report"], 1: ["Name", "x"], 2: ["x", "Total"], 39: ["Name", "0-30"]}, {0: ["Report"], 40: ["Name", "0-30"]},
        {3: ["Report"], 70: ["Description", "x"]}, {5: [" ", None]}])
    assert sorted(tuple(r) for r in ig.header_detect(cells).collect()) == [(1, 0, 39), (1, 1, 0), (1, 2, 70)]


def test_repeated_and_blank_labels(spark):
    cells = made_up(spark, [{0: ["Name", "Total", " ", "Total"], 1: ["A", "1", "2", "3"]}])
    found = ig.header_reframe(cells, ig.header_detect(cells)).collect()
    assert sorted((r.col_idx, r.label, r.value) for r in found) == [(0, "Name", "A"), (1, "Total", "1"), (2, "col_2", "2"), (3, "Total.1", "3")]


def test_sheets_are_dated_without_sorting_their_cells(spark, tmp_path):
    made_up(spark, [{0: ["Name"]}]).write.parquet(str(tmp_path / "cells"))
    plan = ig.sheet_month(spark.read.parquet(str(tmp_path / "cells")))._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan[plan.rindex("Exchange"):]
    assert "HashAggregate" in before_exchange and "Sort" not in before_exchange


@pytest.mark.parametrize("job", [jobs.workbook_scan, jobs.header_reframe, jobs.column_roles, jobs.ledger_standardize, jobs.row_filter, jobs.total_derive,
                                 jobs.aging_reshape, jobs.ingest_stats, jobs.upload_footing])
def test_cells_are_not_kept(spark, tmp_path, job):
    made_up(spark, [{0: ["Name", "0-30"], 1: ["A", "5.5"], 2: ["Total", "5.5"]}]).write.parquet(str(tmp_path / "sheet_cells.parquet"))
    result = job(spark, str(tmp_path))
    assert "InMemoryTableScan" not in result._jdf.queryExecution().executedPlan().toString()
    assert result.count() > 0


def test_white_space(spark):
    texts = ["a b", " a", "a ", "a  b", " a\tb ", "é  é ", "a\n", "", " ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip(F.col("t")).alias("s"), squeeze(F.col("t")).alias("q")).collect()
    assert [(r.s, r.q) for r in rows] == [(None, None) if t is None else (t.strip(), " ".join(t.split())) for t in texts]
