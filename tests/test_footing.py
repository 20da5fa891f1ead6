"""Sheets against their own total rows, on cells made up for the test."""

import pytest
from pyspark.sql import functions as F

from agebook.operators import ingest as ig


def test_columns_against_the_last_total_row(spark):
    table = [["Name", "0-30", "31-60"], ["A", "100.40", "x"], ["B", "$50", "7"], ["Total", "1", "1"], ["C", "(10)", None], ["Total:", "140.4", "9.5"]]
    cells = spark.createDataFrame([(1, 0, r, c, v) for r, row in enumerate(table) for c, v in enumerate(row) if v is not None] + [(2, 0, 1, 0, "A"), (2, 0, 1, 1, "5")],
                                  "upload_id long, sheet_idx int, row_idx int, col_idx int, value string")
    roles = spark.createDataFrame([(1, 0, 0, None, 1, 2, None, None, None), (2, 0, 0, None, 1, None, None, None, None)],
                                  "upload_id long, sheet_idx int, name_col int, current_col int, b0_30_col int, b31_60_col int, b61_90_col int, b90_plus_col int, total_col int")
    names = cells.where("col_idx = 0 and row_idx > 0").select("upload_id", "sheet_idx", "row_idx", F.col("value").alias("description"))
    rows = names.withColumn("keep_upload", ~F.col("description").isin("Total"))
    found = {(r.upload_id, r.part): (r.customers, r.stated, r.summed, r.diff, r.foots) for r in ig.upload_footing(cells, roles, rows).collect()}
    # "Total:" is kept as a customer, so its amounts are stated and summed too
    assert found == {(1, "0_30"): (4, 140.4, pytest.approx(280.8), 140.4, False), (1, "31_60"): (4, 9.5, 16.5, 7.0, False), (2, "0_30"): (1, None, 5.0, None, None)}
