"""Month pairing and ranking on a small panel with a missing month."""

import datetime as dt

from agebook.operators import features as feat
from agebook.operators import reports as rep


def _panel(spark):
    # a made-up tenant "t" with customers A, B, C
    # January: A, B; February: A, C; April: A, B (March missing)
    rows = [("t", dt.date(2024, m, 1), d, 10.0 * (i + 1)) for i, (m, d) in enumerate(
        [(1, "A"), (1, "B"), (2, "A"), (2, "C"), (4, "A"), (4, "B")])]
    df = spark.createDataFrame(rows, "client_id string, month date, description string, total double")
    for b in ["b_current", "b0_30", "b31_60", "b61_90", "b90_plus"]:
        df = df.withColumn(b, df["total"] / 5)
    return df


def test_carry_labels_skip_missing_month(spark):
    out = {(r["month"].month, r["description"]): r["label"] for r in feat.carry_labels(_panel(spark)).collect()}
    assert out == {(1, "A"): 1, (1, "B"): 0, (2, "A"): 1, (2, "C"): 0}


def test_next_month_targets_pairs(spark):
    out = sorted((r["month"].month, r["description"]) for r in feat.next_month_targets(_panel(spark)).collect())
    assert out == [(1, "A"), (2, "A")]


def test_customer_recency_ranks(spark):
    out = {r["description"]: (r["rank"], r["n_rows"]) for r in rep.customer_recency(_panel(spark)).collect()}
    assert out == {"A": (1, 3), "B": (2, 2), "C": (3, 1)}
