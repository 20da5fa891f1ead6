"""Projection rules on small frames built here."""

from agebook.operators import projection as pj


def test_shift_forward_example(spark):
    prior = spark.createDataFrame(
        [("r", "c", 1, "A", 0.0, 100.0, 50.0, 20.0, 10.0, 180.0), ("r", "c", 2, "B", 0.0, 200.0, 0.0, 0.0, 0.0, 200.0)],
        "request_id string, client_id string, row_ord int, description string, p_current double, p0_30 double, "
        "p31_60 double, p61_90 double, p90_plus double, pt double")
    resolved = spark.createDataFrame([("r", 780.0)], "request_id string, effective_total double")
    weights = spark.createDataFrame([("c", "A", 3.0), ("c", "B", 1.0)], "client_id string, description string, "
                                                                        "weight double")
    out = {r["description"]: (r["n0_30"], r["n31_60"], r["n61_90"], r["n90_plus"])
           for r in pj.shift_forward(prior, resolved, weights).collect()}
    assert out == {"A": (300.0, 100.0, 50.0, 30.0), "B": (100.0, 200.0, 0.0, 0.0)}
