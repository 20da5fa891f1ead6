"""Placing older debt, against the smallest cut between customers and columns."""

from itertools import product

import numpy as np

from agebook import jobs
from agebook.operators.placement import place


def most(limits, totals, targets):
    cuts = []
    for own in product((False, True), repeat=3):
        own = np.array(own)
        cuts.append(targets[own].sum() + np.minimum(totals, limits[:, ~own].sum(axis=1)).sum())
    return min(cuts)


def test_places_the_most_possible():
    rng = np.random.default_rng(0)
    short = 0
    for _ in range(2000):
        n = rng.integers(1, 6)
        limits, totals, targets = rng.integers(0, 9, (n, 3)), rng.integers(0, 15, n), rng.integers(0, 25, 3)
        placed = place(limits, totals, targets)
        assert (placed >= 0).all() and (placed <= limits).all()
        assert (placed.sum(axis=1) <= totals).all() and (placed.sum(axis=0) <= targets).all()
        assert placed.sum() == most(limits, totals, targets)
        short += placed.sum() < targets.sum()
    assert 0 < short < 2000


def test_row_total_binds():
    placed = place(np.array([[50, 50, 0]]), np.array([60]), np.array([40, 40, 0]))
    assert placed.sum() == 60


def test_requests_with_column_targets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.target_feasibility(spark, folder).toPandas()
    prior = jobs.prior_month(spark, folder).toPandas().merge(rows, on=["request_id", "row_ord"])
    assert len(prior) == len(rows) > 0
    assert (rows.groupby("request_id")["shortfall"].nunique() == 1).all()
    assert (prior["n31_60"] <= prior["b0_30"].clip(lower=0).round()).all()
    assert (rows[["n31_60", "n61_90", "n90_plus"]].sum(axis=1) <= prior["total"].clip(lower=0).round()).all()
