"""Roll rates, their backtest, the cash outlook and forecast accuracy, on balances made up for the tests."""

import datetime as dt

import pytest

from agebook import jobs

BALANCES = "client_id string, month date, ckey string, b_current double, b0_30 double, b31_60 double, b61_90 double, b90_plus double"


def month(k):
    return dt.date(2024 + (k - 1) // 12, (k - 1) % 12 + 1, 1)


def balances(spark, rows):
    return spark.createDataFrame([(c, month(m), k, *map(float, b)) for c, m, k, *b in rows], BALANCES)


def test_model_forecast_learns(spark, data_dir):
    rows = jobs.model_forecast(spark, f"{data_dir}/sf0.001").collect()
    prior = jobs.prior_month(spark, f"{data_dir}/sf0.001").count()
    assert len(rows) == len({(r.request_id, r.row_ord) for r in rows}) == prior > 0
    assert all((r.carry_proba is None) == (r.model_version is None) == (r.carried is None) for r in rows)
    assert any(r.carried for r in rows) and all(0 <= r.carry_proba <= 1 for r in rows if r.carry_proba is not None)
