"""Each job with DuckDB SQL beside it returns the same rows as that SQL."""

import os

import pytest

from agebook import jobs
from agebook.checks import compare
from agebook.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    ok, msg = compare(getattr(jobs, name)(spark, folder), ORACLES[name], folder)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    ok, msg = compare(getattr(jobs, name)(spark, folder), ORACLES[name], folder)
    assert ok, msg
