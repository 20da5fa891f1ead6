"""Whether last month's balances can meet targets for older debt, and how.

Each customer's debt can only age into the next bucket and cannot exceed its
total, while each column has one target. That is a flow from customers to three
columns; as much as possible is placed, so what stays short cannot be met at all.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACED = ["n31_60", "n61_90", "n90_plus"]
TARGETS = ["t31_60", "t61_90", "t90_plus"]


def _taken(room: np.ndarray, amount: int) -> np.ndarray:
    """``amount`` out of some rooms, the first ones first."""
    return np.clip(amount - (np.cumsum(room) - room), 0, room)


def place(limits: np.ndarray, totals: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The most that rows can place in columns, within ``limits`` [row, column], row ``totals`` and column ``targets``.

    A column that is short takes free room first, then what another column
    can hand over and make up for elsewhere, until no such chain is left.
    """
    placed = np.zeros_like(limits)
    columns = range(limits.shape[1])
    chains = [c for k in range(1, len(columns) + 1) for c in permutations(columns, k)]
    more = True
    while more:
        more = False
        for chain in chains:  # the first column gains; each later one makes up for what it hands over
            moves = [np.minimum(placed[:, b], limits[:, a] - placed[:, a]) for a, b in zip(chain, chain[1:])]
            last = chain[-1]
            free = np.minimum(totals - placed.sum(axis=1), limits[:, last] - placed[:, last])
            amount = min(int(targets[chain[0]] - placed[:, chain[0]].sum()), int(free.sum()), *(int(m.sum()) for m in moves))
            if amount <= 0:
                continue
            more = True
            for a, b, room in zip(chain, chain[1:], moves):
                moved = _taken(room, amount)
                placed[:, a] += moved
                placed[:, b] -= moved
            placed[:, last] += _taken(free, amount)
    return placed


def _whole(amount: Column) -> Column:
    return F.greatest(F.bround(F.coalesce(amount, F.lit(0.0)), 0), F.lit(0.0)).cast("long")


def target_feasibility(resolved: DataFrame, prior: DataFrame) -> DataFrame:
    """For requests with column targets: each prior row's part in meeting those
    for older debt, and the request's ``shortfall``, 0 if all can be met.

    One task holds the rows of one request, a tenant's customers of one month.
    """
    targets = resolved.where("has_columns").select("request_id", *[_whole(F.col(t)).alias(t) for t in TARGETS])
    rows = prior.select("request_id", "row_ord", _whole(F.col("b0_30")).alias("l31_60"), _whole(F.col("b31_60")).alias("l61_90"),
                        _whole(F.col("b61_90") + F.col("b90_plus")).alias("l90_plus"), _whole(F.col("total")).alias("total"))

    def solved(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("row_ord")
        wanted = own[TARGETS].iloc[0].to_numpy(np.int64)
        placed = place(own[["l31_60", "l61_90", "l90_plus"]].to_numpy(np.int64), own["total"].to_numpy(np.int64), wanted)
        out = own[["request_id", "row_ord"]].copy()
        out[PLACED] = placed
        out["shortfall"] = int(wanted.sum() - placed.sum())
        return out

    columns = ", ".join(f"{c} long" for c in PLACED)
    return rows.join(targets, "request_id").groupBy("request_id").applyInPandas(solved, f"request_id string, row_ord int, {columns}, shortfall long")
