"""Compare a job's rows with DuckDB SQL over the same tables (as multisets)."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def normalise(v, digits: int = 6):
    """A comparable form of a value: NaN as None, rounded floats, UTC times."""
    return _norm(v, digits)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    return v


def _coarse(row):
    return tuple((round(v, 2) if isinstance(v, float) else (v is None, str(v))) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _close(left, right) -> bool:
    """Pairwise equality after sorting, floats compared with a small tolerance
    (sums of the same numbers in another order differ in the last digits)."""
    ls, rs = sorted(left, key=_coarse), sorted(right, key=_coarse)
    return all(_same(a, b) for a, b in zip(ls, rs))


def duck_rows(sql: str, folder: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def compare(spark_df, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    cols = spark_df.columns
    s_rows = [tuple(_norm(x, digits) for x in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(x, digits) for x in r) for r in duck_rows(sql, folder, cols)]
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs == cd:
        return True, f"{len(s_rows)} rows match"
    if len(s_rows) == len(d_rows) and _close(s_rows, d_rows):
        return True, f"{len(s_rows)} rows match within float tolerance"
    only_s = list((cs - cd).elements())[:3]
    only_d = list((cd - cs).elements())[:3]
    return False, (f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; "
                   f"only in spark: {only_s}; only in duckdb: {only_d}")
