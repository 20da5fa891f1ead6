"""DuckDB SQL that states what some jobs return, used as independent checks.

Each ``.sql`` file sits beside the operator module it checks and is named
after the job; the tables are views named after their parquet files.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SQL_DIRS = [HERE / "operators", HERE / "sources"]


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for d in SQL_DIRS:
        for p in sorted(d.glob("*.sql")):
            out[p.stem] = p.read_text()
    return out
