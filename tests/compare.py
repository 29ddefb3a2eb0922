"""Order-free comparison of query results with tolerance on floats."""

from __future__ import annotations

import math

import duckdb

TABLES = ("transfers", "alert_accounts", "target_accounts", "pred_current", "pred_previous")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL on DuckDB with each table registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Same multiset of rows; floats compared with a small tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(sorted(actual, key=_key), sorted(expected, key=_key))):
        assert len(a) == len(e), f"{label}: row width differs"
        for x, y in zip(a, e):
            assert _close(x, y), f"{label}: row {i} differs: {a} != {e}"
