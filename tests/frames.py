"""Helpers for comparing query results as multisets of rows.

Floating-point sums depend on the order rows are added, so floats are
compared with a relative tolerance after both sides are sorted on their
exact (non-float) values.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _plain(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else (0.0 if value == 0 else value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "item"):
        return _plain(value.item())
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _sort_key(row):
    exact = tuple("" if isinstance(v, float) else repr(v) for v in row)
    approx = tuple(round(v, 3) if isinstance(v, float) else 0 for v in row)
    return exact, approx


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_rows(got, expected, rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when the two row lists are equal as multisets, else a short description."""
    left = sorted((tuple(_plain(v) for v in r) for r in got), key=_sort_key)
    right = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return f"first difference: {a} vs {b}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, tables: str, names=("raw_events", "landing_rows", "fee_codes")):
    """Run ``sql`` in DuckDB over views of the Parquet tables; return column names and rows."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
