"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = [
    "categories", "shippers", "employees", "products",
    "customer_accounts", "order_headers", "order_details", "order_returns",
]


def duckdb_over(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _cell(v):
    if isinstance(v, bool):
        return ("o", v)
    if isinstance(v, (decimal.Decimal, int, float)):
        return ("n", float(v))
    return ("o", v)


def _key(row):
    return tuple(
        (0, "") if c[1] is None else (1, str(c[1]) if c[0] == "o" else f"{round(c[1], 4):.4f}")
        for c in row
    )


def _close(a, b, rel):
    if a[1] is None or b[1] is None:
        return a[1] is None and b[1] is None
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a[1] == b[1]


def differences(got, expected, rel: float = 1e-9):
    """None when both row lists hold the same rows (any order), else a message."""
    g = sorted((tuple(_cell(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_cell(x) for x in r) for r in expected), key=_key)
    if len(g) != len(e):
        return f"{len(g)} rows, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"row {i}: {a} != {b}"
    return None
