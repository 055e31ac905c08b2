"""Comparing a Spark result with a DuckDB result, row for row, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLE_NAMES = ["market_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers", "products"]


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each extract under ``location`` registered as a view."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.timedelta):
        return round(v.total_seconds(), 6)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x).__name__) if not isinstance(x, (int, float)) else "n"),
                  x if x is not None else 0) for x in row)


def normalize(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def close(a, b, rel: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_rows, duck_rows, rel: float = 1e-7, limit: int = 5) -> list[str]:
    """Differences between two row sets (empty when they agree)."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
