"""Helpers to compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sales_raw", "products", "inventory", "suppliers", "sku_suppliers", "stock_updates", "deliveries",
          "calendar_events", "holidays", "exchange_rates", "price_bands", "sku_aliases",
          "sales_uploads")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "__float__") and not isinstance(v, (str, bytes)):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(type(x).__name__), x if not isinstance(x, tuple) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result over their common columns."""
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c in spark_df.columns]
    missing = [c for c in spark_df.columns if c not in rel.columns]
    problems = [f"columns only in Spark result: {missing}"] if missing and len(cols) < len(rel.columns) else []
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall()), key=_key)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.select(*cols).collect()), key=_key)
    if len(expected) != len(got):
        problems.append(f"row count {len(got)} != expected {len(expected)}")
    bad = 0
    for g, e in zip(got, expected):
        if not _close(g, e):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs: got {g} expected {e}")
    if bad:
        problems.append(f"{bad} differing rows (columns {cols})")
    return problems
