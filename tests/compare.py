"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["dbc_files", "unit_maps", "deployments", "axiom_lines", "log_files", "frame_log"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 3):
    return list((a - b).items())[:limit], list((b - a).items())[:limit]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, "") for v in row)


def same_rows(a: Counter, b: Counter) -> bool:
    """Equal multisets, allowing floats to differ in the last digits (sums
    depend on the order rows are added in)."""
    if a == b:
        return True
    if sum(a.values()) != sum(b.values()):
        return False
    left = sorted(a.elements(), key=_key)
    right = sorted(b.elements(), key=_key)
    return all(_close(x, y) for x, y in zip(left, right))
