"""Comparison helpers: Spark results against DuckDB reference SQL or Python brute force."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = [
    "assets", "asset_register", "spans", "ducts", "span_corrections", "parcel_register",
    "parcel_edits", "landing_files", "cleansing_audit",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    """A hashable, comparable form of a nested value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, digits)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, norm(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=False), digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(norm(tuple(r), digits) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    return Counter(norm(tuple(r), digits) for r in rel.fetchall())


def assert_same(left: Counter, right: Counter, what: str = "") -> None:
    if left != right:
        only_l = list((left - right).items())[:5]
        only_r = list((right - left).items())[:5]
        raise AssertionError(f"{what}: {sum(left.values())} vs {sum(right.values())} rows\nonly left: {only_l}\nonly right: {only_r}")
