"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["price_bars", "symbol_map", "world_events", "quote_batches"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(actual, expected, limit: int = 5):
    a, e = normalise(actual), normalise(expected)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    assert not missing and not extra, f"missing={missing}\nextra={extra}\n(|a|={sum(a.values())}, |e|={sum(e.values())})"
