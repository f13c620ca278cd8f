"""Comparing a DataFrame with DuckDB over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def assert_same(df, con, sql: str) -> int:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    extra, missing = got - expected, expected - got
    assert not extra and not missing, f"extra {list(extra)[:3]} missing {list(missing)[:3]}"
    return sum(got.values())
