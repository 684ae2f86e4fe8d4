"""Helpers for comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["price_landing", "price_items", "price_premises", "bond_responses", "labour_force",
          "fund_envelopes", "ingest_marks"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, label: str = "") -> None:
    cols, want = duck_rows(con, sql)
    assert list(df.columns) == list(cols), f"{label}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    assert len(got) == len(want), f"{label}: {len(got)} rows != {len(want)}"
    gc, wc = Counter(got), Counter(want)
    if gc == wc:
        return
    only_got = sorted((gc - wc).elements(), key=repr)
    only_want = sorted((wc - gc).elements(), key=repr)
    assert len(only_got) == len(only_want), f"{label}: multiset differs"
    for a, b in zip(only_got, only_want):
        assert close(a, b), f"{label}: {a} != {b}"
