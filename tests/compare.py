"""Helpers that compare a Spark result with a DuckDB query of the expected result, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["change_log", "topic_records", "source_snapshots", "replica_rows", "group_offsets", "apply_runs",
          "watermarks", "stream_commits", "lineitem", "orders"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, float_digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, float_digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, float_digits)) for k, x in v.items()))
    return v


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in res.fetchall()]


def assert_same(df, con, sql, columns=None, ordered=False):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
