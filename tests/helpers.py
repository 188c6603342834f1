"""Helpers for comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "topic_records",
    "feed_lines",
    "writer_rows",
    "producer_runs",
    "run_records",
    "consumer_commits",
    "rotation_policies",
    "events",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm_value(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff_summary(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in duckdb ({sum((b - a).values())}): {only_b}"


def assert_same(df, sql: str, folder: str):
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, folder)
    assert scols == dcols, (scols, dcols)
    a, b = norm_rows(srows), norm_rows(drows)
    assert a == b, diff_summary(a, b)
