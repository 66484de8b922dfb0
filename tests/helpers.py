"""Comparison helpers: run reference SQL in DuckDB and compare row multisets with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["inbound_messages", "senders", "entities", "stored_objects", "word_counts", "xsd_schemas"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _canon(v.item())
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(x) for x in r) for r in rows)


def sql_rows(root: str, sql: str):
    con = duck(root)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(spark_df, root: str, sql: str):
    cols, expected = sql_rows(root, sql)
    got = spark_df.select(*cols).collect() if set(cols) <= set(spark_df.columns) else None
    assert got is not None, f"columns {spark_df.columns} lack some of {cols}"
    a, b = canon_rows(got), canon_rows(expected)
    missing = b - a
    extra = a - b
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
