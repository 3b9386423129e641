"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["posts", "comments", "votes", "post_history", "post_links", "users", "badges", "tags", "dump_lines", "busy_activity"]


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, sf_dir: str, sql: str, tolerance: float = 1e-9) -> int:
    """Assert that a DataFrame and a DuckDB statement give the same multiset of rows."""
    names, expected = duckdb_rows(sf_dir, sql)
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    got = sorted(rows_of(spark_df), key=repr)
    want = sorted([tuple(_norm(x) for x in r) for r in expected], key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tolerance * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
    return len(got)
