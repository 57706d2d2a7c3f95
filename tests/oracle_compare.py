"""Compare a Spark job's rows with a DuckDB statement's rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["exports", "watch_log", "rating_log", "diary_log", "watchlist_log", "like_log", "film_docs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    idx = [cols.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_df, con, sql: str) -> tuple[int, int, list, list]:
    """(rows only in Spark, rows only in SQL, samples of each)."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql, spark_df.columns)
    only_a, only_b = a - b, b - a
    return sum(only_a.values()), sum(only_b.values()), list(only_a)[:3], list(only_b)[:3]
