"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["app_records", "web_records", "feed_responses", "event_history", "run_log", "feeds", "visit_events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_cell(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = bag(spark_rows), bag(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nreference-only {sum((b - a).values())}: {only_b}"


def compare(spark_df, con, sql: str) -> str:
    cols = spark_df.columns
    ref = con.execute(f"SELECT * FROM ({sql})").fetchall()
    ref_cols = [d[0] for d in con.description]
    if ref_cols != cols and len(ref_cols) == len(cols):
        # Reference statements list columns in result order; names may be renamed
        # when they differ only in case.
        ref_cols = cols
    if ref_cols != cols:
        lower = {c.lower(): i for i, c in enumerate(ref_cols)}
        ref = [tuple(r[lower[c.lower()]] for c in cols) for r in ref]
    return diff(spark_df.collect(), ref)
