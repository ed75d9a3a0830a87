"""Row-multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["block_ops", "call_log", "sms_log", "crm_events", "card_status_log"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter, list[str], list[str]]:
    """(rows only in Spark, rows only in DuckDB, Spark columns, DuckDB columns)."""
    rel = con.sql(sql)
    want = rows_of(rel.fetchall())
    got = rows_of(tuple(r) for r in spark_df.collect())
    return got - want, want - got, spark_df.columns, list(rel.columns)
