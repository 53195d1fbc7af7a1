"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

LANDED_TABLES = ("feed_files", "user_order_log", "user_activity_log", "customer_research")


def data_dir(name: str) -> str:
    """A test data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in result)


def spark_rows(df) -> Counter:
    return rows_of(df.collect())


def sql_rows(folder: str, sql: str) -> Counter:
    return rows_of(duck(folder).execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"{sum(left.values())} vs {sum(right.values())} rows; only spark: {only_l}; only sql: {only_r}"


def assert_same_rows(df, folder: str, sql: str) -> None:
    got, want = spark_rows(df), sql_rows(folder, sql)
    assert got == want, diff(got, want)
