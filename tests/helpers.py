"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = (
    "landing_files",
    "landing_lines",
    "file_ledger",
    "shoppers",
    "stores",
    "sales_staff",
    "store_roster",
    "products",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(seq) -> list:
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def assert_same(spark_df, con, sql: str):
    got = rows(spark_df.collect())
    result = con.execute(sql)
    want = rows(result.fetchall())
    assert list(spark_df.columns) == [c[0] for c in result.description]
    assert len(got) == len(want)
    assert got == want
