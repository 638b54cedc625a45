"""Comparing Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from skupulse.reference_sql import reference_sql

BASE_TABLES = ("invoice_lines", "admin_codes", "price_bands")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in BASE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    return value


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def reference_rows(con, name: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, normalize_rows(cur.fetchall())


def assert_same(spark_df, con, name: str, ordered: bool = False) -> None:
    cols, expected = reference_rows(con, name)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = normalize_rows(spark_df.collect())
    if ordered:
        assert actual == expected
    else:
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        assert not missing and not extra, (
            f"{name}: {sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
