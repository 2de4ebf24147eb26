"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "warehouses",
    "skus",
    "order_lines",
    "purchase_orders",
    "transfers",
    "stock_counts",
    "partner_reports",
)


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return f"{value:.9g}" if value != 0 else "0"
    if isinstance(value, Decimal):
        return canonical(float(value))
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return canonical(float(value))
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def assert_same(df, root: str, sql: str):
    """Row multisets, column names and row counts must agree."""
    expected_cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == expected_cols, (df.columns, expected_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a = Counter(tuple(canonical(v) for v in r) for r in got)
    b = Counter(tuple(canonical(v) for v in r) for r in expected)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, f"spark-only {only_spark} duckdb-only {only_duck}"
