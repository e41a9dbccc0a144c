"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("employee", "category", "product", "store_product", "customer_card", "receipt",
          "receipt_item", "baskets", "deliveries", "form_posts")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, root: str, sql: str, ordered: bool = False):
    names, expected = rows_of_sql(root, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
