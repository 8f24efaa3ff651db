"""Comparison helpers for result tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

STAR_TABLES = [
    "fact_sales",
    "dim_customer",
    "dim_date",
    "dim_store",
    "dim_product",
    "customer_cards",
    "refresh_schedule",
]


def duck(star_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in STAR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{star_path}/{t}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("n", str(value.quantize(Decimal("0.01"))))
    if isinstance(value, int):
        return ("n", str(Decimal(value).quantize(Decimal("0.01"))))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(actual, expected, limit: int = 8):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    a, e = Counter(a_rows), Counter(e_rows)
    if a != e:
        extra = list((a - e).elements())[:limit]
        missing = list((e - a).elements())[:limit]
        raise AssertionError(
            f"{len(a_rows)} rows vs {len(e_rows)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
