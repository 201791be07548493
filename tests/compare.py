"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from fleetlens.sources.schemas import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(round(v, 6).normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(seq) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in seq)


def assert_same(spark_rows, duck_rows, label: str = "") -> None:
    a, b = rows(spark_rows), rows(duck_rows)
    only_s = a - b
    only_d = b - a
    assert not only_s and not only_d, (
        f"{label}: {sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in DuckDB; "
        f"e.g. spark={list(only_s)[:3]} duckdb={list(only_d)[:3]}")
