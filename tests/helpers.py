"""Comparison helpers: Spark rows and DuckDB rows as plain, sortable tuples."""

from __future__ import annotations

import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return [norm(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [norm(r) for r in df.collect()]


def multiset_diff(got: list[tuple], want: list[tuple]) -> str:
    g, w = Counter(got), Counter(want)
    return (f"only in result: {list((g - w).elements())[:5]}\n"
            f"only in reference: {list((w - g).elements())[:5]}")
