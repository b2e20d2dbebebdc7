"""Small DataFrames with the declared schemas, built row by row in tests."""

from __future__ import annotations

import datetime as dt

from staffgrid.schema import schema_of


def frame(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schema_of(name))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def at(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def by_key(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
