"""Joins of detail rows with one row per key, in a form whose hot keys Spark can split."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has one row per value of ``keys``.

    An aggregate already is partitioned by its key, and a join on that key
    reuses the partitions, which adaptive execution then can't split. A
    null-safe comparison with the renamed key gives both sides a shuffle of
    their own. Null keys match nothing, as in a plain join.
    """
    renamed = per_key.dropna(subset=keys).withColumnsRenamed({k: f"_of_{k}" for k in keys})
    on = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys))
    return rows.join(renamed, on, how).drop(*(f"_of_{k}" for k in keys))
