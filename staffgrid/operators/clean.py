"""Core tables made fit for a database that enforces their declared rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.schema import CORE_TABLES, REFERENCES
from staffgrid.workspace import checkpointed

#: Parents before the tables that refer to them.
ORDER = ("departments", "shifts", "employees", "schedules", "attendance", "leaves")


def _published_ids(judged: dict[str, DataFrame], parent: str) -> DataFrame:
    key = CORE_TABLES[parent].key
    return judged[parent].filter(F.col("reason").isNull()).select(F.col(f"row.{key}").alias("_known")).distinct()


def judge_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's distinct rows as stored (``row``), as published (``clean``) and the ``reason`` against publishing.

    A row is refused for a null in a required column ('null_required') or a
    required id that no published row has (such as 'unknown_employee'). What is
    published decides which references survive, so parents are judged first.
    Over-long text is cut, and an optional id that leads nowhere becomes null.
    """
    judged: dict[str, DataFrame] = {}
    for name in ORDER:
        spec = CORE_TABLES[name]
        rows = tables[name].select(*spec.columns).distinct()
        reason = F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required]), "null_required")
        clean = {c: F.col(c) for c in spec.columns} | {c: F.substring(c, 1, n) for c, n in spec.max_lengths.items()}
        for child, column, parent in REFERENCES:
            if child != name:
                continue
            known = _published_ids(judged, parent).withColumnRenamed("_known", f"_known_{column}")
            rows = rows.join(known, F.col(column) == F.col(f"_known_{column}"), "left")
            if column in spec.required:
                reason = reason.when(F.col(f"_known_{column}").isNull(), f"unknown_{parent.removesuffix('s')}")
            else:
                clean[column] = F.col(f"_known_{column}")
        judged[name] = checkpointed(rows.select(F.struct(*spec.columns).alias("row"),
                                                F.struct(*[c.alias(n) for n, c in clean.items()]).alias("clean"), reason.alias("reason")))
    return judged


def fates(judged: dict[str, DataFrame]) -> DataFrame:
    """One row per table and id: (table_name, row_id, fate, reason).

    Where different rows share an id, the worst fate stands for them.
    """
    changed = ~F.col("row").eqNullSafe(F.col("clean"))
    rank = F.when(F.col("reason").isNotNull(), 2).when(changed, 1).otherwise(0)
    parts = [df.select(F.lit(name).alias("table_name"), F.col(f"row.{CORE_TABLES[name].key}").alias("row_id"),
                       F.struct(rank.alias("rank"), "reason").alias("fate")) for name, df in judged.items()]
    names = F.array(*map(F.lit, ("published", "repaired", "quarantined")))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "row_id").agg(F.max("fate").alias("fate"))
            .select("table_name", "row_id", F.get(names, F.col("fate.rank")).alias("fate"), F.col("fate.reason").alias("reason")))
