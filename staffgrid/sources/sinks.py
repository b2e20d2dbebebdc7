"""Writes: every output goes to a new location and is read back typed.

A write never targets a path the input reads from, and never replaces an
existing folder. Daily tables are partitioned by ``work_date`` so later daily
reads prune to the dates they need.
"""

from __future__ import annotations

import itertools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staffgrid.change import Change


def write_parquet(df: DataFrame, target: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new folder; fails if ``target`` exists, as any input does."""
    writer_df = df
    if partition_by:
        # Rebalance on the date: each task writes one or a few date folders;
        # adaptive execution splits a date holding many rows across tasks and
        # merges small ones, so files stay near the advisory partition size.
        writer_df = df.hint("rebalance", partition_by)
        writer_df.write.mode("errorifexists").partitionBy(partition_by).parquet(target)
    else:
        writer_df.write.mode("errorifexists").parquet(target)


def read_back(spark: SparkSession, target: str, like: DataFrame) -> DataFrame:
    """Read a written folder with the writer's schema and column order."""
    return spark.read.schema(like.schema).parquet(target).select(*like.columns)


def write_table(df: DataFrame, target: str, partition_by: str | None = "work_date") -> DataFrame:
    """Persist a table to a new location and return it read back.

    Daily tables are written with one folder per ``work_date``. The rows read
    back equal the input as a multiset: repeats, nulls and microseconds kept.
    """
    if partition_by and partition_by not in df.columns:
        partition_by = None
    write_parquet(df, target, partition_by)
    return read_back(df.sparkSession, target, df)


def publish_change(change: Change, target: str, partition_by: str | None = None) -> Change:
    """Write both halves of a change under ``target`` and return them read back.

    The new table goes to ``target/table`` and the outcomes to
    ``target/outcomes``. Reading back cuts the lineage, so callers that use both
    halves do not recompute the change.
    """
    table = write_table(change.table, f"{target}/table", partition_by)
    outcomes = write_table(change.outcomes, f"{target}/outcomes", None)
    return Change(table, outcomes)


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its _SUCCESS marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def freeze(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """The first complete copy of a table under ``path``, written from ``df`` if there is none.

    Used for inputs that every micro-batch of a stream reads: they are derived
    once, and each later start reads the same copy. Copies are numbered
    folders. Nothing is ever deleted: where a start was killed while it wrote,
    the next one passes over the incomplete folder and writes the next number.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    writer = writer.partitionBy(partition_by) if partition_by else writer
    for number in itertools.count():
        copy = f"{path}/{number}"
        if not is_written(spark, copy):
            try:
                writer.parquet(copy)
            except AnalysisException as e:
                if e.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                continue
        return spark.read.schema(df.schema).parquet(copy).select(*df.columns)
