"""Shared steps of the jobs: typed loads and publishing of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.change import Change
from staffgrid.sources.sinks import publish_change
from staffgrid.sources.tables import load
from staffgrid.workspace import new_location


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Typed scans of the named tables from ``tables_dir``."""
    return [load(spark, tables_dir, n) for n in names]


def publish(spark: SparkSession, name: str, change: Change,
            partition_by: str | None = None) -> Change:
    """Write a change to a new folder; returns both halves read back."""
    return publish_change(change, new_location(spark, name), partition_by)
