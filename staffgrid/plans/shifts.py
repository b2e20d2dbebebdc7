"""Shift template jobs: catalogue and admin edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.operators import shifts
from staffgrid.plans.common import publish, tables


def shift_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift templates by id, times as HH:mm:ss clock text."""
    (sh,) = tables(spark, tables_dir, "shifts")
    return shifts.shift_catalog(sh)


def add_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate typed shift templates from the admin log and append them; publish the table."""
    sh, act = tables(spark, tables_dir, "shifts", "admin_actions")
    return publish(spark, "add_shifts", shifts.add_shifts(sh, act)).table


def update_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace fields of existing templates from the admin log; publish the table."""
    sh, act = tables(spark, tables_dir, "shifts", "admin_actions")
    return publish(spark, "update_shifts", shifts.update_shifts(sh, act)).table


def delete_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete templates by id from the admin log, even when plans use them; publish the table."""
    sh, act = tables(spark, tables_dir, "shifts", "admin_actions")
    return publish(spark, "delete_shifts", shifts.delete_shifts(sh, act)).table
