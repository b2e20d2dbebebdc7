"""The admin-log replay job: publishes three tables and one outcome per action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.operators.admin_log import process_admin_actions as replay
from staffgrid.plans.common import tables
from staffgrid.sources.sinks import write_table
from staffgrid.workspace import new_location


def process_admin_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole admin log; returns the outcomes, one row per action.

    The new employees, leaves and shifts tables are written beside the
    outcomes in one new folder.
    """
    emp, lv, sh, log = tables(spark, tables_dir, "employees", "leaves", "shifts", "admin_actions")
    result = replay(emp, lv, sh, log)
    target = new_location(spark, "admin_replay")
    write_table(result.employees, f"{target}/employees", None)
    write_table(result.leaves, f"{target}/leaves", None)
    write_table(result.shifts, f"{target}/shifts", None)
    return write_table(result.outcomes, f"{target}/outcomes", None)
