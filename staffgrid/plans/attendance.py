"""Attendance jobs: daily records, punch folds, quarantine and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.operators import attendance as ops
from staffgrid.plans.common import publish, tables
from staffgrid.sources.sinks import write_table
from staffgrid.workspace import checkpointed, new_location


def daily_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per employee-day (the lowest attendance id), clock times as HH:mm."""
    (att,) = tables(spark, tables_dir, "attendance")
    return ops.daily_attendance(att)


def open_check_ins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records with a check-in and no check-out, such as unclosed night shifts."""
    (att,) = tables(spark, tables_dir, "attendance")
    return ops.open_check_ins(att)


def duplicate_attendance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days holding several records, and the one daily views keep."""
    (att,) = tables(spark, tables_dir, "attendance")
    return ops.duplicate_attendance_days(att)


def approx_daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employees who checked in, per date; one mergeable sketch per date."""
    (pun,) = tables(spark, tables_dir, "punches")
    return ops.approx_daily_headcount(pun)


def validate_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable punches into their own table and return it."""
    pun, emp = tables(spark, tables_dir, "punches", "employees")
    return write_table(ops.validate_punches(pun, emp), new_location(spark, "punch_quarantine"), None)


def punch_days(punches: DataFrame, kinds: tuple[str, ...] = ops.PUNCH_KINDS) -> DataFrame:
    """The per-day aggregate of the usable punches, checkpointed.

    The new table and the outcomes both read it, so the punch log, the
    largest table, is scanned and shuffled once.
    """
    return checkpointed(ops.punch_days(ops.usable_punches(punches, kinds)))


def check_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the check-in punches: fill or create each day's record, mark it Present; publish it."""
    att, pun = tables(spark, tables_dir, "attendance", "punches")
    change = ops.check_in_days(att, punch_days(pun, ("in",)))
    return publish(spark, "check_in", change, "work_date").table


def check_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the check-out punches to existing records (days without one are no_row); publish it."""
    att, pun = tables(spark, tables_dir, "attendance", "punches")
    change = ops.check_out_days(att, punch_days(pun, ("out",)))
    return publish(spark, "check_out", change, "work_date").table


def apply_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the whole punch log into attendance.

    Writes the quarantined punches, the new attendance table (partitioned by
    work_date, never over its input) and the per-day outcomes.
    """
    att, pun, emp = tables(spark, tables_dir, "attendance", "punches", "employees")
    write_table(ops.validate_punches(pun, emp), new_location(spark, "punch_quarantine"), None)
    change = ops.fold_punch_days(att, punch_days(pun))
    return publish(spark, "apply_punches", change, "work_date").table
