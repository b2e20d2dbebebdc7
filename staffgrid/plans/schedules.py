"""Plan jobs: effective plans, day sheets and roster clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.operators import daysheet, rosters, schedules, shifts as shift_ops
from staffgrid.plans.common import tables
from staffgrid.sources.sinks import write_table
from staffgrid.workspace import new_location

# Default parameters of the date-bound reports: the period a stored attendance
# snapshot covers (planned days in it without a record are the ones to chase),
# and the day shown by the today panel. Callers pass their own.
ATTENDANCE_PERIOD = ("2024-03-01", "2024-03-31")
TODAY = "2024-03-15"
LAST_PLANNED_DAY = "2024-04-30"


def effective_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee-day's planned start, end and status from its newest schedule row."""
    sch, sh = tables(spark, tables_dir, "schedules", "shifts")
    return schedules.effective_plan(sch, sh)


def superseded_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows hidden by a newer row for the same employee-day, for clean-up."""
    (sch,) = tables(spark, tables_dir, "schedules")
    return schedules.superseded_schedules(sch)


def shifts_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows and effective plans per shift template, before editing or deleting one."""
    sh, sch = tables(spark, tables_dir, "shifts", "schedules")
    return shift_ops.shifts_in_use(sh, sch)


def day_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee-day's effective plan beside its attendance record, with presence flags."""
    sch, sh, att = tables(spark, tables_dir, "schedules", "shifts", "attendance")
    return daysheet.day_sheet(sch, sh, att)


def today_view(spark: SparkSession, tables_dir: str, day: str = TODAY) -> DataFrame:
    """Every employee's panel for one date: plan and attendance, or their absence."""
    emp, sch, sh, att = tables(spark, tables_dir, "employees", "schedules", "shifts", "attendance")
    return daysheet.today_view(emp, sch, sh, att, day)


def planned_without_attendance(spark: SparkSession, tables_dir: str,
                               period: tuple[str, str] = ATTENDANCE_PERIOD) -> DataFrame:
    """Planned employee-days in the attendance period that have no record at all."""
    sch, sh, att = tables(spark, tables_dir, "schedules", "shifts", "attendance")
    # Days are independent, so both inputs can be cut to the period up front;
    # the date range then prunes the Parquet scans.
    in_period = F.col("work_date").between(F.lit(period[0]).cast("date"),
                                           F.lit(period[1]).cast("date"))
    sheet = daysheet.day_sheet(sch.filter(in_period), sh, att.filter(in_period))
    return daysheet.planned_without_attendance(sheet, *period)


def unplanned_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance records on employee-days that have no schedule row."""
    sch, att = tables(spark, tables_dir, "schedules", "attendance")
    return daysheet.unplanned_attendance(att, sch)


def recent_attendance(spark: SparkSession, tables_dir: str, day: str = TODAY,
                      days: int = 7) -> DataFrame:
    """Each employee's attendance records over the week up to ``day``."""
    emp, att = tables(spark, tables_dir, "employees", "attendance")
    return daysheet.recent_attendance(emp, att, day, days)


def roll_forward_roster(spark: SparkSession, tables_dir: str, last_day: str = LAST_PLANNED_DAY) -> DataFrame:
    """Repeat the four weeks up to ``last_day`` for the next four; writes the new schedules table."""
    roster = rosters.roll_forward_roster(*tables(spark, tables_dir, "schedules", "employees", "leaves"), last_day)
    return write_table(roster, new_location(spark, "roll_forward_roster"), None)
