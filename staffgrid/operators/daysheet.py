"""Day sheets: each employee-day's plan beside its attendance record.

"No plan" differs from "a plan with unknown times", and "no record" from "a
record with null times", hence the two flags. The effective plan and the daily
attendance are both grouped by employee-day, so the full outer join between
them reuses that hash partitioning and adds no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.operators.attendance import daily_attendance
from staffgrid.operators.schedules import effective_plan

DAY = ["employee_id", "work_date"]
SHEET_COLUMNS = ["has_plan", "plan_start", "plan_end", "plan_status",
                 "has_attendance", "check_in", "check_out", "attendance_status"]


def day_sheet_of(plan: DataFrame, daily: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Full outer join of an effective plan and a daily attendance.

    With ``keys`` (employee_id, work_date), one row per requested key instead,
    from two left joins: a key with neither plan nor record gets both flags
    false.
    """
    p = plan.select(*DAY, F.lit(True).alias("_p"), "plan_start", "plan_end",
                    F.col("status").alias("plan_status"))
    a = daily.select(*DAY, F.lit(True).alias("_a"), "check_in", "check_out",
                     F.col("status").alias("attendance_status"))
    joined = (keys.select(*DAY).join(p, DAY, "left").join(a, DAY, "left") if keys is not None
              else p.join(a, DAY, "full_outer"))
    return (joined
            .select(*DAY,
                    F.col("_p").isNotNull().alias("has_plan"), "plan_start", "plan_end",
                    "plan_status",
                    F.col("_a").isNotNull().alias("has_attendance"), "check_in", "check_out",
                    "attendance_status"))


def day_sheet(schedules: DataFrame, shifts: DataFrame, attendance: DataFrame,
              keys: DataFrame | None = None) -> DataFrame:
    """Every employee-day with a plan or an attendance record (or the given keys)."""
    if keys is not None:
        # Only the requested employee-days are planned and reduced.
        wanted = keys.select(*DAY).distinct()
        schedules = schedules.join(wanted, DAY, "left_semi")
        attendance = attendance.join(wanted, DAY, "left_semi")
    return day_sheet_of(effective_plan(schedules, shifts), daily_attendance(attendance), keys)


def today_view(employees: DataFrame, schedules: DataFrame, shifts: DataFrame,
               attendance: DataFrame, day: _dt.date | str) -> DataFrame:
    """Every employee's panel for one date: plan and attendance, or their absence.

    The date filter reaches the schedule and attendance scans, so only that
    day's rows are read.
    """
    d = F.lit(day).cast("date")
    sheet = day_sheet(schedules.filter(F.col("work_date") == d), shifts,
                      attendance.filter(F.col("work_date") == d)).drop("work_date")
    return (employees.select("employee_id", "full_name")
            .join(sheet, "employee_id", "left")
            .select("employee_id", d.alias("work_date"), "full_name",
                    F.coalesce("has_plan", F.lit(False)).alias("has_plan"),
                    "plan_start", "plan_end", "plan_status",
                    F.coalesce("has_attendance", F.lit(False)).alias("has_attendance"),
                    "check_in", "check_out", "attendance_status"))


def planned_without_attendance(sheet: DataFrame, first_day: _dt.date | str,
                               last_day: _dt.date | str) -> DataFrame:
    """Planned employee-days within a period that have no attendance record."""
    return (sheet.filter(F.col("has_plan") & ~F.col("has_attendance")
                         & F.col("work_date").between(F.lit(first_day).cast("date"),
                                                      F.lit(last_day).cast("date")))
            .select(*DAY, "plan_start", "plan_end", "plan_status"))


def unplanned_attendance(attendance: DataFrame, schedules: DataFrame) -> DataFrame:
    """Attendance records on employee-days that have no schedule row."""
    return (daily_attendance(attendance).join(schedules.select(*DAY), DAY, "left_anti")
            .select(*DAY, "check_in", "check_out", F.col("status").alias("attendance_status")))


def recent_attendance(employees: DataFrame, attendance: DataFrame, day: _dt.date | str,
                      days: int = 7) -> DataFrame:
    """Each employee's daily attendance records over ``days`` dates up to ``day``.

    The employee screen's recent-attendance panel: one row per existing
    employee and date in the window that has a record, as daily_attendance
    shows it. The date window prunes the attendance scan.
    """
    last = F.lit(day).cast("date")
    first = F.date_sub(last, days - 1)
    window = attendance.filter(F.col("work_date").between(first, last))
    staff = employees.select("employee_id", "full_name")
    return (daily_attendance(window).join(staff, "employee_id", "inner")
            .select("employee_id", "full_name", "work_date", "check_in", "check_out", "status"))
