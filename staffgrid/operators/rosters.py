"""Rosters built from earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.operators.leaves import leave_days
from staffgrid.operators.schedules import DAY, newest_schedule_rows
from staffgrid.schema import SCHEDULES


def roll_forward_roster(schedules: DataFrame, employees: DataFrame, leaves: DataFrame,
                        last_day: str, days: int = 28) -> DataFrame:
    """``schedules`` plus the plans of the ``days`` dates up to ``last_day``, repeated that many days later.

    Dates that are planned already or covered by approved leave get nothing, and
    neither do employees who no longer exist, so a second run adds nothing. New
    ids follow the largest stored one in the order of the repeated rows.
    """
    last = F.lit(last_day).cast("date")
    source = newest_schedule_rows(schedules.filter(F.col("work_date").between(F.date_sub(last, days - 1), last)))
    moved = source.withColumn("work_date", F.date_add("work_date", days))
    new = (moved.join(employees.select("employee_id"), "employee_id", "left_semi")
           .join(schedules.filter(F.col("work_date").between(F.date_add(last, 1), F.date_add(last, days))).select(*DAY), DAY, "left_anti")
           .join(leave_days(leaves, F.date_add(last, 1), F.date_add(last, days)), DAY, "left_anti"))
    high, low = (schedules.agg(f("schedule_id")).scalar() for f in (F.max, F.min))
    added = new.withColumn("schedule_id", high + 1 + F.col("schedule_id") - low)
    return schedules.select(*SCHEDULES.columns).unionByName(added.select(*SCHEDULES.columns))
