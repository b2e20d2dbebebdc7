"""Stand-ins for planned days that fall into approved leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.operators.leaves import leave_days
from staffgrid.skew import join_per_key
from staffgrid.workspace import checkpointed

DAY = ["employee_id", "work_date"]
TEAM_DAY = ["department_id", "work_date"]
#: Parts in which a group's rows are numbered, so that a large department is spread over as many tasks.
PARTS = 256


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``number``: 0, 1, 2, ... within each group, whatever its size.

    ``order`` must tell the rows of a group apart.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*group, "part").agg(F.count("*").alias("size"))
              .select(*group, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order))
    return (dealt.withColumn("within", within).join(starts, [*group, "part"])
            .withColumn("number", F.col("start") + F.col("within") - 1).drop("part", "within", "start"))


def cover_leave_gaps(schedules: DataFrame, leaves: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per planned day on approved leave: employee_id, work_date, department_id, stand_in_id.

    A stand-in is of the same department, has neither a schedule row nor
    approved leave on that date and stands in once a day at most. As many gaps
    are filled as there are free colleagues; the rest, and those of staff
    without a department, have a null ``stand_in_id``.

    Who is free isn't looked up for all staff and dates. With ``g`` gaps and
    ``b`` colleagues busy on a date, any ``g + b`` members of the department
    include enough free ones, so only these are asked. They begin at another
    member each date, which shares out the work.
    """
    staff = employees.select("employee_id", "department_id")
    planned = schedules.select(*DAY).distinct()
    first, last = (schedules.agg(f("work_date")).scalar() for f in (F.min, F.max))
    away = leave_days(leaves, first, last)
    gaps = checkpointed(join_per_key(planned.join(away, DAY, "left_semi"), staff, ["employee_id"], "inner").select(*DAY, "department_id"))
    open_gaps = gaps.filter(F.col("department_id").isNotNull())

    busy = checkpointed(planned.union(away).distinct())
    # One member is asked for each busy colleague and one more for each gap.
    asks = (join_per_key(busy.withColumn("gap", F.lit(0)), staff, ["employee_id"], "inner")
            .join(open_gaps.select(*TEAM_DAY).distinct(), TEAM_DAY, "left_semi")
            .select(*TEAM_DAY, "employee_id", "gap").union(open_gaps.select(*TEAM_DAY, "employee_id", F.lit(1))))
    members = checkpointed(numbered(staff.filter(F.col("department_id").isNotNull()), ["department_id"], ["employee_id"]))
    sizes = members.groupBy("department_id").agg(F.count("*").alias("size"))
    turn = F.pmod(F.col("number") + F.pmod(F.xxhash64("work_date"), F.col("size")), F.col("size"))
    asked = (join_per_key(numbered(asks, TEAM_DAY, ["employee_id", "gap"]), sizes, ["department_id"], "inner")
             .filter(F.col("number") < F.col("size")).select(*TEAM_DAY, turn.alias("number"))
             .join(members, ["department_id", "number"]).select(*TEAM_DAY, "employee_id"))
    free = numbered(checkpointed(asked.join(busy, DAY, "left_anti")), TEAM_DAY, ["employee_id"]).withColumnRenamed("employee_id", "stand_in_id")
    filled = numbered(open_gaps, TEAM_DAY, ["employee_id"]).join(free, [*TEAM_DAY, "number"], "left").select(*DAY, "department_id", "stand_in_id")
    nobody = gaps.filter(F.col("department_id").isNull()).withColumn("stand_in_id", F.lit(None).cast("bigint"))
    return filled.unionByName(nobody)
