"""Leave requests: the approval queue, history, submissions and decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.change import Change, next_ids, settle_latest
from staffgrid.functions.text import cut, is_empty, utrim
from staffgrid.schema import LEAVES

LEAVE_COLUMNS = LEAVES.columns
LEAVE_TYPES = ("Vacation", "Sick", "Personal")


def pending_queue(leaves: DataFrame, employees: DataFrame) -> DataFrame:
    """Leaves with status exactly 'Pending' whose employee still exists, unsorted."""
    staff = employees.select("employee_id", "full_name", "department_id")
    return leaves.filter(F.col("status") == "Pending").join(staff, "employee_id", "inner")


def pending_leaves(leaves: DataFrame, employees: DataFrame) -> DataFrame:
    """The approval queue, earliest start first, then by leave id."""
    return (pending_queue(leaves, employees)
            .select("leave_id", "full_name", "type", "start_date", "end_date", "reason")
            .orderBy("start_date", "leave_id"))


def pending_leave_count(queue: DataFrame) -> DataFrame:
    """Rows of the approval queue, counted after the employee join."""
    return queue.agg(F.count(F.lit(1)).alias("n"))


def pending_leaves_by_department(leaves: DataFrame, employees: DataFrame,
                                 departments: DataFrame) -> DataFrame:
    """Size and earliest start of the approval queue per department id."""
    per_dept = (pending_queue(leaves, employees).groupBy("department_id")
                .agg(F.count(F.lit(1)).alias("n_pending"),
                     F.min("start_date").alias("first_start")))
    names = departments.select("department_id", F.col("name").alias("department"))
    return (per_dept.join(names, "department_id", "left")
            .select("department_id", F.coalesce("department", F.lit("")).alias("department"),
                    F.col("n_pending").cast("bigint"), "first_start"))


def leave_history(leaves: DataFrame, employee_ids: DataFrame | None = None) -> DataFrame:
    """Every leave request in any status: by employee, latest start first.

    ``employee_ids`` (one column ``employee_id``) limits the history to those
    employees with a semi join, for an employee's own view.
    """
    if employee_ids is not None:
        leaves = leaves.join(employee_ids.select("employee_id"), "employee_id", "left_semi")
    return (leaves.select("employee_id", "leave_id", "type", "status", "start_date",
                          "end_date", "reason")
            .orderBy("employee_id", F.desc("start_date"), "leave_id"))


def validate_leave_requests(requests: DataFrame) -> DataFrame:
    """Outcome and normalised Pending row for each leave request.

    Outcomes in order: missing_field (type null or empty after trimming, or a
    date null), bad_range (start after end), invalid_type (not exactly
    Vacation, Sick or Personal), applied. Reasons are trimmed and cut to 200;
    null stays null and blank becomes ''. Employee ids and overlaps are not
    checked. Row-local, so it also runs unchanged on a stream.
    """
    typ = utrim("type")
    outcome = (F.when(is_empty(typ) | F.col("start_date").isNull() | F.col("end_date").isNull(),
                      "missing_field")
               .when(F.col("start_date") > F.col("end_date"), "bad_range")
               .when(~typ.isin(*LEAVE_TYPES), "invalid_type")
               .otherwise("applied"))
    ok = F.col("outcome") == "applied"
    return (requests.withColumn("outcome", outcome)
            .select("seq", "outcome",
                    F.when(ok, F.col("employee_id")).alias("employee_id"),
                    F.when(ok, typ).alias("type"),
                    F.when(ok, F.col("start_date")).alias("start_date"),
                    F.when(ok, F.col("end_date")).alias("end_date"),
                    F.when(ok, F.lit("Pending")).alias("status"),
                    F.when(ok, cut(utrim("reason"), 200)).alias("reason")))


def submit_leaves(leaves: DataFrame, leave_requests: DataFrame) -> Change:
    """Validate new leave requests and append the accepted ones as Pending."""
    checked = validate_leave_requests(leave_requests)
    checked = checked.withColumn(
        "leave_id", F.when(F.col("outcome") == "applied",
                           next_ids(leaves, "leave_id", leave_requests)))
    added = checked.filter(F.col("outcome") == "applied").select(*LEAVE_COLUMNS)
    table = leaves.select(*LEAVE_COLUMNS).unionByName(added)
    return Change(table, checked.select("seq", "outcome", "leave_id"))


DECISIONS = {"approve_leave": "Approved", "reject_leave": "Rejected"}


def decide_leaves(leaves: DataFrame, employees: DataFrame, admin_actions: DataFrame) -> Change:
    """Approve or reject queued requests; the largest valid seq per leave wins.

    Eligibility reads the input snapshot: not_found when the leave does not
    exist, not_pending when it is not in the approval queue.
    """
    decision = F.when(F.col("action") == "approve_leave", "Approved").otherwise("Rejected")
    req = (admin_actions.filter(F.col("action").isin(*DECISIONS))
           .select("seq", "leave_id", decision.alias("decision")))
    known = leaves.select(F.col("leave_id").alias("_known"))
    queued = pending_queue(leaves, employees).select(F.col("leave_id").alias("_queued"))
    req = (req.join(known, req["leave_id"] == known["_known"], "left")
           .join(queued, req["leave_id"] == queued["_queued"], "left"))
    verdict = (F.when(F.col("_known").isNull(), "not_found")
               .when(F.col("_queued").isNull(), "not_pending").otherwise("valid"))
    settled = settle_latest(req.withColumn("verdict", verdict), "leave_id")
    applied = (settled.filter(F.col("outcome") == "applied")
               .select("leave_id", F.col("decision").alias("_decision")))
    table = (leaves.join(applied, "leave_id", "left")
             .withColumn("status", F.coalesce("_decision", "status"))
             .select(*LEAVE_COLUMNS))
    return Change(table, settled.select("seq", "outcome", "leave_id"))


def leave_days(leaves: DataFrame, first: Column, last: Column) -> DataFrame:
    """The (employee_id, work_date) that approved leave covers from ``first`` to ``last``, once each."""
    begin, end = F.greatest("start_date", first), F.least("end_date", last)
    return (leaves.filter((F.col("status") == "Approved") & (F.col("start_date") <= F.col("end_date")) & (begin <= end))
            .select("employee_id", F.explode(F.sequence(begin, end)).alias("work_date")).distinct())


def _overlapping(queue: DataFrame, leaves: DataFrame) -> DataFrame:
    """How many other pending or approved leaves of its employee each queued leave overlaps.

    Leaves that began by its last day, less those that ended before its first.
    Both are running totals over an employee's dates, so leaves never meet in pairs.
    """
    active = leaves.filter(F.col("status").isin("Pending", "Approved") & (F.col("start_date") <= F.col("end_date")))
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    event = lambda rows, day, begun, ended: rows.select("employee_id", F.col(day).alias("day"), begun.alias("begun"), ended.alias("ended"))
    events = (event(active, "start_date", one, zero).union(event(active, "end_date", zero, one))
              .union(event(queue, "start_date", zero, zero)).union(event(queue, "end_date", zero, zero)))
    so_far = Window.partitionBy("employee_id").orderBy("day")
    totals = (events.groupBy("employee_id", "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
              .select(F.col("employee_id").alias("of"), "day", F.sum("begun").over(so_far).alias("begun"),
                      (F.sum("ended").over(so_far) - F.col("ended")).alias("over")))
    at = lambda day: F.col("employee_id").eqNullSafe(F.col("of")) & F.col(day).eqNullSafe(F.col("day"))
    return (queue.join(totals.drop("over"), at("end_date")).drop("of", "day")
            .join(totals.drop("begun"), at("start_date"))
            .select("leave_id", (F.col("begun") - F.col("over") - 1).alias("overlapping_leaves")))


def leave_impact(leaves: DataFrame, employees: DataFrame, schedules: DataFrame) -> DataFrame:
    """What granting each queued leave would cost: leave_id, employee_id, planned_days, overlapping_leaves, peak_away.

    ``planned_days`` counts the leave's days with a schedule row of any status,
    ``overlapping_leaves`` the employee's other pending or approved leaves that
    share a day with it, and ``peak_away`` the most colleagues of the
    department on approved leave on one of its days. A department's absences
    are counted per day first, so colleagues never meet in pairs.
    """
    queue = pending_queue(leaves, employees).select("leave_id", "employee_id", "department_id", "start_date", "end_date")
    covering = queue.filter(F.col("start_date") <= F.col("end_date"))
    days = covering.select("leave_id", "employee_id", "department_id",
                           F.explode(F.sequence("start_date", "end_date")).alias("work_date"))
    span = covering.agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
    away = leave_days(leaves, span.select("first").scalar(), span.select("last").scalar())
    by_department = (away.join(employees.filter(F.col("department_id").isNotNull()).select("employee_id", "department_id"), "employee_id")
                     .groupBy("department_id", "work_date").agg(F.count("*").alias("n_away")))
    own = away.withColumn("self", F.lit(1))
    planned = schedules.select("employee_id", "work_date").distinct().withColumn("planned", F.lit(1))
    # The queue and those few of its days that are planned or that others miss too.
    per_leave = (days.join(planned, ["employee_id", "work_date"], "left").join(own, ["employee_id", "work_date"], "left")
                 .join(by_department, ["department_id", "work_date"], "left")
                 .groupBy("leave_id").agg(F.count("planned").alias("planned_days"),
                                          F.max(F.coalesce("n_away", F.lit(0)) - F.when(F.col("n_away").isNotNull(), F.coalesce("self", F.lit(0)))
                                                .otherwise(0)).alias("peak_away")))
    none = F.lit(0).cast("bigint")
    return (queue.select("leave_id", "employee_id").join(per_leave, "leave_id", "left").join(_overlapping(covering, leaves), "leave_id", "left")
            .select("leave_id", "employee_id", F.coalesce("planned_days", none).alias("planned_days"),
                    F.coalesce("overlapping_leaves", none).alias("overlapping_leaves"), F.coalesce("peak_away", none).alias("peak_away")))
