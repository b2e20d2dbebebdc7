"""Shift templates: the catalogue, its use by plans and admin edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.change import Change, next_ids, settle_known
from staffgrid.functions.clock import parse_break_text, parse_time_text, tod_hhmmss
from staffgrid.functions.text import cut, is_empty, utrim
from staffgrid.operators.schedules import newest_schedule_rows
from staffgrid.schema import SHIFTS

SHIFT_COLUMNS = SHIFTS.columns


def shift_catalog(shifts: DataFrame) -> DataFrame:
    """Shift templates by id with their times written as 'HH:mm:ss'."""
    return (shifts.select("shift_id", "name",
                          tod_hhmmss("start_time").alias("start_time"),
                          tod_hhmmss("end_time").alias("end_time"),
                          "break_minutes")
            .orderBy("shift_id"))


def shifts_in_use(shifts: DataFrame, schedules: DataFrame) -> DataFrame:
    """How many schedule rows and effective plans use each shift template."""
    by_rows = (schedules.filter(F.col("shift_id").isNotNull())
               .groupBy("shift_id").agg(F.count(F.lit(1)).alias("n_schedules")))
    by_plans = (newest_schedule_rows(schedules).filter(F.col("shift_id").isNotNull())
                .groupBy("shift_id").agg(F.count(F.lit(1)).alias("n_plans")))
    return (shifts.select("shift_id", "name")
            .join(by_rows, "shift_id", "left")
            .join(by_plans, "shift_id", "left")
            .select("shift_id", "name",
                    F.coalesce("n_schedules", F.lit(0)).cast("bigint").alias("n_schedules"),
                    F.coalesce("n_plans", F.lit(0)).cast("bigint").alias("n_plans")))


def _typed_form(requests: DataFrame) -> DataFrame:
    return requests.select(
        "seq", "shift_id", "shift_name",
        cut(utrim("shift_name"), 100).alias("name"),
        F.col("start_text"), F.col("end_text"), F.col("break_text"),
        parse_time_text("start_text").alias("start_time"),
        parse_time_text("end_text").alias("end_time"),
        parse_break_text("break_text").alias("break_minutes"),
    )


def _actions(admin_actions: DataFrame, action: str) -> DataFrame:
    return admin_actions.filter(F.col("action") == action)


def add_shifts(shifts: DataFrame, admin_actions: DataFrame) -> Change:
    """Validate typed shift templates and append the accepted ones.

    Outcomes: missing_field (a text null or empty after trimming), bad_format
    (a time or the break does not parse), else applied. Overnight times,
    duplicate names and negative breaks are accepted.
    """
    req = _typed_form(_actions(admin_actions, "add_shift"))
    missing = (is_empty(utrim("shift_name")) | is_empty(utrim("start_text"))
               | is_empty(utrim("end_text")) | is_empty(utrim("break_text")))
    bad = (F.col("start_time").isNull() | F.col("end_time").isNull()
           | F.col("break_minutes").isNull())
    req = req.withColumn("outcome", F.when(missing, "missing_field")
                         .when(bad, "bad_format").otherwise("applied"))
    req = req.withColumn("new_id", F.when(F.col("outcome") == "applied",
                                          next_ids(shifts, "shift_id", req)))
    added = (req.filter(F.col("outcome") == "applied")
             .select(F.col("new_id").alias("shift_id"), "name", "start_time", "end_time",
                     "break_minutes"))
    table = shifts.select(*SHIFT_COLUMNS).unionByName(added)
    outcomes = req.select("seq", "outcome", F.col("new_id").alias("shift_id"))
    return Change(table, outcomes)


def update_shifts(shifts: DataFrame, admin_actions: DataFrame) -> Change:
    """Replace all fields of existing templates; the largest valid seq wins.

    Outcomes: not_found, bad_format (a time or break null, empty or not
    parseable), applied or superseded. A blank name is stored as ''.
    """
    req = _typed_form(_actions(admin_actions, "update_shift"))
    bad = (F.col("start_time").isNull() | F.col("end_time").isNull()
           | F.col("break_minutes").isNull())
    settled = settle_known(req, shifts.select("shift_id").distinct(), "shift_id", F.when(bad, "bad_format"))
    winners = (settled.filter(F.col("outcome") == "applied")
               .select("shift_id",
                       F.coalesce("name", F.lit("")).alias("u_name"),
                       F.col("start_time").alias("u_start"),
                       F.col("end_time").alias("u_end"),
                       F.col("break_minutes").alias("u_break")))
    hit = F.col("u_start").isNotNull()
    table = (shifts.join(winners, "shift_id", "left")
             .select("shift_id",
                     F.when(hit, F.col("u_name")).otherwise(F.col("name")).alias("name"),
                     F.when(hit, F.col("u_start")).otherwise(F.col("start_time")).alias("start_time"),
                     F.when(hit, F.col("u_end")).otherwise(F.col("end_time")).alias("end_time"),
                     F.when(hit, F.col("u_break")).otherwise(F.col("break_minutes")).alias("break_minutes")))
    return Change(table, settled.select("seq", "outcome", "shift_id"))


def delete_shifts(shifts: DataFrame, admin_actions: DataFrame) -> Change:
    """Delete templates by id, even when schedules still use them."""
    req = _actions(admin_actions, "delete_shift").select("seq", "shift_id")
    settled = settle_known(req, shifts.select("shift_id").distinct(), "shift_id")
    gone = settled.filter(F.col("outcome") == "applied").select("shift_id")
    table = shifts.join(gone, "shift_id", "left_anti").select(*SHIFT_COLUMNS)
    return Change(table, settled.select("seq", "outcome", "shift_id"))
