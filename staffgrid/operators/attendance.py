"""Attendance: daily records, and folding the punch log into them.

A punch is one check-in or check-out click with an event time ``ts`` and an
arrival ``seq``. Per employee-day (the calendar date of ``ts``) the fold needs
only the first check-in and the last check-out in ``(ts, seq)`` order: both are
``min``/``max`` of a struct, so the punch log, the largest table, is reduced
by partial aggregation before its one shuffle, and a single very busy
account (a shared front-desk terminal) is combined map-side. Repeated
deliveries of a seq are identical rows and ``min``/``max`` are idempotent, so
they count once without a separate de-duplication shuffle.

Every fold returns the whole new attendance table: rows of untouched days are
copied unchanged, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.change import Change, next_ids
from staffgrid.functions.clock import ts_hhmm
from staffgrid.schema import ATTENDANCE
from staffgrid.skew import join_per_key
from staffgrid.workspace import checkpointed

DAY = ["employee_id", "work_date"]
ATTENDANCE_COLUMNS = ATTENDANCE.columns
PUNCH_KINDS = ("in", "out")


def usable_punches(punches: DataFrame, kinds: tuple[str, ...] = PUNCH_KINDS) -> DataFrame:
    """Punches with an employee, a time and a kind exactly among ``kinds``."""
    return (punches.filter(F.col("employee_id").isNotNull() & F.col("ts").isNotNull()
                           & F.col("kind").isin(*kinds))
            .withColumn("work_date", F.to_date("ts")))


def _stamp() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def punch_days(used: DataFrame) -> DataFrame:
    """Per employee-day: ``first_in`` and ``last_out`` as (ts, seq) structs.

    ``min_seq`` is the day's smallest seq, from which new rows' ids are
    numbered. This aggregate is all the folds need from the punch log, so a
    job may compute it once and reuse it.
    """
    is_in = F.col("kind") == "in"
    return used.groupBy(*DAY).agg(
        F.min(F.when(is_in, _stamp())).alias("first_in"),
        F.max(F.when(~is_in, _stamp())).alias("last_out"),
        F.min("seq").alias("min_seq"))


def check_in(attendance: DataFrame, punches: DataFrame) -> Change:
    """Apply check-in punches: fill or create each day's record, mark it Present.

    Every stored row of a day with a check-in keeps a non-null check_in or
    takes the first punch's time; its status becomes Present and check_out is
    untouched. A day without rows gets one, with id ``H + 1 + seq - m`` from
    the first punch's seq. Outcomes: one per employee-day with a punch,
    'updated' or 'inserted'.
    """
    return check_in_days(attendance, punch_days(usable_punches(punches, ("in",))))


def with_stored(days: DataFrame, attendance: DataFrame) -> DataFrame:
    """``days`` with ``stored``: whether attendance holds a record of that employee-day.

    Kept once, since both the new rows and the outcomes of a fold come from it.
    """
    held = attendance.select(*DAY).distinct().withColumn("stored", F.lit(True))
    return checkpointed(join_per_key(days, held, DAY).withColumn("stored", F.col("stored").isNotNull()))


def check_in_days(attendance: DataFrame, days: DataFrame) -> Change:
    """:func:`check_in` from the per-day aggregate of the in-punches.

    Stored rows meet their day's punches in a left join, whose skewed
    partitions adaptive execution can split (a day may hold a huge group of
    identical copies); days without a stored row come from :func:`with_stored`.
    """
    days = with_stored(days.select(*DAY, "first_in", "min_seq"), attendance)
    hit = F.col("first_in").isNotNull()
    kept = join_per_key(attendance, days.select(*DAY, "first_in"), DAY).select(
        "attendance_id", *DAY,
        F.coalesce("check_in", "first_in.ts").alias("check_in"), "check_out",
        F.when(hit, F.lit("Present")).otherwise(F.col("status")).alias("status"))
    new_id = next_ids(attendance, "attendance_id", days, seq="min_seq", row_seq="first_in.seq")
    added = (days.filter(~F.col("stored") & hit)
             .select(new_id.alias("attendance_id"), *DAY, F.col("first_in.ts").alias("check_in"),
                     F.lit(None).cast("timestamp_ntz").alias("check_out"),
                     F.lit("Present").alias("status")))
    outcomes = days.select(*DAY, F.when(F.col("stored"), "updated").otherwise("inserted").alias("outcome"))
    return Change(kept.unionByName(added).select(*ATTENDANCE_COLUMNS), outcomes)


def check_out(attendance: DataFrame, punches: DataFrame) -> Change:
    """Apply check-out punches: the day's last check-out overwrites its rows.

    A day without a record changes nothing (outcome 'no_row'), so a check-out
    after midnight never closes the previous day's record.
    """
    return check_out_days(attendance, punch_days(usable_punches(punches, ("out",))))


def check_out_days(attendance: DataFrame, days: DataFrame) -> Change:
    """:func:`check_out` from the per-day aggregate of the out-punches."""
    days = days.select(*DAY, "last_out")
    table = (join_per_key(attendance, days, DAY)
             .withColumn("check_out", F.when(F.col("last_out").isNotNull(), F.col("last_out.ts"))
                         .otherwise(F.col("check_out")))
             .select(*ATTENDANCE_COLUMNS))
    outcomes = with_stored(days.select(*DAY), attendance).select(
        *DAY, F.when(F.col("stored"), "updated").otherwise("no_row").alias("outcome"))
    return Change(table, outcomes)


def fold_day(stored: bool | Column, first_in: Column, last_out: Column,
             check_in_col: Column, check_out_col: Column, status_col: Column) -> list[Column]:
    """The per-day rule shared by the batch fold and the stream.

    With a stored row: check_in keeps a stored value, else the first in;
    check_out becomes the last out if any, else stays; status becomes Present
    when there is an in. Without one: check_in is the first in, check_out the
    last out only if it comes after that in, status Present.
    """
    stored = F.lit(stored) if isinstance(stored, bool) else stored
    has_in = first_in.isNotNull()
    has_out = last_out.isNotNull()
    return [
        F.when(stored, F.coalesce(check_in_col, first_in["ts"])).otherwise(first_in["ts"])
        .alias("check_in"),
        F.when(stored, F.when(has_out, last_out["ts"]).otherwise(check_out_col))
        .otherwise(F.when(has_out & (last_out > first_in), last_out["ts"])).alias("check_out"),
        F.when(has_in, F.lit("Present")).otherwise(status_col).alias("status"),
    ]


def apply_punches(attendance: DataFrame, punches: DataFrame) -> Change:
    """Fold the whole mixed in/out log into attendance, as if clicked in order.

    Per day: I is the first in and O the last out in (ts, seq) order. A bare
    min(in)/max(out) would keep an out made before the day's row existed; the
    rule in :func:`fold_day` does not. Days with neither a stored row nor an
    in add nothing. Outcomes: one per employee-day with a usable punch:
    'updated', 'inserted' or 'no_row'.
    """
    return fold_punch_days(attendance, punch_days(usable_punches(punches)))


def fold_punch_days(attendance: DataFrame, days: DataFrame) -> Change:
    """:func:`apply_punches` from the per-day aggregate of the punch log.

    As in :func:`check_in_days`: a left join for the stored rows, and
    :func:`with_stored` to find the days that need a new row, so no full outer
    join (which adaptive execution cannot split) is needed.
    """
    days = with_stored(days.select(*DAY, "first_in", "last_out", "min_seq"), attendance)
    kept = join_per_key(attendance, days.select(*DAY, "first_in", "last_out"), DAY).select(
        "attendance_id", *DAY,
        *fold_day(True, F.col("first_in"), F.col("last_out"),
                  F.col("check_in"), F.col("check_out"), F.col("status")))
    new_id = next_ids(attendance, "attendance_id", days, seq="min_seq", row_seq="first_in.seq")
    added = (days.filter(~F.col("stored") & F.col("first_in").isNotNull())
             .select(new_id.alias("attendance_id"), *DAY,
                     *fold_day(False, F.col("first_in"), F.col("last_out"),
                               F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz"),
                               F.lit(None).cast("string"))))
    outcomes = days.select(
        *DAY, F.when(F.col("stored"), "updated").when(F.col("first_in").isNotNull(), "inserted")
        .otherwise("no_row").alias("outcome"))
    return Change(kept.unionByName(added).select(*ATTENDANCE_COLUMNS), outcomes)


def validate_punches(punches: DataFrame, employees: DataFrame) -> DataFrame:
    """Punch rows that cannot be applied, once per seq, with the first failed rule.

    Rules in order: null_employee, null_ts, bad_kind (kind not exactly 'in' or
    'out'), unknown_employee (no such account, deleted ones included).
    """
    known = employees.select(F.col("employee_id").alias("_known"))
    checked = punches.join(known, punches["employee_id"] == known["_known"], "left")
    reason = (F.when(F.col("employee_id").isNull(), "null_employee")
              .when(F.col("ts").isNull(), "null_ts")
              .when(~F.coalesce(F.col("kind").isin(*PUNCH_KINDS), F.lit(False)), "bad_kind")
              .when(F.col("_known").isNull(), "unknown_employee"))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("seq", "employee_id", "ts", "kind", "reason")
            .dropDuplicates(["seq"]))


def daily_attendance(attendance: DataFrame) -> DataFrame:
    """One record per employee-day: the lowest attendance_id, clock times as 'HH:mm'."""
    first = F.min(F.struct("attendance_id", "check_in", "check_out", "status"))
    return (attendance.groupBy(*DAY).agg(first.alias("r"))
            .select(*DAY, ts_hhmm("r.check_in").alias("check_in"),
                    ts_hhmm("r.check_out").alias("check_out"), F.col("r.status").alias("status")))


def open_check_ins(attendance: DataFrame) -> DataFrame:
    """Records with a check-in but no check-out, once per attendance_id."""
    return (attendance.filter(F.col("check_in").isNotNull() & F.col("check_out").isNull())
            .select("attendance_id", "employee_id", "work_date", "check_in", "status")
            .dropDuplicates(["attendance_id"]))


def duplicate_attendance_days(attendance: DataFrame) -> DataFrame:
    """Employee-days with two or more distinct records, and the one daily views keep."""
    return (attendance.groupBy(*DAY)
            .agg(F.count_distinct("attendance_id").alias("n_rows"),
                 F.min("attendance_id").alias("kept_id"))
            .filter(F.col("n_rows") >= 2)
            .select(*DAY, F.col("n_rows").cast("bigint"), "kept_id"))


def approx_daily_headcount(punches: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct employees with a check-in, per date of the punch.

    HyperLogLog++ sketches are merged across partitions, so the cost does not
    depend on how many punches one account makes.
    """
    used = usable_punches(punches, ("in",))
    return (used.groupBy("work_date")
            .agg(F.approx_count_distinct("employee_id", relative_error).alias("approx_employees"))
            .select("work_date", F.col("approx_employees").cast("bigint")))
