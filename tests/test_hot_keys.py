"""Joins of requests and stored rows with one row per key: a hot key is split over tasks.

All rows are made up. A third of them share one key.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staffgrid.operators import attendance, shifts, staff
from staffgrid.schema import schema_of

ROWS = 60_000
#: Limits so low that a few thousand rows count as a hot key and nothing is broadcast.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(scope="module")
def tight(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def rows(spark, table: str, n: int = ROWS, **columns: str):
    """``n`` rows of a table's schema over several partitions; columns without an expression are null."""
    made = spark.range(0, n, 1, 12)
    return made.select(*(F.expr(columns.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in schema_of(table)))


HOT = "if(id % 3 = 0, 0, id)"


def split_joins(df) -> int:
    """How many joins of the executed plan had a hot key's rows spread over tasks."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def employees(spark):
    return rows(spark, "employees", 3_000, employee_id="id", login="concat('u', id)", role="'Employee'")


def test_registrations_of_one_login(tight):
    asked = rows(tight, "registrations", seq="id", login=f"concat('u', {HOT})", full_name="'n'", password="'p'", confirm="'p'")
    assert split_joins(staff.register_employees(employees(tight), asked, iterations=1).outcomes) >= 1


def test_resets_of_one_login(tight):
    log = rows(tight, "admin_actions", seq="id", actor_id="id", action="'reset_by_login'", login=f"concat('u', {HOT})", password_hash="'p'")
    assert split_joins(staff.reset_credentials_by_login(employees(tight), log).outcomes) >= 1


@pytest.mark.parametrize("action", ["update_shift", "delete_shift"])
def test_edits_of_one_shift(tight, action):
    log = rows(tight, "admin_actions", seq="id", actor_id="id", action=f"'{action}'", shift_id=HOT, shift_name="'n'",
               start_text="'9:00'", end_text="'17:00'", break_text="'30'")
    stored = rows(tight, "shifts", 3_000, shift_id="id", name="'s'", start_time="0", end_time="1", break_minutes="2")
    apply = {"update_shift": shifts.update_shifts, "delete_shift": shifts.delete_shifts}[action]
    assert split_joins(apply(stored, log).outcomes) >= 1


@pytest.mark.parametrize("fold", [attendance.check_in, attendance.check_out, attendance.apply_punches])
def test_copies_of_one_attendance_day(tight, fold):
    stored = rows(tight, "attendance", attendance_id=HOT, employee_id=HOT, work_date="date'2024-03-04'", status="'Absent'")
    punches = rows(tight, "punches", 3_000, seq="id", employee_id="id", ts="timestamp_ntz'2024-03-04 09:00:00'", kind="if(id % 2 = 0, 'in', 'out')")
    assert split_joins(fold(stored, punches).table) >= 1
