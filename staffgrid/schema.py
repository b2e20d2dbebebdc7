"""Declared schemas of the workforce tables and of the request logs.

Every table has a generated BIGINT key as its first column. Times of day are
INT seconds since midnight (0..86399); timestamps are zone-less wall clock
(TIMESTAMP_NTZ). The metadata here (key, required columns, text limits, id
references) drives the generic table operators, so they need no per-table code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, D, TS, SH = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                      T.TimestampNTZType(), T.ShortType())

DEPARTMENTS = TableSpec(
    "departments",
    _struct(("department_id", L), ("name", S)),
    required=("department_id", "name"),
    max_lengths={"name": 100},
)

EMPLOYEES = TableSpec(
    "employees",
    _struct(("employee_id", L), ("login", S), ("password_hash", S), ("full_name", S),
            ("role", S), ("department_id", L)),
    required=("employee_id", "login", "password_hash", "full_name", "role"),
    max_lengths={"login": 50, "password_hash": 200, "full_name": 150, "role": 20},
)

SHIFTS = TableSpec(
    "shifts",
    _struct(("shift_id", L), ("name", S), ("start_time", I), ("end_time", I),
            ("break_minutes", SH)),
    required=("shift_id", "name", "start_time", "end_time", "break_minutes"),
    max_lengths={"name": 100},
)

SCHEDULES = TableSpec(
    "schedules",
    _struct(("schedule_id", L), ("employee_id", L), ("work_date", D), ("shift_id", L),
            ("planned_start", I), ("planned_end", I), ("status", S)),
    required=("schedule_id", "employee_id", "work_date", "status"),
    max_lengths={"status": 20},
)

ATTENDANCE = TableSpec(
    "attendance",
    _struct(("attendance_id", L), ("employee_id", L), ("work_date", D), ("check_in", TS),
            ("check_out", TS), ("status", S)),
    required=("attendance_id", "employee_id", "work_date", "status"),
    max_lengths={"status": 20},
)

LEAVES = TableSpec(
    "leaves",
    _struct(("leave_id", L), ("employee_id", L), ("type", S), ("status", S),
            ("start_date", D), ("end_date", D), ("reason", S)),
    required=("leave_id", "employee_id", "type", "status", "start_date", "end_date"),
    max_lengths={"type": 20, "status": 20, "reason": 200},
)

CORE_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (DEPARTMENTS, EMPLOYEES, SHIFTS, SCHEDULES, ATTENDANCE, LEAVES)
}

# Id columns that point at another table's key: (table, column, target table).
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("employees", "department_id", "departments"),
    ("schedules", "employee_id", "employees"),
    ("schedules", "shift_id", "shifts"),
    ("attendance", "employee_id", "employees"),
    ("leaves", "employee_id", "employees"),
)

# Request logs. Each has a unique, ordered seq.
PUNCHES = _struct(("seq", L), ("employee_id", L), ("ts", TS), ("kind", S))
REGISTRATIONS = _struct(("seq", L), ("login", S), ("full_name", S), ("password", S),
                        ("confirm", S), ("department_id", L))
ADMIN_ACTIONS = _struct(("seq", L), ("actor_id", L), ("action", S), ("employee_id", L),
                        ("login", S), ("role", S), ("password_hash", S), ("leave_id", L),
                        ("shift_id", L), ("shift_name", S), ("start_text", S),
                        ("end_text", S), ("break_text", S))
LEAVE_REQUESTS = _struct(("seq", L), ("employee_id", L), ("type", S), ("start_date", D),
                         ("end_date", D), ("reason", S))
LOGIN_ATTEMPTS = _struct(("seq", L), ("login", S), ("password", S))
SCHEDULE_CHANGES = _struct(("seq", L), ("op", S), ("before", SCHEDULES.schema),
                           ("after", SCHEDULES.schema))
URL_REVIEWS = _struct(("review_id", L), ("url", S), ("quality", I))

REQUEST_LOGS: dict[str, T.StructType] = {
    "punches": PUNCHES,
    "registrations": REGISTRATIONS,
    "admin_actions": ADMIN_ACTIONS,
    "leave_requests": LEAVE_REQUESTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "schedule_changes": SCHEDULE_CHANGES,
    "url_reviews": URL_REVIEWS,
}


def schema_of(name: str) -> T.StructType:
    """Declared schema of a core table or request log."""
    if name in CORE_TABLES:
        return CORE_TABLES[name].schema
    if name in REQUEST_LOGS:
        return REQUEST_LOGS[name]
    raise KeyError(f"unknown table {name!r}")
