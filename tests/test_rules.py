"""Edge cases of the business rules, on small tables built in each test.

Logins, names and passwords in these tables are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from staffgrid.operators import attendance, daysheet, leaves, shifts, staff, tables
from staffgrid.schema import SCHEDULES
from tests.frames import at, by_key, day, frame

D = day("2024-03-04")
NO_SHIFTS = []
SHIFT_ROWS = [(1, "Day", 32400, 64800, 60), (2, "Late", 50400, 79259, 30)]


def test_day_sheet_flags(spark):
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, "Planned")])
    att = frame(spark, "attendance", [(1, 8, D, None, None, "Absent")])
    sheet = {r.employee_id: r for r in
             daysheet.day_sheet(sch, frame(spark, "shifts", NO_SHIFTS), att).collect()}
    assert (sheet[7].has_plan, sheet[7].has_attendance, sheet[7].plan_start) == (True, False, None)
    assert (sheet[8].has_plan, sheet[8].has_attendance, sheet[8].attendance_status) == (False, True, "Absent")
    emp = frame(spark, "employees", [(9, "x", "p", "X", "Employee", None)])
    view = daysheet.today_view(emp, sch, frame(spark, "shifts", NO_SHIFTS), att, D).collect()
    assert [(r.employee_id, r.has_plan, r.has_attendance) for r in view] == [(9, False, False)]


def fold(spark, stored, punches, op=attendance.apply_punches):
    change = op(frame(spark, "attendance", stored), frame(spark, "punches", punches))
    rows = sorted(change.table.collect(), key=lambda r: (r.work_date, r.attendance_id))
    return rows, {(r.employee_id, r.work_date): r.outcome for r in change.outcomes.collect()}


def hhmm(t):
    return t.strftime("%H:%M") if t else None


def clock(r):
    return hhmm(r.check_in), hhmm(r.check_out), r.status


def test_fold_in_out_in_out(spark):
    rows, _ = fold(spark, [], [(1, 7, at("2024-03-04 09:00"), "in"), (2, 7, at("2024-03-04 12:00"), "out"),
                               (3, 7, at("2024-03-04 13:00"), "in"), (4, 7, at("2024-03-04 18:00"), "out")])
    assert [clock(r) for r in rows] == [("09:00", "18:00", "Present")]


def test_fold_open_lunch(spark):
    rows, _ = fold(spark, [], [(1, 7, at("2024-03-04 09:00"), "in"), (2, 7, at("2024-03-04 12:00"), "out"),
                               (3, 7, at("2024-03-04 13:00"), "in")])
    assert [clock(r) for r in rows] == [("09:00", "12:00", "Present")]


def test_out_before_any_row_is_dropped(spark):
    punches = [(1, 7, at("2024-03-04 08:00"), "out"), (2, 7, at("2024-03-04 09:00"), "in")]
    rows, _ = fold(spark, [], punches)
    assert [clock(r) for r in rows] == [("09:00", None, "Present")]
    _, outcomes = fold(spark, [], punches, attendance.check_out)
    assert outcomes == {(7, D): "no_row"}


def test_night_shift_out_never_closes_previous_day(spark):
    rows, _ = fold(spark, [], [(1, 7, at("2024-03-04 22:00"), "in"), (2, 7, at("2024-03-05 06:00"), "out")])
    assert [(r.work_date, *clock(r)) for r in rows] == [(D, "22:00", None, "Present")]


def test_absent_row_then_out_then_in(spark):
    stored = [(40, 7, D, None, None, "Absent")]
    rows, _ = fold(spark, stored, [(1, 7, at("2024-03-04 08:00"), "out")])
    assert [clock(r) for r in rows] == [(None, "08:00", "Absent")]
    rows, _ = fold(spark, stored, [(1, 7, at("2024-03-04 08:00"), "out"), (2, 7, at("2024-03-04 09:00"), "in")])
    assert [clock(r) for r in rows] == [("09:00", "08:00", "Present")]


def test_same_instant_in_and_out_ordered_by_seq(spark):
    t = at("2024-03-04 09:00")
    rows, _ = fold(spark, [], [(1, 7, t, "in"), (2, 7, t, "out")])
    assert clock(rows[0]) == ("09:00", "09:00", "Present")
    rows, _ = fold(spark, [], [(1, 7, t, "out"), (2, 7, t, "in")])
    assert clock(rows[0]) == ("09:00", None, "Present")


def test_check_in_keeps_stored_time_and_updates_every_copy(spark):
    stored = [(40, 7, D, at("2024-03-04 08:00"), None, "present"), (41, 7, D, None, None, "Absent")]
    rows, outcomes = fold(spark, stored, [(5, 7, at("2024-03-04 09:00"), "in")], attendance.check_in)
    assert [(r.attendance_id, *clock(r)) for r in rows] == [(40, "08:00", None, "Present"),
                                                          (41, "09:00", None, "Present")]
    assert outcomes == {(7, D): "updated"}


def test_generated_ids_follow_seq(spark):
    stored = [(10, 1, D, None, None, "Absent")]
    punches = [(5, 7, at("2024-03-04 09:00"), "in"), (6, 8, at("2024-03-04 09:00"), "in"),
               (9, 9, at("2024-03-04 09:00"), "in")]
    rows, _ = fold(spark, stored, punches, attendance.check_in)
    assert sorted((r.employee_id, r.attendance_id) for r in rows if r.employee_id != 1) == \
        [(7, 11), (8, 12), (9, 15)]


def registrations(spark, rows):
    return frame(spark, "registrations", rows)


def test_registration_first_valid_login_wins(spark):
    emp = frame(spark, "employees", [(1, "boss", "x", "Boss", "Admin", None)])
    reg = registrations(spark, [(1, " Ann ", "Ann A", "pw", "pw", None), (2, "ann", "Ann B", "pw", "pw", None)])
    ch = staff.register_employees(emp, reg, iterations=2)
    out = {r.seq: r.outcome for r in ch.outcomes.collect()}
    assert out == {1: "applied", 2: "login_taken"}
    added = [r for r in ch.table.collect() if r.employee_id != 1]
    assert [(r.employee_id, r.login, r.role) for r in added] == [(2, "Ann", "Employee")]
    assert added[0].password_hash.startswith("PBKDF2$2$")


def test_registration_mismatch_lets_the_next_through(spark):
    emp = frame(spark, "employees", [(1, "boss", "x", "Boss", "Admin", None)])
    reg = registrations(spark, [(1, " Ann ", "Ann A", "pw", "PW", None), (2, "ann", "Ann B", "pw", "pw", None),
                                (3, "\t", "Name", "pw", "pw", None), (4, "BOSS ", "Other", "pw", "pw", None)])
    out = {r.seq: r.outcome for r in staff.register_employees(emp, reg, 2).outcomes.collect()}
    assert out == {1: "password_mismatch", 2: "applied", 3: "missing_field", 4: "login_taken"}


def admin_log(spark, rows):
    cols = ["seq", "actor_id", "action", "employee_id", "role", "leave_id", "shift_id", "shift_name",
            "start_text", "end_text", "break_text", "login", "password_hash"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(full, "seq long, actor_id long, action string, employee_id long, role string, "
                                     "leave_id long, shift_id long, shift_name string, start_text string, "
                                     "end_text string, break_text string, login string, password_hash string")
    return df


EMP = [(1, "root", "a", "Root", "Admin", None), (2, "ADMIN2", "b", "Second", "ADMIN", None),
       (3, "x", "c", "Ex", "Employee", None), (7, "X ", "d", "Ex Two", "Manager", None)]


def test_delete_guards(spark):
    emp = frame(spark, "employees", EMP)
    log = admin_log(spark, [{"seq": 1, "actor_id": 1, "action": "delete_employee", "employee_id": 2},
                            {"seq": 2, "actor_id": 1, "action": "delete_employee", "employee_id": 3},
                            {"seq": 3, "actor_id": 3, "action": "delete_employee", "employee_id": 3},
                            {"seq": 4, "actor_id": 1, "action": "delete_employee", "employee_id": 99}])
    ch = staff.delete_employees(emp, log)
    assert {r.seq: r.outcome for r in ch.outcomes.collect()} == \
        {1: "protected_admin", 2: "applied", 3: "protected_self", 4: "not_found"}
    assert sorted(r.employee_id for r in ch.table.collect()) == [1, 2, 7]


def test_admin_demotes_admin_but_not_self(spark):
    emp = frame(spark, "employees", EMP)
    log = admin_log(spark, [{"seq": 1, "actor_id": 1, "action": "set_role", "employee_id": 2, "role": "Employee"},
                            {"seq": 2, "actor_id": 1, "action": "set_role", "employee_id": 1, "role": "Employee"},
                            {"seq": 3, "actor_id": 1, "action": "set_role", "employee_id": 3, "role": "manager"}])
    ch = staff.set_roles(emp, log)
    assert {r.seq: r.outcome for r in ch.outcomes.collect()} == \
        {1: "applied", 2: "protected_self", 3: "invalid_role"}
    assert by_key(ch.table, "employee_id")[2]["role"] == "Employee"


def test_login_key_resolution_and_reset_by_login(spark):
    emp = frame(spark, "employees", EMP)
    att = spark.createDataFrame([(1, "  x\t"), (2, "nobody"), (3, "   ")], "seq long, login string")
    res = {r.seq: r for r in staff.resolve_accounts(att, emp).collect()}
    assert (res[1].employee_id, res[1].is_admin) == (7, False)
    assert res[2].employee_id is None and res[3].employee_id is None
    usage = {r.seq: r.n_accounts for r in staff.login_usage(att, emp).collect()}
    assert usage == {1: 2, 2: 0, 3: 0}
    log = admin_log(spark, [{"seq": 1, "actor_id": 1, "action": "reset_by_login", "login": "x",
                             "password_hash": "new"}])
    ch = staff.reset_credentials_by_login(emp, log)
    got = by_key(ch.table, "employee_id")
    assert (got[3]["password_hash"], got[7]["password_hash"], got[1]["password_hash"]) == ("new", "new", "a")
    assert [(r.outcome, r.n_changed) for r in ch.outcomes.collect()] == [("applied", 2)]


def test_shift_text_grammar(spark):
    sh = frame(spark, "shifts", [(10, "Base", 0, 3600, 0)])
    log = admin_log(spark, [
        {"seq": 5, "actor_id": 1, "action": "add_shift", "shift_name": " A ", "start_text": "9:05",
         "end_text": "23:59:59", "break_text": "-5"},
        {"seq": 6, "actor_id": 1, "action": "add_shift", "shift_name": "B", "start_text": "24:00",
         "end_text": "10:00", "break_text": "5"},
        {"seq": 7, "actor_id": 1, "action": "add_shift", "shift_name": "C", "start_text": "9",
         "end_text": "10:00", "break_text": "5"},
        {"seq": 8, "actor_id": 1, "action": "add_shift", "shift_name": "D", "start_text": "7:30:00.5",
         "end_text": "10:00", "break_text": "1.5"},
        {"seq": 9, "actor_id": 1, "action": "add_shift", "shift_name": "E", "start_text": "7:30",
         "end_text": "10:00", "break_text": "40000"},
        {"seq": 10, "actor_id": 1, "action": "add_shift", "shift_name": " ", "start_text": "7:30",
         "end_text": "10:00", "break_text": "1"}])
    ch = shifts.add_shifts(sh, log)
    assert {r.seq: r.outcome for r in ch.outcomes.collect()} == {
        5: "applied", 6: "bad_format", 7: "bad_format", 8: "bad_format", 9: "bad_format", 10: "missing_field"}
    added = by_key(ch.table, "shift_id")[11]
    assert (added["name"], added["start_time"], added["end_time"], added["break_minutes"]) == \
        ("A", 32700, 86399, -5)
    upd = admin_log(spark, [{"seq": 1, "actor_id": 1, "action": "update_shift", "shift_id": 10,
                             "shift_name": None, "start_text": "8:00", "end_text": "9:00", "break_text": "+15"}])
    ch = shifts.update_shifts(sh, upd)
    assert by_key(ch.table, "shift_id")[10] == {"shift_id": 10, "name": "", "start_time": 28800,
                                                "end_time": 32400, "break_minutes": 15}


def test_leave_submission_rules(spark):
    lv = frame(spark, "leaves", [(3, 7, "Sick", "Pending", D, D, None)])
    req = spark.createDataFrame(
        [(1, 7, "Vacation", D, D, "   "), (2, 7, "Sick", day("2024-03-05"), D, None),
         (3, 7, " Personal ", D, day("2024-03-06"), "x" * 250), (4, 7, "vacation", D, D, None),
         (5, 7, None, D, D, None)],
        "seq long, employee_id long, type string, start_date date, end_date date, reason string")
    ch = leaves.submit_leaves(lv, req)
    assert {r.seq: r.outcome for r in ch.outcomes.collect()} == {
        1: "applied", 2: "bad_range", 3: "applied", 4: "invalid_type", 5: "missing_field"}
    got = by_key(ch.table, "leave_id")
    assert got[4]["reason"] == "" and got[4]["status"] == "Pending"
    assert got[6]["type"] == "Personal" and got[6]["reason"] == "x" * 200


def test_pending_queue_drops_deleted_employees(spark):
    emp = frame(spark, "employees", EMP)
    lv = frame(spark, "leaves", [(1, 3, "Sick", "Pending", D, D, None), (2, 55, "Sick", "Pending", D, D, None),
                                 (3, 3, "Sick", "pending", D, D, None)])
    assert [r.leave_id for r in leaves.pending_leaves(lv, emp).collect()] == [1]
    assert sorted(r.leave_id for r in leaves.leave_history(lv).collect()) == [1, 2, 3]
    log = admin_log(spark, [{"seq": 1, "actor_id": 1, "action": "approve_leave", "leave_id": 1},
                            {"seq": 2, "actor_id": 1, "action": "reject_leave", "leave_id": 1},
                            {"seq": 3, "actor_id": 1, "action": "approve_leave", "leave_id": 2},
                            {"seq": 4, "actor_id": 1, "action": "approve_leave", "leave_id": 9}])
    ch = leaves.decide_leaves(lv, emp, log)
    assert {r.seq: r.outcome for r in ch.outcomes.collect()} == \
        {1: "superseded", 2: "applied", 3: "not_pending", 4: "not_found"}
    assert by_key(ch.table, "leave_id")[1]["status"] == "Rejected"


def changes(spark, rows):
    return spark.createDataFrame(rows, "seq long, op string, before struct<schedule_id:bigint,employee_id:bigint,"
                                       "work_date:date,shift_id:bigint,planned_start:int,planned_end:int,"
                                       "status:string>, after struct<schedule_id:bigint,employee_id:bigint,"
                                       "work_date:date,shift_id:bigint,planned_start:int,planned_end:int,"
                                       "status:string>")


def test_optimistic_update_compares_nulls_exactly(spark):
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, "Planned"), (2, 8, D, None, None, None, "")])
    chg = changes(spark, [
        (1, "update", (1, 7, D, None, None, None, "Planned"), (1, 7, D, 1, None, None, "Confirmed")),
        (2, "update", (2, 8, D, None, None, None, None), (2, 8, D, 1, None, None, "Confirmed")),
        (3, "update", (1, 7, D, None, None, None, "Planned"), (1, 7, D, 2, None, None, "Late"))])
    ch = tables.update_if_unchanged(sch, chg, SCHEDULES)
    assert {r.seq: r.outcome for r in ch.outcomes.collect()} == {1: "applied", 2: "conflict", 3: "conflict"}
    got = by_key(ch.table, "schedule_id")
    assert (got[1]["status"], got[2]["status"]) == ("Confirmed", "")


def test_changeset_is_all_or_nothing(spark):
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, "Planned"), (2, 8, D, None, None, None, "P")])
    good = (1, "update", (1, 7, D, None, None, None, "Planned"), (1, 7, D, 1, None, None, "Confirmed"))
    stale = (2, "delete", (2, 8, D, None, None, None, "Stale"), None)
    insert = (3, "insert", None, (None, 9, D, 1, None, None, "Planned"))
    ch, report = tables.apply_changeset(sch, changes(spark, [good, stale, insert]), SCHEDULES)
    assert sorted(r.schedule_id for r in ch.table.collect()) == [1, 2]
    assert by_key(ch.table, "schedule_id")[1]["status"] == "Planned"
    assert report.first()["applied_rows"] == 0
    ch, report = tables.apply_changeset(sch, changes(spark, [good, insert]), SCHEDULES)
    assert sorted(r.schedule_id for r in ch.table.collect()) == [1, 2, 3]
    assert (report.first()["applied_rows"], report.first()["committed"]) == (2, True)


def test_diff_then_merge_gives_after(spark):
    before = frame(spark, "schedules", [(1, 7, D, None, None, None, "A"), (2, 8, D, 1, None, None, None),
                                        (3, 9, D, 1, 3600, None, "C")])
    after = frame(spark, "schedules", [(1, 7, D, None, None, None, "A"), (2, 8, D, 1, None, None, "B"),
                                       (4, 9, D, None, None, None, None)])
    diff = tables.diff_snapshots(before, after, SCHEDULES)
    assert {r.schedule_id: r.change for r in diff.collect()} == {2: "modified", 3: "deleted", 4: "added"}
    incoming = diff.filter(F.col("change") != "deleted").select(
        F.col("schedule_id").alias("seq"), F.col("after_row").alias("row"))
    deleted = diff.filter(F.col("change") == "deleted").select("schedule_id")
    rebuilt = tables.merge_snapshot(before, incoming, SCHEDULES).join(deleted, "schedule_id", "left_anti")
    assert sorted(rebuilt.collect()) == sorted(after.collect())


def test_check_constraints_rules(spark):
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, None), (1, 7, D, None, None, None, "x" * 21),
                                     (2, 7, D, None, None, None, "ok")])
    got = {(r.row_id, r.column_name, r.rule) for r in tables.check_constraints(sch, SCHEDULES).collect()}
    assert got == {(1, "schedule_id", "duplicate_key"), (1, "status", "null_required"),
                   (1, "status", "too_long")}


def test_day_sheet_for_requested_keys(spark):
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, "Planned")])
    att = frame(spark, "attendance", [(1, 8, D, None, None, "Absent")])
    keys = spark.createDataFrame([(7, D), (9, D)], "employee_id long, work_date date")
    sheet = {r.employee_id: (r.has_plan, r.has_attendance) for r in
             daysheet.day_sheet(sch, frame(spark, "shifts", NO_SHIFTS), att, keys).collect()}
    assert sheet == {7: (True, False), 9: (False, False)}


def test_leave_history_for_some_employees(spark):
    lv = frame(spark, "leaves", [(1, 3, "Sick", "Approved", D, D, None),
                                 (2, 3, "Sick", "Pending", day("2024-03-09"), day("2024-03-09"), None),
                                 (3, 4, "Sick", "Pending", D, D, None)])
    ids = spark.createDataFrame([(3,)], "employee_id long")
    assert [r.leave_id for r in leaves.leave_history(lv, ids).collect()] == [2, 1]


def test_changesets_across_tables_are_all_or_nothing(spark):
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, "Planned")])
    dep = frame(spark, "departments", [(1, "Ops")])
    dep_changes = spark.createDataFrame(
        [(1, "update", (1, "Wrong"), (1, "Operations"))],
        "seq long, op string, before struct<department_id:bigint,name:string>, "
        "after struct<department_id:bigint,name:string>")
    sch_changes = changes(spark, [(1, "update", (1, 7, D, None, None, None, "Planned"),
                                   (1, 7, D, 1, None, None, "Confirmed"))])
    result, committed = tables.apply_changesets({"schedules": sch, "departments": dep},
                                                {"schedules": sch_changes, "departments": dep_changes})
    assert not committed
    assert by_key(result["schedules"].table, "schedule_id")[1]["status"] == "Planned"
    assert [r.outcome for r in result["schedules"].outcomes.collect()] == ["rolled_back"]


def test_changeset_checks_only_the_rows_it_writes(spark):
    # The stored row 2 already breaks a rule (null status), but the batch leaves it alone.
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, "Planned"), (2, 8, D, None, None, None, None)])
    good = (1, "update", (1, 7, D, None, None, None, "Planned"), (1, 7, D, 1, None, None, "Confirmed"))
    ch, report = tables.apply_changeset(sch, changes(spark, [good]), SCHEDULES)
    assert report.first()["committed"] is True
    assert by_key(ch.table, "schedule_id")[1]["status"] == "Confirmed"
    bad = (2, "insert", None, (None, 9, D, None, None, None, None))
    ch, report = tables.apply_changeset(sch, changes(spark, [good, bad]), SCHEDULES)
    assert report.first()["committed"] is False and report.first()["applied_rows"] == 0
    assert sorted(ch.table.collect()) == sorted(sch.collect())


def test_a_delete_whose_original_was_just_updated_is_a_conflict(spark):
    sch = frame(spark, "schedules", [(1, 7, D, None, None, None, "Planned"), (2, 8, D, None, None, None, "Planned")])
    old, other = (1, 7, D, None, None, None, "Planned"), (2, 8, D, None, None, None, "Planned")
    log = [(1, "delete", old, None), (2, "update", old, (1, 7, D, 1, None, None, "Confirmed")), (3, "delete", other, None),
           (4, "insert", None, (None, 9, D, None, None, None, "New"))]
    change = tables.apply_in_passes(sch, changes(spark, log), SCHEDULES)
    assert {r.seq: (r.outcome, r.schedule_id) for r in change.outcomes.collect()} == {
        1: ("conflict", 1), 2: ("applied", 1), 3: ("applied", 2), 4: ("applied", 3)}
    assert {r.schedule_id: r.status for r in change.table.collect()} == {1: "Confirmed", 3: "New"}
