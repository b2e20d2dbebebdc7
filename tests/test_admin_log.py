"""The admin-log replay equals a plain step-by-step replay.

Accounts and credential values here are made up for the test.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from staffgrid.operators import leaves, shifts, staff
from staffgrid.operators.admin_log import process_admin_actions
from staffgrid.sources.tables import load
from tests.conftest import data_dir
from tests.frames import by_key, day, frame
from tests.test_rules import EMP, admin_log

D = day("2024-03-04")
LEAVES = [(1, 3, "Sick", "Pending", D, D, None), (2, 7, "Sick", "Pending", D, D, None),
          (3, 3, "Sick", "Approved", D, D, None), (4, 99, "Sick", "Pending", D, D, None)]
SHIFTS = [(10, "Day", 32400, 64800, 60), (11, "Late", 50400, 79200, 30)]
FORM = {"start_text": "8:00", "end_text": "9:00", "break_text": "0"}


def step_by_step(log: list[dict]) -> tuple[dict, dict, dict, dict]:
    """Outcomes by seq, then accounts (role, credential), leave states and shift names left at the end."""
    staff = {e[0]: {"key": e[1].rstrip().lower(), "role": e[4], "hash": e[2]} for e in EMP}
    leaves, shifts = {x[0]: list(x) for x in LEAVES}, {s[0]: s[1] for s in SHIFTS}
    decidable = {k for k, x in leaves.items() if x[3] == "Pending"}
    first_add = min((a["seq"] for a in log if a["action"] == "add_shift"), default=0)
    out, last = {}, {}

    def applied(a, target):
        if target in last:
            out[last[target]] = "superseded"
        last[target] = a["seq"]
        return "applied"

    for a in sorted(log, key=lambda a: a["seq"]):
        kind, who, shift = a["action"], a.get("employee_id"), a.get("shift_id")
        account = staff.get(who)
        if kind in ("delete_employee", "set_role", "reset_credential"):
            if not account:
                verdict = "not_found"
            elif kind == "set_role" and a["role"] not in ("Admin", "Manager", "Employee"):
                verdict = "invalid_role"
            elif kind != "set_role" and account["role"].lower() == "admin":
                verdict = "protected_admin"
            elif kind != "reset_credential" and who == a["actor_id"]:
                verdict = "protected_self"
            else:
                verdict = applied(a, (kind, who))
                if kind == "delete_employee":
                    del staff[who]
                elif kind == "set_role":
                    account["role"] = a["role"]
                else:
                    account["hash"] = a["password_hash"]
        elif kind == "reset_by_login":
            holders = [s for s in staff.values() if s["key"] == a["login"]]
            verdict = applied(a, (kind, a["login"])) if holders else "not_found"
            for s in holders:
                s["hash"] = a["password_hash"]
        elif kind in ("approve_leave", "reject_leave"):
            leave = leaves.get(a["leave_id"])
            if not leave:
                verdict = "not_found"
            elif a["leave_id"] not in decidable or leave[1] not in staff:
                verdict = "not_pending"
            else:
                verdict = applied(a, ("leave", a["leave_id"]))
                leave[3] = "Approved" if kind == "approve_leave" else "Rejected"
        elif kind == "add_shift":
            verdict = "applied"
            shifts[max(s[0] for s in SHIFTS) + 1 + a["seq"] - first_add] = a["shift_name"]
        elif kind in ("update_shift", "delete_shift"):
            if shift not in shifts:
                verdict = "not_found"
            elif kind == "update_shift":
                verdict = "bad_format" if a["start_text"] == "late" else applied(a, (kind, shift))
                if verdict == "applied":
                    shifts[shift] = a["shift_name"]
            else:
                verdict = "applied"
                del shifts[shift]
        else:
            verdict = "unknown_action"
        out[a["seq"]] = verdict
    return (out, {k: (s["role"], s["hash"]) for k, s in staff.items()}, {k: x[3] for k, x in leaves.items()}, shifts)


def replayed(spark, log: list[dict], span: int = 5) -> tuple[dict, dict, dict, dict]:
    r = process_admin_actions(frame(spark, "employees", EMP), frame(spark, "leaves", LEAVES),
                              frame(spark, "shifts", SHIFTS), admin_log(spark, log), span=span)
    outcomes = r.outcomes.collect()
    assert len(outcomes) == len(log)
    return ({o.seq: o.outcome for o in outcomes},
            {k: (e["role"], e["password_hash"]) for k, e in by_key(r.employees, "employee_id").items()},
            {k: x["status"] for k, x in by_key(r.leaves, "leave_id").items()},
            {k: s["name"] for k, s in by_key(r.shifts, "shift_id").items()})


def numbered(*actions: dict) -> list[dict]:
    return [{"seq": i, "actor_id": 1, **a} for i, a in enumerate(actions, 1)]


def test_refused_actions_supersede_nothing(spark):
    log = numbered({"action": "approve_leave", "leave_id": 1},
                   {"action": "delete_employee", "employee_id": 3},
                   {"action": "reject_leave", "leave_id": 1},
                   {"action": "set_role", "employee_id": 7, "role": "Admin"},
                   {"action": "delete_employee", "employee_id": 7},
                   {"action": "delete_employee", "employee_id": 3},
                   {"action": "reset_by_login", "login": "x", "password_hash": "new"},
                   {"action": "launch_rockets"})
    out, staff, leaves, _ = replayed(spark, log)
    assert out == {1: "applied", 2: "applied", 3: "not_pending", 4: "applied", 5: "protected_admin",
                   6: "not_found", 7: "applied", 8: "unknown_action"}
    assert 3 not in staff and staff[7] == ("Admin", "new") and leaves[1] == "Approved"


def test_reset_by_login_after_its_only_holder_is_gone(spark):
    log = numbered({"action": "delete_employee", "employee_id": 3}, {"action": "delete_employee", "employee_id": 7},
                   {"action": "reset_by_login", "login": "x", "password_hash": "new"})
    assert replayed(spark, log)[0][3] == "not_found"


def test_shift_added_earlier_in_the_log(spark):
    log = numbered({"action": "update_shift", "shift_id": 12, "shift_name": "Too soon", **FORM},
                   {"action": "add_shift", "shift_name": "New", **FORM},
                   {"action": "update_shift", "shift_id": 12, "shift_name": "Newer", **FORM},
                   {"action": "delete_shift", "shift_id": 10}, {"action": "delete_shift", "shift_id": 10})
    out, _, _, shifts = replayed(spark, log)
    assert out == {1: "not_found", 2: "applied", 3: "applied", 4: "applied", 5: "not_found"}
    assert shifts == {11: "Late", 12: "Newer"}


def test_replay_orders_interacting_actions(spark):
    emp = frame(spark, "employees", EMP)
    lv = frame(spark, "leaves", [(1, 3, "Sick", "Pending", D, D, None), (2, 7, "Sick", "Pending", D, D, None)])
    sh = frame(spark, "shifts", [(10, "Day", 32400, 64800, 60), (11, "Late", 50400, 79200, 30)])
    log = admin_log(spark, [
        {"seq": 1, "actor_id": 1, "action": "delete_employee", "employee_id": 3},
        {"seq": 2, "actor_id": 1, "action": "set_role", "employee_id": 3, "role": "Manager"},
        {"seq": 3, "actor_id": 1, "action": "reset_credential", "employee_id": 7, "password_hash": "by-id"},
        {"seq": 4, "actor_id": 1, "action": "reset_by_login", "login": "x", "password_hash": "by-login"},
        {"seq": 5, "actor_id": 1, "action": "approve_leave", "leave_id": 1},
        {"seq": 6, "actor_id": 1, "action": "reject_leave", "leave_id": 2},
        {"seq": 7, "actor_id": 1, "action": "delete_shift", "shift_id": 10},
        {"seq": 8, "actor_id": 1, "action": "update_shift", "shift_id": 10, "shift_name": "D",
         "start_text": "8:00", "end_text": "9:00", "break_text": "0"},
        {"seq": 9, "actor_id": 1, "action": "update_shift", "shift_id": 11, "shift_name": "L",
         "start_text": "8:00", "end_text": "9:00", "break_text": "0"},
        {"seq": 10, "actor_id": 1, "action": "add_shift", "shift_name": "New", "start_text": "1:00",
         "end_text": "2:00", "break_text": "0"},
        {"seq": 11, "actor_id": 1, "action": "set_role", "employee_id": 7, "role": "Admin"},
        {"seq": 12, "actor_id": 1, "action": "launch_rockets"}])
    r = process_admin_actions(emp, lv, sh, log)
    out = {row.seq: row.outcome for row in r.outcomes.collect()}
    assert out == {1: "applied", 2: "not_found", 3: "applied", 4: "applied", 5: "not_pending",
                   6: "applied", 7: "applied", 8: "not_found", 9: "applied", 10: "applied",
                   11: "applied", 12: "unknown_action"}
    staff = by_key(r.employees, "employee_id")
    assert 3 not in staff and staff[7]["password_hash"] == "by-login" and staff[7]["role"] == "Admin"
    assert {k: v["status"] for k, v in by_key(r.leaves, "leave_id").items()} == {1: "Pending", 2: "Rejected"}
    assert sorted((k, v["name"]) for k, v in by_key(r.shifts, "shift_id").items()) == [(11, "L"), (12, "New")]


def test_actions_alone_on_their_target_agree_with_the_single_kind_jobs(spark):
    emp, lv, sh, log = (load(spark, data_dir("sf0.001"), n) for n in ("employees", "leaves", "shifts", "admin_actions"))
    replay = {r.seq: r.outcome for r in process_admin_actions(emp, lv, sh, log).outcomes.collect()}
    single = {}
    for change in (staff.delete_employees(emp, log), staff.set_roles(emp, log),
                   staff.reset_credentials(emp, log), staff.reset_credentials_by_login(emp, log),
                   leaves.decide_leaves(lv, emp, log), shifts.add_shifts(sh, log),
                   shifts.update_shifts(sh, log), shifts.delete_shifts(sh, log)):
        single.update({r.seq: r.outcome for r in change.outcomes.collect()})
    actions = {r.seq: r for r in log.collect()}
    assert set(replay) == set(actions)
    owner = {r.leave_id: r.employee_id for r in lv.collect()}
    touched = defaultdict(set)
    target = lambda a: ("shift", a.shift_id) if a.shift_id else ("account", a.employee_id or owner.get(a.leave_id))
    for a in actions.values():
        touched[target(a)].add(a.action)
    differ = [s for s in single if replay[s] != single[s] and actions[s].action != "reset_by_login"]
    assert all(len(touched[target(actions[s])]) > 1 or actions[s].action == "delete_shift" for s in differ)


people, actors = st.sampled_from([1, 2, 3, 7, 50, None]), st.sampled_from([1, 3, 7])
steps = st.one_of(
    st.fixed_dictionaries({"action": st.just("delete_employee"), "employee_id": people, "actor_id": actors}),
    st.fixed_dictionaries({"action": st.just("set_role"), "employee_id": people, "actor_id": actors,
                           "role": st.sampled_from(["Admin", "Manager", "Employee", "admin", None])}),
    st.fixed_dictionaries({"action": st.just("reset_credential"), "employee_id": people,
                           "password_hash": st.sampled_from(["p", "q", None])}),
    st.fixed_dictionaries({"action": st.just("reset_by_login"), "login": st.sampled_from(["x", "root", "nobody"]),
                           "password_hash": st.sampled_from(["r", "s"])}),
    st.fixed_dictionaries({"action": st.sampled_from(["approve_leave", "reject_leave"]),
                           "leave_id": st.sampled_from([1, 2, 3, 4, 5, None])}),
    st.fixed_dictionaries({"action": st.just("add_shift"), "shift_name": st.sampled_from(["N", "M"]), **{k: st.just(v) for k, v in FORM.items()}}),
    st.fixed_dictionaries({"action": st.just("update_shift"), "shift_id": st.integers(10, 16), "shift_name": st.sampled_from(["U", "V"]),
                           "start_text": st.sampled_from(["8:00", "late"]), "end_text": st.just("9:00"), "break_text": st.just("0")}),
    st.fixed_dictionaries({"action": st.just("delete_shift"), "shift_id": st.integers(10, 16)}))


@settings(max_examples=4, deadline=None)
@given(st.lists(steps, min_size=25, max_size=60))
def test_generated_logs(spark, actions):
    log = numbered(*actions)
    assert replayed(spark, log) == step_by_step(log)
