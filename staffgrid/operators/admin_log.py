"""Replay of the whole admin log against staff, leave and shift tables.

The log is replayed in order of ``seq``: each action is judged by what the
earlier ones have left. Two facts about an account decide everything else, and
neither needs a row-by-row pass:

- its role at a given seq is that of the last valid ``set_role`` before it,
  else the stored one;
- it is gone from its first deletion that the guards allow with that role.

A shift template likewise exists from the action that added it to its first
deletion. An action on what is gone, or not there yet, is ``not_found``
(``not_pending`` for a decision on a leave of a deleted account). Of the valid
actions of one kind on one target the last is ``applied`` and the others are
``superseded``; a refused action supersedes nothing. A credential reset by id
and one by login don't supersede each other, but the later value stays.

What several outputs need is checkpointed once: the verdicts on accounts, the
outcomes and the typed shift templates. None of them holds a credential.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.change import Change, settle_latest
from staffgrid.functions.text import is_admin_role, login_key
from staffgrid.operators.leaves import DECISIONS, decide_leaves
from staffgrid.operators.shifts import add_shifts, delete_shifts, update_shifts
from staffgrid.operators.staff import ROLES
from staffgrid.schema import EMPLOYEES
from staffgrid.skew import join_per_key
from staffgrid.workspace import checkpointed

ACCOUNT_ACTIONS = ("delete_employee", "set_role", "reset_credential")
SHIFT_ACTIONS = ("update_shift", "delete_shift")
#: Range of seq that one task may see of one account.
SPAN = 100_000
FOREVER = 2**63 - 1


@dataclass
class Replay:
    employees: DataFrame
    leaves: DataFrame
    shifts: DataFrame
    outcomes: DataFrame


def account_verdicts(employees: DataFrame, admin_actions: DataFrame, span: int = SPAN) -> DataFrame:
    """(seq, action, employee_id, verdict) of each action on one account, as if no account were ever deleted.

    The last role is found within ranges of seq and carried from range to
    range, so an account with very many actions is spread over tasks.
    """
    action, role = F.col("action"), F.col("role")
    own = F.coalesce(F.col("employee_id") == F.col("actor_id"), F.lit(False))
    known_role = F.coalesce(role.isin(*ROLES), F.lit(False))
    acts = (admin_actions.filter(action.isin(*ACCOUNT_ACTIONS))
            .select("seq", "action", "employee_id", own.alias("own"), known_role.alias("known_role"),
                    F.when((action == "set_role") & known_role & ~own, is_admin_role("role")).alias("made_admin"),
                    F.floor(F.col("seq") / span).alias("range")))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    last = F.last("made_admin", ignorenulls=True)
    carried = (acts.groupBy("employee_id", "range")
               .agg(F.max_by("made_admin", F.when(F.col("made_admin").isNotNull(), F.col("seq"))).alias("made_admin"))
               .select("employee_id", "range", last.over(before("employee_id").orderBy("range")).alias("carried")))
    acts = acts.withColumn("recent", last.over(before("employee_id", "range").orderBy("seq")))
    stored = employees.groupBy("employee_id").agg(
        F.coalesce(F.max(is_admin_role("role")), F.lit(False)).alias("stored"))
    acts = join_per_key(join_per_key(acts, carried, ["employee_id", "range"]), stored, ["employee_id"])
    admin = F.coalesce("recent", "carried", "stored")
    verdict = (F.when(F.col("stored").isNull(), "not_found")
               .when((action == "set_role") & ~F.col("known_role"), "invalid_role")
               .when((action != "set_role") & admin, "protected_admin")
               .when((action != "reset_credential") & F.col("own"), "protected_self")
               .otherwise("valid"))
    return acts.select("seq", "action", "employee_id", verdict.alias("verdict"))


def _first_deletion(deletions: DataFrame, key: str) -> DataFrame:
    return deletions.groupBy(key).agg(F.min("seq").alias("gone_at"))


def _until_gone(actions: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """The actions up to their target's deletion, which is one of them."""
    return (join_per_key(actions, gone, [key])
            .filter(F.col("gone_at").isNull() | (F.col("seq") <= F.col("gone_at"))).drop("gone_at"))


def _login_resets(employees: DataFrame, gone: DataFrame, log: DataFrame) -> DataFrame:
    """Outcomes of resets by login: valid while an account with the login is left."""
    holders = (join_per_key(employees.select("employee_id", login_key("login").alias("login_key")), gone, ["employee_id"])
               .groupBy("login_key").agg(F.max(F.coalesce("gone_at", F.lit(FOREVER))).alias("held_until")))
    resets = log.filter(F.col("action") == "reset_by_login").select("seq", login_key("login").alias("login_key"))
    held = F.col("seq") < F.col("held_until")
    return settle_latest(join_per_key(resets, holders, ["login_key"])
                         .withColumn("verdict", F.when(held, "valid").otherwise("not_found")), "login_key")


def _new_staff(employees: DataFrame, gone: DataFrame, settled: DataFrame, by_login: DataFrame, log: DataFrame) -> DataFrame:
    applied = F.col("outcome") == "applied"
    values = log.select("seq", F.col("role").alias("new_role"), F.col("password_hash").alias("value"))
    changes = settled.filter(applied).join(values, "seq")
    roles = changes.filter(F.col("action") == "set_role").select("employee_id", "new_role")
    by_id = changes.filter(F.col("action") == "reset_credential").select("employee_id", F.struct("seq", "value").alias("by_id"))
    shared = by_login.filter(applied).join(values, "seq").select("login_key", F.struct("seq", "value").alias("by_login"))
    staff = employees.join(gone, "employee_id", "left_anti").withColumn("login_key", login_key("login"))
    for per_key, key in ((roles, "employee_id"), (by_id, "employee_id"), (shared, "login_key")):
        staff = join_per_key(staff, per_key, [key])
    latest = F.greatest("by_id", "by_login")
    return (staff.withColumn("role", F.coalesce("new_role", "role"))
            .withColumn("password_hash", F.when(latest.isNotNull(), latest["value"]).otherwise(F.col("password_hash")))
            .select(*EMPLOYEES.columns))


def _live_decisions(leaves: DataFrame, gone: DataFrame, log: DataFrame) -> DataFrame:
    """Decisions on leaves whose employee wasn't deleted before."""
    owners = (leaves.join(gone, "employee_id").groupBy("leave_id").agg(F.min("gone_at").alias("gone_at")))
    return _until_gone(log.filter(F.col("action").isin(*DECISIONS)), owners, "leave_id")


def _live_shift_actions(shifts: DataFrame, added: DataFrame, log: DataFrame) -> DataFrame:
    """Updates and deletions of shifts between their addition and their first deletion."""
    born = (shifts.select("shift_id", F.lit(-1).cast("bigint").alias("born_at")).distinct()
            .unionByName(added.filter(F.col("outcome") == "applied").select("shift_id", F.col("seq").alias("born_at"))))
    born_first = (join_per_key(log.filter(F.col("action").isin(*SHIFT_ACTIONS)), born, ["shift_id"])
                  .filter(F.col("seq") > F.col("born_at")).drop("born_at"))
    deletions = born_first.filter(F.col("action") == "delete_shift")
    return _until_gone(born_first, _first_deletion(deletions, "shift_id"), "shift_id")


def _kept(change: Change) -> Change:
    return Change(checkpointed(change.table), checkpointed(change.outcomes))


def _target(action: Column) -> Column:
    return (F.when(action.isin(*ACCOUNT_ACTIONS), F.col("employee_id"))
            .when(action.isin(*DECISIONS), F.col("leave_id"))
            .when(action.isin(*SHIFT_ACTIONS), F.col("shift_id")))


def process_admin_actions(employees: DataFrame, leaves: DataFrame, shifts: DataFrame,
                          admin_actions: DataFrame, span: int = SPAN) -> Replay:
    """Replay the admin log: new employees, leaves and shifts, and one outcome per action."""
    log, action = admin_actions, F.col("action")
    judged = checkpointed(account_verdicts(employees, log, span))
    gone = _first_deletion(judged.filter((action == "delete_employee") & (F.col("verdict") == "valid")), "employee_id")
    settled = settle_latest(_until_gone(judged, gone, "employee_id")
                            .withColumn("target", F.struct("employee_id", "action")), "target")
    settled = checkpointed(settled.select("seq", "action", "employee_id", "outcome"))
    by_login = _login_resets(employees, gone, log)
    decided = decide_leaves(leaves, employees, _live_decisions(leaves, gone, log))
    added = _kept(add_shifts(shifts, log))
    on_shifts = _live_shift_actions(shifts, added.outcomes, log)
    updated = _kept(update_shifts(added.table, on_shifts))
    dropped = delete_shifts(updated.table, on_shifts)

    new_id = F.lit(None).cast("bigint").alias("new_id")
    parts = [x.select("seq", "outcome", new_id) for x in (settled, by_login, decided.outcomes, updated.outcomes, dropped.outcomes)]
    known = reduce(DataFrame.unionByName, parts, added.outcomes.select("seq", "outcome", F.col("shift_id").alias("new_id")))
    # What is missing here came too late or too early for its target.
    missed = (F.when(action.isin(*DECISIONS), "not_pending")
              .when(action.isin(*ACCOUNT_ACTIONS, *SHIFT_ACTIONS), "not_found").otherwise("unknown_action"))
    outcomes = log.join(known, "seq", "left").select(
        "seq", "action", F.coalesce("outcome", missed).alias("outcome"),
        F.coalesce("new_id", _target(action)).alias("target_id"))
    return Replay(_new_staff(employees, gone, settled, by_login, log), decided.table, dropped.table, outcomes)
