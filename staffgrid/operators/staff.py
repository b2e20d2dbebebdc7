"""Staff accounts: directory, departments, login resolution and admin edits.

Logins are meant to be unique but are not. Two logins name the same account
when their *login keys* match: lower-cased, trailing white space removed,
leading spaces kept. A sign-in resolves to the highest employee_id holding the
key. Only the role Admin, in any letter case, is special.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.change import Change, next_ids, settle_known, settle_latest
from staffgrid.functions.credentials import DEFAULT_ITERATIONS, hash_passwords
from staffgrid.functions.text import cut, form_login_key, is_admin_role, is_blank, login_key, utrim
from staffgrid.schema import EMPLOYEES
from staffgrid.skew import join_per_key

EMPLOYEE_COLUMNS = EMPLOYEES.columns
ROLES = ("Admin", "Manager", "Employee")


def _department_names(departments: DataFrame) -> DataFrame:
    return departments.select("department_id", F.col("name").alias("department"))


def employee_directory(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee by id with its department's name ('' when none matches)."""
    return (employees.join(_department_names(departments), "department_id", "left")
            .select("employee_id", "login", "full_name", "role",
                    F.coalesce("department", F.lit("")).alias("department"))
            .orderBy("employee_id"))


def employee_count(employees: DataFrame) -> DataFrame:
    """Number of rows of the employee directory, which has one for each employee."""
    return employees.agg(F.count(F.lit(1)).alias("n"))


def department_list(departments: DataFrame) -> DataFrame:
    """Departments by lower-cased name, then id; nothing trimmed or merged."""
    return (departments.select("department_id", "name")
            .orderBy(F.lower("name"), "department_id"))


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees and admins per department id, null and dangling ids included."""
    counts = employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.count_if(is_admin_role("role")).alias("n_admins"))
    return (counts.join(_department_names(departments), "department_id", "left")
            .select("department_id", F.coalesce("department", F.lit("")).alias("department"),
                    F.col("n_employees").cast("bigint"), F.col("n_admins").cast("bigint")))


def account_winners(employees: DataFrame, with_credential: bool = False) -> DataFrame:
    """The account each login key opens: the highest employee_id holding it.

    The stored credential is carried only when asked for, since a field
    inside the aggregated struct cannot be pruned later.
    """
    cols = ["employee_id", "full_name", "role"] + (["password_hash"] if with_credential else [])
    best = F.max(F.struct(*cols))
    return (employees.withColumn("login_key", login_key("login"))
            .groupBy("login_key").agg(best.alias("w"))
            .select("login_key", *[f"w.{c}" for c in cols]))


def resolve_accounts(attempts: DataFrame, employees: DataFrame) -> DataFrame:
    """The account each sign-in attempt would open, or nulls when none."""
    keyed = attempts.select("seq", form_login_key("login").alias("login_key"))
    found = join_per_key(keyed, account_winners(employees), ["login_key"])
    return found.select(
        "seq", "employee_id", "full_name", "role",
        F.when(F.col("employee_id").isNotNull(), is_admin_role("role")).alias("is_admin"))


def login_usage(registrations: DataFrame, employees: DataFrame) -> DataFrame:
    """For each registration, how many stored accounts already hold its login."""
    held = (employees.groupBy(login_key("login").alias("login_key"))
            .agg(F.count(F.lit(1)).alias("n_accounts")))
    keyed = registrations.select("seq", form_login_key("login").alias("login_key"))
    return (join_per_key(keyed, held, ["login_key"])
            .select("seq", F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"))
            .withColumn("taken", F.col("n_accounts") > 0))


def duplicate_logins(employees: DataFrame) -> DataFrame:
    """Login keys held by several accounts, their ids and the sign-in winner."""
    keyed = employees.select(login_key("login").alias("login_key"), "employee_id")
    shared = keyed.groupBy("login_key").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
    # Ids are listed for shared keys only; a null key is one as well.
    return (keyed.join(shared.select(F.col("login_key").alias("_key")), F.col("login_key").eqNullSafe(F.col("_key")), "left_semi")
            .groupBy("login_key")
            .agg(F.count(F.lit(1)).alias("n_accounts"),
                 F.sort_array(F.collect_list("employee_id")).alias("employee_ids"),
                 F.max("employee_id").alias("winner_id"))
            .select("login_key", F.col("n_accounts").cast("bigint"), "employee_ids", "winner_id"))


def register_employees(employees: DataFrame, registrations: DataFrame,
                       iterations: int = DEFAULT_ITERATIONS) -> Change:
    """Validate self-registrations and append the accepted accounts.

    Checks in order: missing_field, password_mismatch, login_taken (the cut
    login's key is held by a stored account or by an earlier accepted
    registration). Accepted rows get role Employee and a salted PBKDF2
    credential of the password cut to 200; no plain credential is stored.
    Within a batch the earliest valid registration of a key wins, so the
    sequential rule reduces to a grouped minimum.
    """
    req = registrations.select(
        "seq", "password", "confirm", "department_id",
        cut(utrim("login"), 50).alias("login"),
        cut(utrim("full_name"), 150).alias("full_name"),
        F.col("login").alias("_raw_login"), F.col("full_name").alias("_raw_name"))
    req = req.withColumn("login_key", login_key("login"))
    missing = is_blank("_raw_login") | is_blank("_raw_name") | is_blank("password")
    mismatch = ~F.coalesce(F.col("confirm") == F.col("password"), F.lit(False))
    req = req.withColumn("check", F.when(missing, "missing_field")
                         .when(mismatch, "password_mismatch").otherwise("ok"))
    first_free = (req.filter(F.col("check") == "ok").groupBy("login_key").agg(F.min("seq").alias("_first"))
                  .join(employees.select(login_key("login").alias("login_key")), "login_key", "left_anti"))
    req = join_per_key(req, first_free, ["login_key"])
    outcome = (F.when(F.col("check") != "ok", F.col("check"))
               .when(F.col("seq") == F.col("_first"), "applied").otherwise("login_taken"))
    req = req.withColumn("outcome", outcome)
    req = req.withColumn("new_id", F.when(F.col("outcome") == "applied",
                                          next_ids(employees, "employee_id", registrations)))
    accepted = req.filter(F.col("outcome") == "applied").select(
        F.col("new_id").alias("employee_id"), "login", cut("password", 200).alias("password_hash"),
        "full_name", F.lit("Employee").alias("role"), "department_id")
    added = hash_passwords(accepted, "password_hash", iterations)
    table = employees.select(*EMPLOYEE_COLUMNS).unionByName(added)
    return Change(table, req.select("seq", "outcome", F.col("new_id").alias("employee_id")))


def _targets(employees: DataFrame) -> DataFrame:
    return employees.select(F.col("employee_id").alias("_target"),
                            is_admin_role("role").alias("_target_admin"))


def _guarded(employees: DataFrame, admin_actions: DataFrame, action: str) -> DataFrame:
    req = admin_actions.filter(F.col("action") == action)
    t = _targets(employees)
    return req.join(t, req["employee_id"] == t["_target"], "left")


def delete_employees(employees: DataFrame, admin_actions: DataFrame) -> Change:
    """Delete accounts in bulk; never admins and never the acting admin."""
    req = _guarded(employees, admin_actions, "delete_employee")
    verdict = (F.when(F.col("_target").isNull(), "not_found")
               .when(F.col("_target_admin"), "protected_admin")
               .when(F.col("employee_id") == F.col("actor_id"), "protected_self")
               .otherwise("valid"))
    settled = settle_latest(req.withColumn("verdict", verdict), "employee_id")
    gone = settled.filter(F.col("outcome") == "applied").select("employee_id")
    table = employees.join(gone, "employee_id", "left_anti").select(*EMPLOYEE_COLUMNS)
    return Change(table, settled.select("seq", "outcome", "employee_id"))


def set_roles(employees: DataFrame, admin_actions: DataFrame) -> Change:
    """Set roles in bulk; admins may demote admins but never themselves."""
    req = _guarded(employees, admin_actions, "set_role")
    verdict = (F.when(F.col("_target").isNull(), "not_found")
               .when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "invalid_role")
               .when(F.col("employee_id") == F.col("actor_id"), "protected_self")
               .otherwise("valid"))
    settled = settle_latest(req.withColumn("verdict", verdict), "employee_id")
    new_roles = (settled.filter(F.col("outcome") == "applied")
                 .select("employee_id", F.col("role").alias("_new_role")))
    table = (employees.join(new_roles, "employee_id", "left")
             .withColumn("role", F.coalesce("_new_role", "role"))
             .select(*EMPLOYEE_COLUMNS))
    return Change(table, settled.select("seq", "outcome", "employee_id"))


def reset_credentials(employees: DataFrame, admin_actions: DataFrame) -> Change:
    """Overwrite credentials by id, refusing admin accounts.

    The new value is taken exactly as given. Outcomes hold no credential.
    """
    req = _guarded(employees, admin_actions, "reset_credential")
    verdict = (F.when(F.col("_target").isNull(), "not_found")
               .when(F.col("_target_admin"), "protected_admin")
               .otherwise("valid"))
    settled = settle_latest(req.withColumn("verdict", verdict), "employee_id")
    new_values = (settled.filter(F.col("outcome") == "applied")
                  .select("employee_id", F.col("password_hash").alias("_new_hash"),
                          F.lit(True).alias("_hit")))
    table = (employees.join(new_values, "employee_id", "left")
             .withColumn("password_hash",
                         F.when(F.col("_hit"), F.col("_new_hash")).otherwise(F.col("password_hash")))
             .select(*EMPLOYEE_COLUMNS))
    return Change(table, settled.select("seq", "outcome", "employee_id"))


def reset_credentials_by_login(employees: DataFrame, admin_actions: DataFrame) -> Change:
    """Overwrite the credential of every account holding a login, admins included.

    Outcome rows are (seq, outcome, n_changed): the number of accounts the
    request rewrote (0 unless applied).
    """
    req = (admin_actions.filter(F.col("action") == "reset_by_login")
           .select("seq", "password_hash", login_key("login").alias("login_key")))
    holders = (employees.groupBy(login_key("login").alias("login_key"))
               .agg(F.count(F.lit(1)).alias("_holders")))
    settled = settle_known(req, holders, "login_key")
    new_values = (settled.filter(F.col("outcome") == "applied")
                  .select("login_key", F.col("password_hash").alias("_new_hash"),
                          F.lit(True).alias("_hit")))
    table = (join_per_key(employees.withColumn("login_key", login_key("login")), new_values, ["login_key"])
             .withColumn("password_hash",
                         F.when(F.col("_hit"), F.col("_new_hash")).otherwise(F.col("password_hash")))
             .select(*EMPLOYEE_COLUMNS))
    outcomes = settled.select(
        "seq", "outcome",
        F.when(F.col("outcome") == "applied", F.col("_holders")).otherwise(F.lit(0))
        .cast("bigint").alias("n_changed"))
    return Change(table, outcomes)
