"""Staff jobs: directory, departments, logins and the admin edits of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.functions.credentials import DEFAULT_ITERATIONS
from staffgrid.operators import accounts, staff
from staffgrid.plans.common import publish, tables
from staffgrid.sources.sinks import write_table
from staffgrid.workspace import checkpointed, new_location


def employee_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee with login, name, role and department name, by id."""
    emp, dep = tables(spark, tables_dir, "employees", "departments")
    return staff.employee_directory(emp, dep)


def employee_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows of the employee directory."""
    return staff.employee_count(*tables(spark, tables_dir, "employees"))


def department_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments by name for a department picker."""
    (dep,) = tables(spark, tables_dir, "departments")
    return staff.department_list(dep)


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and admins per department id, unknown and missing departments included."""
    emp, dep = tables(spark, tables_dir, "employees", "departments")
    return staff.department_headcount(emp, dep)


def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account each sign-in attempt opens: the newest holding its login key."""
    att, emp = tables(spark, tables_dir, "login_attempts", "employees")
    return staff.resolve_accounts(att, emp)


def login_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each registration, the stored accounts already holding its login."""
    reg, emp = tables(spark, tables_dir, "registrations", "employees")
    return staff.login_usage(reg, emp)


def duplicate_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login keys held by several accounts, and the account a sign-in picks."""
    (emp,) = tables(spark, tables_dir, "employees")
    return staff.duplicate_logins(emp)


def register_employees(spark: SparkSession, tables_dir: str,
                       iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Append accepted self-registrations; writes the new table and outcomes."""
    emp, reg = tables(spark, tables_dir, "employees", "registrations")
    return publish(spark, "register_employees",
                   staff.register_employees(emp, reg, iterations)).table


def delete_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete accounts from the admin log, never admins or the actor; publish the table."""
    emp, act = tables(spark, tables_dir, "employees", "admin_actions")
    return publish(spark, "delete_employees", staff.delete_employees(emp, act)).table


def set_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set roles from the admin log, never the actor's own; publish the table."""
    emp, act = tables(spark, tables_dir, "employees", "admin_actions")
    return publish(spark, "set_roles", staff.set_roles(emp, act)).table


def reset_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite credentials by id from the admin log, refusing admins; publish the table."""
    emp, act = tables(spark, tables_dir, "employees", "admin_actions")
    return publish(spark, "reset_credentials", staff.reset_credentials(emp, act)).table


def reset_credentials_by_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the credential of every account holding a login; publish the table."""
    emp, act = tables(spark, tables_dir, "employees", "admin_actions")
    return publish(spark, "reset_credentials_by_login",
                   staff.reset_credentials_by_login(emp, act)).table


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge accounts that share a login into the newest; writes the four new tables, returns the rows moved."""
    names = ["employees", "schedules", "attendance", "leaves"]
    stored = dict(zip(names, tables(spark, tables_dir, *names)))
    removed = checkpointed(accounts.removed_accounts(stored["employees"]))
    target = new_location(spark, "merged_accounts")
    for name, table in accounts.merge_accounts(stored, removed).items():
        write_table(table, f"{target}/{name}.parquet", None)
    return accounts.moved_rows(stored, removed)


def likely_duplicate_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that probably belong to one person, despite a typing error in the name."""
    return accounts.likely_duplicate_staff(*tables(spark, tables_dir, "employees"))
