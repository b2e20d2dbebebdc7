"""Accounts that belong to one person: shared logins and near-equal names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgrid.functions.text import login_key, utrim
from staffgrid.graph import linked_groups
from staffgrid.skew import join_per_key


def removed_accounts(employees: DataFrame) -> DataFrame:
    """(employee_id, survivor_id) of the accounts whose login a newer account holds too. Blank logins share nothing."""
    keyed = employees.select("employee_id", login_key("login").alias("key")).filter("key <> ''")
    newest = keyed.groupBy("key").agg(F.max("employee_id").alias("survivor_id"))
    return join_per_key(keyed, newest, ["key"], "inner").filter("employee_id <> survivor_id").select("employee_id", "survivor_id")


def merge_accounts(tables: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the removed employees, whose rows elsewhere go to the account that survives."""
    gone = removed.select(F.col("employee_id").alias("_gone"), F.col("survivor_id").alias("_to"))
    moved = {name: df.join(gone, F.col("employee_id") == F.col("_gone"), "left")
             .withColumn("employee_id", F.coalesce("_to", "employee_id")).select(*df.columns)
             for name, df in tables.items() if name != "employees"}
    return {"employees": tables["employees"].join(removed, "employee_id", "left_anti").select(*tables["employees"].columns)} | moved


def moved_rows(tables: dict[str, DataFrame], removed: DataFrame) -> DataFrame:
    """How many rows of each table, named ``n_<table>``, move with each removed account."""
    out = removed
    for name, df in tables.items():
        if name != "employees":
            out = out.join(df.groupBy("employee_id").agg(F.count("*").alias(f"n_{name}")), "employee_id", "left")
    return out.fillna(0)


def likely_duplicate_staff(employees: DataFrame) -> DataFrame:
    """Accounts whose names within one department differ by one edit at most, in groups: employee_id, group_id.

    Each distinct name lists itself whole, as place 0, and without one character,
    for every character. Names that lose the same place to the same rest differ by
    a replacement, and a name that equals another's rest lacks one character of it.
    So all names of a department with one rest are a whole name and its extensions
    by one character, or replacements of each other; no two names are compared, and
    a common surname is no larger a group than a rare one. The lists are many times
    the names, so they meet in windows; a join might send them to every executor.
    """
    name = F.regexp_replace(utrim(F.lower("full_name")), r"(?U)\s+", " ")
    staff = employees.select("employee_id", F.coalesce(F.col("department_id").cast("string"), F.lit("-")).alias("department"), name.alias("name")).filter("name <> ''")
    names = staff.groupBy("department", "name").agg(F.min("employee_id").alias("node"), F.count("*").alias("n"))
    rests = names.select("department", "name", "node", F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("place")).selectExpr(
        "department", "if(place = 0, name, concat(substring(name, 1, place - 1), substring(name, place + 1))) AS rest", "place", "node")
    whole = F.max(F.when(F.col("place") == 0, F.col("node"))).over(Window.partitionBy("department", "rest"))
    replaced = F.min("node").over(Window.partitionBy("department", "rest", "place"))
    roots = linked_groups(rests.select("node", F.coalesce(whole, replaced).alias("peer")).filter("node <> peer"))
    grouped = names.join(roots, "node", "left").select("department", "name", F.coalesce("root", "node").alias("group_id"), (F.col("root").isNotNull() | (F.col("n") > 1)).alias("shared"))
    return join_per_key(staff.hint("merge"), grouped, ["department", "name"], "inner").filter("shared").select("employee_id", "group_id")
