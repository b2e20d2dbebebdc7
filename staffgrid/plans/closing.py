"""Jobs that bring several tables up to date and publish them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.operators import attendance, clean, daysheet, pseudonyms
from staffgrid.operators.tables import apply_in_passes
from staffgrid.plans.attendance import punch_days
from staffgrid.plans.common import tables
from staffgrid.schema import SCHEDULES
from staffgrid.sources.sinks import publish_change, write_table
from staffgrid.workspace import new_location


def nightly_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the day's schedule changes and punches, and return the new day sheet.

    Writes, below one new folder: the new schedules with an outcome per change,
    the new attendance by work_date with an outcome per employee-day, and the
    quarantined punches.
    """
    sch, chg, shifts, att, pun, emp = tables(spark, tables_dir, "schedules", "schedule_changes", "shifts", "attendance", "punches", "employees")
    target = new_location(spark, "nightly_close")
    write_table(attendance.validate_punches(pun, emp), f"{target}/punch_quarantine", None)
    plans = publish_change(apply_in_passes(sch, chg, SCHEDULES), f"{target}/schedules")
    records = publish_change(attendance.fold_punch_days(att, punch_days(pun)), f"{target}/attendance", "work_date")
    return daysheet.day_sheet(plans.table, shifts, records.table)


def publish_clean_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the six core tables or quarantine their rows, publish both, and return each row's fate."""
    judged = clean.judge_rows(dict(zip(clean.ORDER, tables(spark, tables_dir, *clean.ORDER))))
    target = new_location(spark, "clean_snapshot")
    for name, rows in judged.items():
        write_table(rows.filter("reason IS NULL").select("clean.*"), f"{target}/{name}.parquet", None)
        write_table(rows.filter("reason IS NOT NULL").selectExpr("row.*", "reason AS quarantine_reason"), f"{target}/quarantine/{name}.parquet", None)
    return clean.fates(judged)


def publish_pseudonymised_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six core tables without anything that names a person, and return the persons in them.

    The key to the pseudonyms goes to a folder of its own, which must stay private.
    """
    key = write_table(pseudonyms.secret_key(spark), new_location(spark, "pseudonym_key"), None)
    target = new_location(spark, "pseudonymised_copy")
    copy = {}
    for name, table in zip(clean.ORDER, tables(spark, tables_dir, *clean.ORDER)):
        rows = pseudonyms.pseudonymised(table, key)
        if name == "employees":
            # Rows in the order of the real ids would give those away.
            rows = rows.repartitionByRange("person_id").sortWithinPartitions("person_id")
        copy[name] = write_table(rows, f"{target}/{name}.parquet", None)
    return pseudonyms.persons(*(copy[n] for n in ("employees", "schedules", "attendance", "leaves")))
