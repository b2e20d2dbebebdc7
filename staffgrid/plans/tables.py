"""Table maintenance jobs over schedules and the six core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.operators import reviews, tables as ops
from staffgrid.plans.common import publish, tables
from staffgrid.schema import CORE_TABLES, SCHEDULES
from staffgrid.sources.sinks import publish_change, write_table
from staffgrid.workspace import new_location


def insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append schedule rows from insert records with ids growing with seq; publish the table."""
    sch, chg = tables(spark, tables_dir, "schedules", "schedule_changes")
    return publish(spark, "insert_rows", ops.insert_rows(sch, chg, SCHEDULES)).table


def update_if_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply schedule updates whose original still matches; publish table and conflicts."""
    sch, chg = tables(spark, tables_dir, "schedules", "schedule_changes")
    return publish(spark, "update_if_unchanged",
                   ops.update_if_unchanged(sch, chg, SCHEDULES)).table


def delete_if_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete schedule rows whose original still matches; publish table and conflicts."""
    sch, chg = tables(spark, tables_dir, "schedules", "schedule_changes")
    return publish(spark, "delete_if_unchanged",
                   ops.delete_if_unchanged(sch, chg, SCHEDULES)).table


def apply_changeset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all schedule changes or none; writes table, outcomes and the count."""
    sch, chg = tables(spark, tables_dir, "schedules", "schedule_changes")
    change, report = ops.apply_changeset(sch, chg, SCHEDULES)
    target = new_location(spark, "apply_changeset")
    published = publish_change(change, target)
    write_table(report, f"{target}/report", None)
    return published.table


def merge_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change records' rows into schedules by key, latest seq winning."""
    sch, chg = tables(spark, tables_dir, "schedules", "schedule_changes")
    return ops.merge_snapshot(sch, ops.incoming_rows(chg), SCHEDULES)


def diff_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added, deleted or modified between schedules and its merged snapshot."""
    sch, chg = tables(spark, tables_dir, "schedules", "schedule_changes")
    after = ops.merge_snapshot(sch, ops.incoming_rows(chg), SCHEDULES)
    return ops.diff_snapshots(sch, after, SCHEDULES)


def find_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored schedule rows for the keys the change records refer to."""
    sch, chg = tables(spark, tables_dir, "schedules", "schedule_changes")
    keys = chg.select(F.col("before.schedule_id").alias("schedule_id"))
    return ops.find_by_key(sch, keys.filter(F.col("schedule_id").isNotNull()), SCHEDULES)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys, missing required values and over-long text in the six core tables."""
    names = list(CORE_TABLES)
    return ops.check_all_constraints(dict(zip(names, tables(spark, tables_dir, *names))))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose id columns point at rows that do not exist."""
    names = list(CORE_TABLES)
    return ops.orphan_references(dict(zip(names, tables(spark, tables_dir, *names))))


def url_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewed web page with its newest verdict."""
    return reviews.url_labels(*tables(spark, tables_dir, "url_reviews"))
