"""Leave jobs: the approval queue, history, submissions and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.operators import cover, leaves
from staffgrid.plans.common import publish, tables


def pending_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The approval queue: pending requests of existing employees, earliest start first."""
    lv, emp = tables(spark, tables_dir, "leaves", "employees")
    return leaves.pending_leaves(lv, emp)


def pending_leave_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the approval queue, counted after dropping leaves of deleted employees."""
    lv, emp = tables(spark, tables_dir, "leaves", "employees")
    return leaves.pending_leave_count(leaves.pending_queue(lv, emp))


def pending_leaves_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval backlog and earliest start per department."""
    lv, emp, dep = tables(spark, tables_dir, "leaves", "employees", "departments")
    return leaves.pending_leaves_by_department(lv, emp, dep)


def leave_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leave request in any status, by employee, latest start first."""
    (lv,) = tables(spark, tables_dir, "leaves")
    return leaves.leave_history(lv)


def submit_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate new leave requests and append the accepted ones as Pending; publish the table."""
    lv, req = tables(spark, tables_dir, "leaves", "leave_requests")
    return publish(spark, "submit_leaves", leaves.submit_leaves(lv, req)).table


def decide_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approve or reject queued requests from the admin log; publish the table."""
    lv, emp, act = tables(spark, tables_dir, "leaves", "employees", "admin_actions")
    return publish(spark, "decide_leaves", leaves.decide_leaves(lv, emp, act)).table


def leave_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each queued leave would cost: planned days, overlapping leaves, colleagues already away."""
    return leaves.leave_impact(*tables(spark, tables_dir, "leaves", "employees", "schedules"))


def cover_leave_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A free colleague, if there is one, for every planned day that falls into approved leave."""
    return cover.cover_leave_gaps(*tables(spark, tables_dir, "schedules", "leaves", "employees"))
