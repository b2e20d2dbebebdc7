"""Physical plans: pushdown, pruning, partial aggregation and no Python on hot paths."""

from __future__ import annotations

from staffgrid.plans import attendance, schedules, staff
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_today_view_pushes_the_date_into_the_scans(spark):
    text = plan_text(schedules.today_view(spark, data_dir("sf0.001")))
    assert text.count("PushedFilters: [IsNotNull(work_date), EqualTo(work_date,") >= 2


def test_effective_plan_aggregates_before_the_shuffle(spark):
    df = schedules.effective_plan(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "partial_max" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_punch_fold_prunes_columns_and_stays_in_the_jvm(spark):
    from staffgrid.operators.attendance import apply_punches
    from staffgrid.sources.tables import load
    d = data_dir("sf0.001")
    df = apply_punches(load(spark, d, "attendance"), load(spark, d, "punches")).table
    text = plan_text(df)
    assert "partial_min" in text and "PythonUDF" not in text and "EvalPython" not in text


def test_directory_reads_only_the_columns_it_shows(spark):
    text = plan_text(staff.employee_directory(spark, data_dir("sf0.001")))
    assert "password_hash" not in text


def test_headcount_uses_a_mergeable_sketch(spark):
    text = plan_text(attendance.approx_daily_headcount(spark, data_dir("sf0.001")))
    assert "partial_approx_count_distinct" in text


def test_login_resolution_never_reads_credentials(spark):
    text = plan_text(staff.resolve_accounts(spark, data_dir("sf0.001")))
    assert "password_hash" not in text
