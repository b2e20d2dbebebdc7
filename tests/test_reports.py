"""Reports without an exact SQL statement: checked against exact counts."""

from __future__ import annotations

import duckdb
import pytest

from staffgrid.plans import attendance, staff
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_headcount_estimate_within_tolerance(spark, folder):
    d = data_dir(folder)
    got = {r.work_date: r.approx_employees for r in attendance.approx_daily_headcount(spark, d).collect()}
    exact = dict(duckdb.sql(
        f"SELECT CAST(ts AS DATE), count(DISTINCT employee_id) FROM '{d}/punches.parquet' "
        f"WHERE kind = 'in' AND employee_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(2, 0.1 * n), (day, got[day], n)


def test_registration_job_hashes_every_added_account(spark):
    d = data_dir("sf0.001")
    table = staff.register_employees(spark, d, iterations=3)
    stored = {r[0] for r in duckdb.sql(f"SELECT employee_id FROM '{d}/employees.parquet'").fetchall()}
    added = [r for r in table.collect() if r.employee_id not in stored]
    assert added and all(r.password_hash.startswith("PBKDF2$3$") for r in added)
    assert all(r.role == "Employee" for r in added)
