"""Every job that has reference SQL returns exactly the rows the SQL returns.

The SQL beside the jobs states each result independently of the Spark plan;
DuckDB runs it over the same Parquet tables. Sorted reports must also match
in order.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from staffgrid.plans import attendance, closing, leaves, schedules, shifts, staff, storage, tables
from tests.conftest import data_dir
from tests.helpers import duck_rows, multiset_diff, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "staffgrid" / "plans" / "sql"
MODULES = [attendance, closing, leaves, schedules, shifts, staff, storage, tables]
ORDERED = {"employee_directory", "department_list", "shift_catalog", "pending_leaves",
           "leave_history"}


def job_for(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", None) == m.__name__:
            return fn
    return None


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if job_for(p.stem) is not None)


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = data_dir(folder)
    got = spark_rows(job_for(name)(spark, tables_dir))
    want = duck_rows(tables_dir, (SQL_DIR / f"{name}.sql").read_text())
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key), multiset_diff(got, want)
