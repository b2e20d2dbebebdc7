"""Stand-ins, staffing forecasts and the pseudonymised copy keep their promises."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staffgrid.operators import cover, pseudonyms
from staffgrid.operators.attendance import daily_attendance
from staffgrid.plans import closing, leaves as leave_jobs
from staffgrid.plans.common import tables
from tests.conftest import data_dir
from tests.frames import at, day, frame


def check_cover(got, schedules, leaves, employees):
    """Every gap once, and as many valid stand-ins as there can be."""
    department = {r.employee_id: r.department_id for r in employees.collect()}
    planned = {(r.employee_id, r.work_date) for r in schedules.collect()}
    ranges = defaultdict(list)
    for r in leaves.collect():
        if r.status == "Approved" and r.start_date and r.end_date:
            ranges[r.employee_id].append((r.start_date, r.end_date))
    away = lambda e, d: any(a <= d <= b for a, b in ranges[e])
    gaps = {(e, d) for e, d in planned if e in department and away(e, d)}
    rows = got.collect()
    assert len(rows) == len(gaps) and {(r.employee_id, r.work_date) for r in rows} == gaps
    assert all(department[r.employee_id] == r.department_id for r in rows)
    filled = [r for r in rows if r.stand_in_id is not None]
    assert len({(r.stand_in_id, r.work_date) for r in filled}) == len(filled)
    for r in filled:
        assert r.department_id is not None and department[r.stand_in_id] == r.department_id
        assert (r.stand_in_id, r.work_date) not in planned and not away(r.stand_in_id, r.work_date)
    have = Counter((r.department_id, r.work_date) for r in filled)
    for (team, date), n in Counter((department[e], d) for e, d in gaps).items():
        free = sum(team is not None and t == team and (e, date) not in planned and not away(e, date) for e, t in department.items())
        assert have[team, date] == min(n, free)
    return filled


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cover_is_valid_and_complete(spark, folder):
    assert check_cover(leave_jobs.cover_leave_gaps(spark, data_dir(folder)), *tables(spark, data_dir(folder), "schedules", "leaves", "employees"))


def test_cover_in_small_and_crowded_departments(spark):
    # Made-up staff: one department with few free colleagues, a large one, and people without any.
    pick = random.Random(3)
    employees = [(i, f"u{i}", "x", "n", "Employee", 1 if i < 8 else None if i < 12 else 99) for i in range(1, 60)]
    dates = [day("2024-04-01") + dt.timedelta(days=i) for i in range(6)]
    schedules = [(n, pick.randint(1, 65), pick.choice(dates), 1, None, None, "Planned") for n in range(200)]
    leaves = [(n, pick.randint(1, 65), "Sick", pick.choice(["Approved", "Approved", "Pending"]), *pick.choices([*dates, None], k=2), None) for n in range(60)]
    args = [frame(spark, n, r).repartition(3) for n, r in (("schedules", schedules), ("leaves", leaves), ("employees", employees))]
    filled = check_cover(cover.cover_leave_gaps(*args), *args)
    assert {r.department_id for r in filled} == {1, 99}
    assert cover.cover_leave_gaps(args[0].limit(0), *args[1:]).count() == 0


def test_numbers_are_gapless_within_groups(spark):
    rows = spark.range(3000).withColumn("team", F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 7))
    for r in cover.numbered(rows, ["team"], ["id"]).groupBy("team").agg(F.sort_array(F.collect_list("number")).alias("n")).collect():
        assert r.n == list(range(len(r.n)))


def test_pseudonyms_are_keyed_hashes(spark):
    secret = bytes(range(64))           # made up for the test
    key = pseudonyms.secret_key(spark, secret)
    got = spark.range(3).select(pseudonyms.person_id(F.col("id"), key).alias("p"))
    assert [r.p for r in got.collect()] == [hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest() for i in range(3)]
    assert secret[:8].hex() not in got._jdf.queryExecution().toString().lower()


def test_persons_of_the_published_copy(spark):
    got = closing.publish_pseudonymised_copy(spark, data_dir("odd"))
    employees, *rest = tables(spark, data_dir("odd"), "employees", "schedules", "attendance", "leaves")
    counts = [Counter(r.employee_id for r in t.select("employee_id").collect()) for t in rest]
    staff = {r.employee_id: (r.role, r.department_id) for r in employees.collect()}
    want = [(*staff.get(e, (None, None)), *(c[e] for c in counts)) for e in {*staff, *(e for c in counts for e in c)}]
    rows = got.collect()
    assert len({r.person_id for r in rows}) == len(rows)
    assert Counter(tuple(r)[1:] for r in rows) == Counter(want)
