"""The punch fold equals a click-by-click replay of check-in and check-out.

Each generated case is one employee with a stored state and up to eight
punches over two days, with many equal times; all cases run in one Spark job.
The replay applies, in (ts, seq) order: a check-in fills or creates the day's
record and marks it Present; a check-out overwrites the check-out of the
day's existing records and does nothing when there are none.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from staffgrid.operators.attendance import apply_punches
from tests.frames import frame

DAY0 = dt.date(2024, 3, 4)
T0 = dt.datetime(2024, 3, 4, 9, 0)
STATES = ["none", "absent", "open", "closed", "two_rows"]

punch = st.tuples(st.integers(0, 1), st.integers(0, 3), st.sampled_from(["in", "out"]))
case = st.tuples(st.sampled_from(STATES), st.lists(punch, max_size=8))


def stored_rows(emp: int, state: str, first_id: int) -> list[tuple]:
    t_in, t_out = T0.replace(hour=7), T0.replace(hour=8)
    if state == "none":
        return []
    if state == "absent":
        return [(first_id, emp, DAY0, None, None, "Absent")]
    if state == "open":
        return [(first_id, emp, DAY0, t_in, None, "Present")]
    if state == "closed":
        return [(first_id, emp, DAY0, t_in, t_out, "present")]
    return [(first_id, emp, DAY0, None, None, "Absent"), (first_id + 1, emp, DAY0, t_in, None, None)]


def replay(rows: list[list], punches: list[tuple]) -> list[list]:
    """Sequential clicks: rows are [id, emp, date, in, out, status] lists."""
    for seq, emp, ts, kind in sorted(punches, key=lambda p: (p[2], p[0])):
        day_rows = [r for r in rows if r[1] == emp and r[2] == ts.date()]
        if kind == "in":
            if not day_rows:
                rows.append([("new", seq), emp, ts.date(), ts, None, "Present"])
            for r in day_rows:
                r[3] = r[3] or ts
                r[5] = "Present"
        else:
            for r in day_rows:
                r[4] = ts
    return rows


@settings(max_examples=6, deadline=None)
@given(st.lists(case, min_size=20, max_size=60))
def test_fold_equals_replay(spark, cases):
    stored, punches, seq = [], [], 100
    for emp, (state, clicks) in enumerate(cases, start=1):
        stored += stored_rows(emp, state, emp * 10)
        for day_off, minute, kind in clicks:
            seq += 1
            ts = T0 + dt.timedelta(days=day_off, minutes=minute)
            punches.append((seq, emp, ts, kind))
    expected = replay([list(r) for r in stored], punches)
    change = apply_punches(frame(spark, "attendance", stored), frame(spark, "punches", punches))
    got = change.table.collect()
    high = max([r[0] for r in stored], default=0)
    low = min([p[0] for p in punches], default=0)

    def with_id(r):
        # New rows are numbered from the seq of their first check-in.
        rid = high + 1 + r[0][1] - low if isinstance(r[0], tuple) else r[0]
        return (rid, *r[1:])

    want = sorted(with_id(r) for r in expected)
    assert sorted(tuple(r) for r in got) == want


def test_result_does_not_depend_on_partitioning(spark):
    from tests.conftest import data_dir
    from staffgrid.sources.tables import load
    d = data_dir("sf0.001")
    att, pun = load(spark, d, "attendance"), load(spark, d, "punches")
    one = apply_punches(att.coalesce(1), pun.coalesce(1)).table.collect()
    many = apply_punches(att.repartition(7), pun.repartition(13, "seq")).table.collect()
    assert sorted(one) == sorted(many)


def test_time_ordered_split_changes_only_new_ids(spark):
    """Folding a log in two time-ordered parts equals folding it at once."""
    from pyspark.sql import functions as F
    from staffgrid.sources.tables import load
    from tests.conftest import data_dir
    d = data_dir("sf0.001")
    att, pun = load(spark, d, "attendance"), load(spark, d, "punches")
    cut = F.lit("2024-04-10 00:00:00").cast("timestamp_ntz")
    early, late = pun.filter(F.col("ts") < cut), pun.filter(~(F.col("ts") < cut) | F.col("ts").isNull())
    once = apply_punches(att, pun).table.drop("attendance_id").collect()
    first = apply_punches(att, early).table.checkpoint(eager=True)
    twice = apply_punches(first, late).table.drop("attendance_id").collect()
    assert sorted(once) == sorted(twice)
