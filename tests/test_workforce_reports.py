"""Timesheets, rosters, clean snapshots and duplicate staff against plain restatements and their own promises."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from staffgrid.operators import accounts, clean, rosters
from staffgrid.plans.common import tables
from tests.conftest import data_dir
from tests.frames import at, frame


def exploded(plan) -> int:
    """How many rows the executed plan's generators made."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return exploded(plan.executedPlan())
    if name.endswith("QueryStage"):
        return exploded(plan.plan())
    children = [plan.children().apply(i) for i in range(plan.children().length())]
    return (plan.metrics().apply("numOutputRows").value() if name == "Generate" else 0) + sum(map(exploded, children))


def test_rolling_a_roster_forward_twice_adds_nothing(spark):
    schedules, employees, leaves = tables(spark, data_dir("odd"), "schedules", "employees", "leaves")
    once = rosters.roll_forward_roster(schedules, employees, leaves, "2024-04-30").checkpoint()
    assert once.count() > schedules.count()
    assert rosters.roll_forward_roster(once, employees, leaves, "2024-04-30").count() == once.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_clean_snapshot_is_clean(spark, folder):
    first = clean.judge_rows(dict(zip(clean.ORDER, tables(spark, data_dir(folder), *clean.ORDER))))
    assert {r.fate for r in clean.fates(first).select("fate").distinct().collect()} == {"published", "repaired", "quarantined"}
    published = {name: df.filter("reason IS NULL").select("clean.*") for name, df in first.items()}
    assert [r.fate for r in clean.fates(clean.judge_rows(published)).select("fate").distinct().collect()] == ["published"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_likely_duplicates_equal_all_pairs(spark):
    # Made-up names over few letters, so that many are one edit apart.
    pick = random.Random(5)
    rows = [(i, f"u{i}", None, pick.choice(["", " "]) + "".join(pick.choices("aAéя  ", k=pick.randint(0, 6))) or None, "Employee", pick.choice([1, 2, None]))
            for i in range(1, 90)]
    keys = {i: (" ".join((name or "").lower().split()), department) for i, _, _, name, _, department in rows}
    group = {i: i for i, (name, _) in keys.items() if name}
    for _ in rows:
        for a, b in itertools.combinations(group, 2):
            if keys[a][1] == keys[b][1] and edits(keys[a][0], keys[b][0]) <= 1:
                group[a] = group[b] = min(group[a], group[b])
    shared = [g for g in group.values() if list(group.values()).count(g) > 1]
    got = accounts.likely_duplicate_staff(frame(spark, "employees", rows).repartition(3)).collect()
    assert shared and sorted(map(tuple, got)) == sorted((i, g) for i, g in group.items() if g in shared)


def test_names_without_a_character_are_not_broadcast(spark):
    # Made-up names, a third of them twice with one more letter; lists of their parts exceed the limit.
    rows = [(i, f"u{i}", None, f"{random.Random(i // 3).getrandbits(120):x}" + "z" * (i % 3 == 1), "Employee", 1) for i in range(6_000)]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "2MB")
    try:
        got = accounts.likely_duplicate_staff(frame(spark, "employees", rows)).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(map(tuple, got)) == [(i, i - i % 3) for i in range(6_000)]


def test_merging_accounts_again_removes_nothing(spark):
    names = ["employees", "schedules", "attendance", "leaves"]
    stored = dict(zip(names, tables(spark, data_dir("odd"), *names)))
    removed = accounts.removed_accounts(stored["employees"]).checkpoint()
    merged = accounts.merge_accounts(stored, removed)
    assert removed.count() and accounts.removed_accounts(merged["employees"]).count() == 0
    assert all(merged[n].count() == stored[n].count() for n in names[1:])
    assert merged["schedules"].join(removed, "employee_id", "left_semi").count() == 0
