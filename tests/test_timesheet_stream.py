"""The timesheet stream equals the batch timesheet, whatever the order and the micro-batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from staffgrid.streaming.timesheet import read_open_check_ins, read_timesheet_stream, start_timesheet_stream
from tests.frames import at, frame


def deliver(spark, folder: str, batches: list[list[tuple]], first: int = 0) -> None:
    for i, rows in enumerate(batches, first):
        frame(spark, "punches", rows).coalesce(1).write.parquet(f"{folder}/in/b{i}")
    start_timesheet_stream(spark, f"{folder}/in/*/*.parquet", f"{folder}/sink", f"{folder}/ckpt", files_per_batch=1).awaitTermination()


def test_a_check_out_may_come_first_and_too_late_punches_are_dropped(spark, scratch):
    deliver(spark, scratch, [[(1, None, at("2024-03-01T08:00"), "in")], [(2, 7, at("2024-03-02T06:00"), "out")], [(3, 7, at("2024-03-01T22:00"), "in")],
                             [(4, 8, at("2024-03-09T08:00"), "in")], [(5, 7, at("2024-03-01T23:00"), "in")]])
    assert sorted(map(tuple, read_timesheet_stream(spark, f"{scratch}/sink").collect())) == [
        (7, dt.date(2024, 3, 1), 480, 0), (7, dt.date(2024, 3, 2), 0, 0), (8, dt.date(2024, 3, 9), 0, 1)]
    assert read_open_check_ins(spark, f"{scratch}/sink").count() == 0
