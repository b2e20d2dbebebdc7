"""The attendance stream equals the batch fold, across batches and a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from staffgrid.operators.attendance import apply_punches
from staffgrid.streaming.attendance import read_attendance_stream, start_attendance_stream
from staffgrid.streaming.leaves import read_leave_stream, start_leave_stream
from staffgrid.operators.leaves import validate_leave_requests
from tests.frames import frame

T = dt.datetime(2024, 3, 4, 9, 0)


def minutes(m: int) -> dt.datetime:
    return T + dt.timedelta(minutes=m)


STORED = [(1, 1, T.date(), None, None, "Absent"), (2, 2, T.date(), minutes(-60), None, "Present"),
          (3, 2, T.date(), None, None, "Absent")]
# Arrival order (seq) differs from event order: a late, earlier check-in for
# employee 3 arrives in the last batch and must still win. Seq 5 is delivered
# twice.
BATCHES = [
    [(1, 3, minutes(30), "in"), (2, 1, minutes(0), "out"), (3, 4, minutes(10), "out")],
    [(4, 3, minutes(480), "out"), (5, 2, minutes(500), "out"), (5, 2, minutes(500), "out"),
     (6, 4, minutes(20), "in"), (7, None, minutes(5), "in"), (8, 3, minutes(40), "IN")],
    [(9, 3, minutes(-30), "in"), (10, 1, minutes(60), "in"), (11, 5, minutes(24 * 60 + 5), "in")],
]


def expected(spark, punches):
    folded = apply_punches(frame(spark, "attendance", STORED), frame(spark, "punches", punches)).table
    first = F.min(F.struct("attendance_id", "check_in", "check_out", "status"))
    base_days = {(r.employee_id, r.work_date) for r in frame(spark, "attendance", STORED).collect()}
    touched = {(p[1], p[2].date()) for p in punches if p[1] is not None and p[3] in ("in", "out")}
    rows = (folded.groupBy("employee_id", "work_date").agg(first.alias("r"))
            .select("employee_id", "work_date", "r.check_in", "r.check_out", "r.status").collect())
    return sorted(tuple(r) for r in rows if (r.employee_id, r.work_date) in touched
                  and ((r.employee_id, r.work_date) in base_days or r.check_in is not None))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_stream_equals_batch_fold_after_restart(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        run_restart_case(spark, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def run_restart_case(spark, scratch):
    base = frame(spark, "attendance", STORED)
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    for i, rows in enumerate(BATCHES[:2]):
        frame(spark, "punches", rows).coalesce(1).write.parquet(f"{src}/b{i}")
    start_attendance_stream(spark, f"{src}/*/*.parquet", base, sink, ckpt,
                            files_per_batch=1).awaitTermination()
    frame(spark, "punches", BATCHES[2]).coalesce(1).write.parquet(f"{src}/b2")
    start_attendance_stream(spark, f"{src}/*/*.parquet", base, sink, ckpt,
                            files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in read_attendance_stream(spark, sink).collect())
    assert got == expected(spark, [p for b in BATCHES for p in b])
    by_emp = {r[0]: r for r in got}
    assert by_emp[3][2] == minutes(-30)


def test_leave_stream_writes_each_request_once(spark, scratch):
    rows = [(1, 7, "Sick", T.date(), T.date(), " r "), (2, 7, "Flu", T.date(), T.date(), None),
            (3, 8, "Vacation", T.date(), None, None)]
    schema = "seq long, employee_id long, type string, start_date date, end_date date, reason string"
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.parquet(f"{src}/b0")
    start_leave_stream(spark, f"{src}/*/*.parquet", sink, ckpt).awaitTermination()
    spark.createDataFrame(rows[2:], schema).coalesce(1).write.parquet(f"{src}/b1")
    start_leave_stream(spark, f"{src}/*/*.parquet", sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_leave_stream(spark, sink).collect())
    want = sorted(tuple(r) for r in validate_leave_requests(spark.createDataFrame(rows, schema)).collect())
    assert got == want


def test_readers_before_the_first_batch(spark, scratch):
    from staffgrid.streaming.sign_in import read_sign_in_stream
    assert read_attendance_stream(spark, f"{scratch}/none").count() == 0
    assert read_sign_in_stream(spark, f"{scratch}/none").count() == 0
    assert read_leave_stream(spark, f"{scratch}/none").count() == 0


def test_frozen_table_stays_after_an_interrupted_first_start(spark, scratch):
    from staffgrid.sources.sinks import freeze
    # A start that was killed while it wrote leaves files without the marker of a complete write.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/base/0")
    assert freeze(spark.range(5), f"{scratch}/base").count() == 5
    assert freeze(spark.range(9), f"{scratch}/base").count() == 5
