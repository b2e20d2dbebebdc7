"""Typed scans, partitioned writes and the XML export reader."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staffgrid.sources.jdbc import typed_columns
from staffgrid.sources.sinks import write_table
from staffgrid.sources.tables import SchemaMismatch, load, scan_table
from staffgrid.sources.xml import duration_seconds, read_xml_export
from tests.conftest import data_dir
from tests.frames import at, day, frame


def test_scan_keeps_every_row_and_null(spark):
    df = load(spark, data_dir("odd"), "attendance")
    import duckdb
    n, nulls = duckdb.sql(f"SELECT count(*), count(*) FILTER (WHERE status IS NULL) FROM "
                          f"'{data_dir('odd')}/attendance.parquet'").fetchall()[0]
    assert df.count() == n and df.filter(F.col("status").isNull()).count() == nulls


def test_scan_rejects_other_types(spark, scratch):
    spark.range(3).select(F.col("id").cast("int").alias("department_id"),
                          F.lit("x").alias("name")).write.parquet(f"{scratch}/departments.parquet")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, f"{scratch}/departments.parquet", "departments")


def test_write_round_trip_partitioned_by_date(spark, scratch):
    rows = [(1, 7, day("2024-03-04"), at("2024-03-04 09:00:00.123456"), None, "Present"),
            (1, 7, day("2024-03-04"), at("2024-03-04 09:00:00.123456"), None, "Present"),
            (2, 8, day("2024-03-05"), None, None, None)]
    df = frame(spark, "attendance", rows)
    back = write_table(df, f"{scratch}/att")
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.schema == df.schema
    assert sorted(p for p in os.listdir(f"{scratch}/att") if p.startswith("work_date=")) == \
        ["work_date=2024-03-04", "work_date=2024-03-05"]
    with pytest.raises(Exception):
        write_table(back, f"{scratch}/att")


def test_write_refuses_its_own_input(spark, scratch):
    df = frame(spark, "departments", [(1, "A")])
    df.write.parquet(f"{scratch}/dep")
    with pytest.raises(AnalysisException):
        write_table(spark.read.parquet(f"{scratch}/dep"), f"{scratch}/dep", None)
    assert spark.read.parquet(f"{scratch}/dep").count() == 1


def test_files_of_different_types_fail_the_scan(spark, scratch):
    for kind in ("bigint", "int"):
        spark.sql(f"SELECT CAST(1 AS {kind}) department_id, 'A' name").write.mode("append").parquet(f"{scratch}/dep")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, f"{scratch}/dep", "departments")


def test_duration_text(spark):
    texts = ["PT22H0M59S", "PT0S", "PT9H30M", "PT45S", "PT1H2M3.5S", "P1DT1H", "9:00", "PT", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(duration_seconds("t")).collect()]
    assert got == [79259, 0, 34200, 45, 3723, 90000, None, None, None]


def test_xml_export_round_trip(spark, scratch):
    # A small export written the way a dataset export lays rows out.
    xml = ("<?xml version=\"1.0\" standalone=\"yes\"?>\n<Export>\n"
           "  <Shifts><ShiftId>1</ShiftId><Name>Late  </Name><StartTime>PT14H0M0S</StartTime>"
           "<EndTime>PT22H0M59S</EndTime><BreakMinutes>-5</BreakMinutes></Shifts>\n"
           "  <Shifts><ShiftId>2</ShiftId><Name>Night</Name><StartTime>PT22H</StartTime>"
           "<EndTime>PT0S</EndTime><BreakMinutes>45</BreakMinutes></Shifts>\n</Export>\n")
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/export.xml", "w", encoding="utf-8") as f:
        f.write(xml)
    got = sorted(tuple(r) for r in read_xml_export(spark, f"{scratch}/export.xml", "shifts").collect())
    assert got == [(1, "Late  ", 50400, 79259, -5), (2, "Night", 79200, 0, 45)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_database_times_become_seconds_since_midnight(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = spark.sql("SELECT 1 AS ShiftId, 'Day' AS Name, TIMESTAMP '1970-01-01 09:05:07' AS StartTime, "
                        "TIMESTAMP_NTZ '1970-01-01 22:00:59' AS EndTime, 30 AS BreakMinutes")
        got = typed_columns(raw, "shifts")
        assert got.schema.names == ["shift_id", "name", "start_time", "end_time", "break_minutes"]
        assert tuple(got.first()) == (1, "Day", 32707, 79259, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
