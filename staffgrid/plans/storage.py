"""Storage jobs: typed scans and partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgrid.sources.sinks import write_table as write
from staffgrid.sources.tables import load
from staffgrid.sources.xml import read_xml_export
from staffgrid.workspace import new_location


def scan_table(spark: SparkSession, tables_dir: str, name: str = "schedules") -> DataFrame:
    """A core table read with its declared schema (the file's types must match)."""
    return load(spark, tables_dir, name)


def write_table(spark: SparkSession, tables_dir: str, name: str = "attendance") -> DataFrame:
    """Write a daily table partitioned by work_date to a new folder; read it back."""
    return write(load(spark, tables_dir, name), new_location(spark, f"{name}_by_date"))


def load_xml_export(spark: SparkSession, export_path: str, name: str = "shifts") -> DataFrame:
    """A core table from a dataset XML export, times back in seconds."""
    return read_xml_export(spark, export_path, name)
