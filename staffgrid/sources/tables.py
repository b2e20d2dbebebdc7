"""Typed scans of the workforce tables and request logs."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staffgrid.schema import schema_of


class SchemaMismatch(ValueError):
    """A stored file's column types differ from the declared schema."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        have = {f.name: f.dataType for f in stored.fields}
        return all(f.name in have and _same_type(have[f.name], f.dataType)
                   for f in declared.fields)
    return type(stored) is type(declared)


def check_stored_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail when the file lacks a declared column or stores it with another type.

    Only the Parquet footers are read, those of every file. Spark would otherwise widen some types
    silently (INT read as BIGINT); a table with the wrong type is an error.
    """
    try:
        files = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
        raise SchemaMismatch(f"{path}: its files differ in the type of a column") from e
    stored = {f.name: f.dataType for f in files.fields}
    bad = [f"{f.name}: stored {stored.get(f.name)}, declared {f.dataType}"
           for f in schema.fields
           if f.name not in stored or not _same_type(stored[f.name], f.dataType)]
    if bad:
        raise SchemaMismatch(f"{path}: " + "; ".join(bad))


def scan_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema, keeping every row and null.

    Nothing is trimmed, deduplicated or filtered; required columns may still
    hold nulls, which ``check_constraints`` reports. Filters and column choices
    applied later are pushed into the Parquet scan.
    """
    schema = schema_of(name)
    check_stored_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return scan_table(spark, table_path(tables_dir, name), name)
