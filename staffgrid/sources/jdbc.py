"""Operational database tables, read in parallel key-range slices.

The database names tables and columns in PascalCase (``Employees``,
``EmployeeId``...). A read splits the key range into slices, each a separate
query on its own task; Spark's column partitioning leaves the first and last
slice open-ended and puts null keys in the first, so every row is read exactly
once whatever the number of slices. Columns are renamed to snake_case and cast
to the declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffgrid.schema import CORE_TABLES
from staffgrid.sources.xml import pascal


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key, computed by the database in one row."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    lo, hi = row[0], row[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def typed_columns(raw: DataFrame, name: str) -> DataFrame:
    """Database rows with the names and types of core table ``name``.

    Databases return a time of day as a timestamp; its clock time in the
    session's zone, in which it was read, becomes seconds since midnight.
    """
    found = {f.name.lower(): f for f in raw.schema.fields}

    def typed(target: T.StructField) -> Column:
        source = found[pascal(target.name).lower()]
        value = F.col(source.name)
        if isinstance(source.dataType, (T.TimestampType, T.TimestampNTZType)) and isinstance(target.dataType, T.IntegerType):
            value = F.hour(value) * 3600 + F.minute(value) * 60 + F.second(value)
        return value.cast(target.dataType).alias(target.name)

    return raw.select(*map(typed, CORE_TABLES[name].schema.fields))


def read_jdbc(spark: SparkSession, url: str, name: str, num_slices: int = 8,
              db_table: str | None = None, bounds: tuple[int, int] | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Load core table ``name`` from a database in ``num_slices`` key ranges."""
    spec = CORE_TABLES[name]
    table = db_table or pascal(name)
    key = pascal(spec.key)
    lo, hi = bounds or key_bounds(spark, url, table, key, properties)
    raw = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                          numPartitions=max(1, num_slices), properties=properties or {})
    return typed_columns(raw, name)


def write_jdbc(df: DataFrame, url: str, name: str, db_table: str | None = None,
               properties: dict[str, str] | None = None) -> None:
    """Append rows of core table ``name`` to a database table, PascalCase columns.

    Each task inserts its own partition in batches; keys the database
    generates should be left out of ``df``.
    """
    spec = CORE_TABLES[name]
    out = df.select(*[F.col(f.name).alias(pascal(f.name)) for f in spec.schema.fields
                      if f.name in df.columns])
    out.write.jdbc(url, db_table or pascal(name), mode="append", properties=properties or {})
