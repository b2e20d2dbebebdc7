"""Dataset XML exports: one element per row, times written as xs:duration.

An export holds one element per row (named after the table, for example
``Shifts``) with one child element per column in PascalCase. Times of day are
written as durations such as ``PT22H0M59S`` or ``PT0S``; they are read back as
seconds since midnight. Text is kept as written, surrounding spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffgrid.functions.text import col_of
from staffgrid.schema import CORE_TABLES

# xs:duration limited to days, hours, minutes and seconds (fraction dropped).
DURATION = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:\.[0-9]+)?S)?)?$"
TIME_COLUMNS = {"start_time", "end_time", "planned_start", "planned_end"}


def pascal(name: str) -> str:
    """snake_case to the PascalCase names of exports and databases."""
    return "".join(p.capitalize() for p in name.split("_"))


def duration_seconds(c: Column | str) -> Column:
    """An xs:duration text as whole seconds, null when it does not parse."""
    t = F.trim(col_of(c))

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(t, DURATION, i).try_cast("int"), F.lit(0))

    total = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(t.rlike(DURATION) & (t != "P") & (t != "PT"), total.cast("int"))


def read_xml_export(spark: SparkSession, path: str, name: str,
                    row_tag: str | None = None) -> DataFrame:
    """Read one table of a dataset XML export with the table's declared schema."""
    spec = CORE_TABLES[name]
    fields = []
    for f in spec.schema.fields:
        t = T.StringType() if f.name in TIME_COLUMNS else f.dataType
        fields.append(T.StructField(pascal(f.name), t, True))
    raw = (spark.read.format("xml")
           .option("rowTag", row_tag or pascal(name))
           .option("ignoreSurroundingSpaces", "false")
           .option("mode", "FAILFAST")
           .schema(T.StructType(fields))
           .load(path))
    cols = []
    for f in spec.schema.fields:
        c = F.col(pascal(f.name))
        cols.append((duration_seconds(c) if f.name in TIME_COLUMNS else c.cast(f.dataType))
                    .alias(f.name))
    return raw.select(*cols)
