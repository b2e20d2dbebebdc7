"""Staff tables without names, logins, credentials, reasons or real staff ids.

A person's id in the copy is the HMAC-SHA-256 of the staff id under a secret
key, so it is the same in every table and needs no mapping. The key is a row of
a DataFrame and enters a plan as a subquery: neither a plan nor Spark's event
log shows it.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEFT_OUT = ("login", "password_hash", "full_name", "reason")
KEY = "inner binary, outer binary"


def secret_key(spark: SparkSession, key: bytes | None = None) -> DataFrame:
    """One row with the two padded forms of a 64-byte HMAC key; a new random key by default."""
    key = key or secrets.token_bytes(64)
    if len(key) != 64:
        raise ValueError("the key must have 64 bytes")
    return spark.createDataFrame([tuple(bytes(b ^ pad for b in key) for pad in (0x36, 0x5C))], KEY)


def person_id(employee_id: Column, key: DataFrame) -> Column:
    """The pseudonym of a staff id as 64 hex digits; null stays null."""
    inner, outer = key.select("inner").scalar(), key.select("outer").scalar()
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(employee_id.cast("string"), "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def pseudonymised(table: DataFrame, key: DataFrame) -> DataFrame:
    """``table`` with ``person_id`` for ``employee_id`` and without the columns that identify a person."""
    columns = [person_id(F.col(c), key).alias("person_id") if c == "employee_id" else F.col(c) for c in table.columns if c not in LEFT_OUT]
    return table.select(*columns)


def persons(employees: DataFrame, schedules: DataFrame, attendance: DataFrame, leaves: DataFrame) -> DataFrame:
    """One row per person of the copy: role and department, and their rows in each table."""
    own = employees.select("person_id", F.struct("role", "department_id").alias("staff"), F.lit("employees").alias("name"))
    rest = {"schedules": schedules, "attendance": attendance, "leaves": leaves}
    rows = reduce(DataFrame.unionByName, (t.select("person_id", F.lit(n).alias("name")) for n, t in rest.items())).unionByName(own, allowMissingColumns=True)
    return (rows.filter(F.col("person_id").isNotNull()).groupBy("person_id")
            .agg(F.max("staff").alias("staff"), *[F.count_if(F.col("name") == n).alias(f"n_{n}") for n in rest])
            .select("person_id", "staff.role", "staff.department_id", *[f"n_{n}" for n in rest]))
