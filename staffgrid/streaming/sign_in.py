"""Sign-in attempts verified as they arrive against a fixed account snapshot.

Each micro-batch runs the batch verification unchanged (login resolution,
native checks, PBKDF2 only for hashed credentials), so the stream's result
equals the batch result over all attempts. Output is written per batch id.
The account id that each login key opens is derived once and written beside the
checkpoint. Credentials are never copied there: a micro-batch reads those of the
accounts it needs from the employees snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staffgrid.functions.text import form_login_key
from staffgrid.operators.credentials import verify_credentials
from staffgrid.operators.staff import account_winners
from staffgrid.schema import LOGIN_ATTEMPTS
from staffgrid.sources.sinks import freeze
from staffgrid.streaming.common import batch_writer, latest_per_key, read_batches


def verify_batch(attempts: DataFrame, employees: DataFrame, opened: DataFrame) -> DataFrame:
    """Verify attempts, reading only the accounts that ``opened`` (login_key, employee_id) gives for them."""
    keys = attempts.select(form_login_key("login").alias("login_key"))
    needed = opened.join(keys, "login_key", "left_semi").select("employee_id")
    return verify_credentials(attempts, employees.join(needed, "employee_id", "left_semi"))


def start_sign_in_stream(spark: SparkSession, attempt_dir: str, employees: DataFrame,
                         sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start verifying sign-in attempts from a folder of files; returns the running query."""
    reader = spark.readStream.schema(LOGIN_ATTEMPTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    attempts = reader.parquet(attempt_dir)
    opened = freeze(account_winners(employees).select("login_key", "employee_id"), f"{checkpoint_dir}/accounts")
    writer = (attempts.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(sink_dir, lambda b: verify_batch(b, employees, opened))))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


OUTPUT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("employee_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("panel", T.StringType())])


def read_sign_in_stream(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per attempt seq, from the newest batch that wrote it."""
    out = read_batches(spark, sink_dir, OUTPUT_SCHEMA)
    return latest_per_key(out, ["seq"]).select("seq", "employee_id", "outcome", "panel")
