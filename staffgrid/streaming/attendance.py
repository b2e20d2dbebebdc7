"""Daily attendance kept current from a stream of punches.

The stream keeps, per employee-day, the first check-in and the last
check-out as ``(ts, seq)`` structs: the same partial aggregate as the batch
fold, held in the state store. Each micro-batch emits the employee-days it
changed (update mode); the batch function joins them with the base
snapshot's record of that day and applies the batch fold's per-day rule, so a
late but earlier check-in still wins. The base is the fixed input snapshot,
never the stream's own earlier output.

Event time is the punch's wall clock; a watermark of ``lateness`` bounds the
state, and punches for a day the watermark has closed are dropped (re-run the
batch fold for that day to repair it). Repeated deliveries of a seq are
identical rows and do not change a min or max, so they count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staffgrid.operators.attendance import fold_day, usable_punches
from staffgrid.schema import PUNCHES
from staffgrid.sources.sinks import freeze
from staffgrid.streaming.common import batch_writer, event_time, latest_per_key, read_batches

DAY = ["employee_id", "work_date"]
OUTPUT = ["employee_id", "work_date", "check_in", "check_out", "status"]


def base_days(attendance: DataFrame) -> DataFrame:
    """The base record of each employee-day: the one with the lowest attendance_id."""
    first = F.min(F.struct("attendance_id", "check_in", "check_out", "status"))
    return (attendance.groupBy(*DAY).agg(first.alias("b"))
            .select(*DAY, F.col("b.check_in").alias("base_in"),
                    F.col("b.check_out").alias("base_out"), F.col("b.status").alias("base_status"),
                    F.lit(True).alias("_stored")))


def fold_updates(updates: DataFrame, base: DataFrame) -> DataFrame:
    """Apply the per-day rule to the employee-days a micro-batch changed.

    The changed days must all be kept, so the join is an outer join that
    cannot broadcast them; instead the base is cut to the period that the
    batch spans, which prunes its work_date folders before the scan.
    """
    first, last = updates.agg(F.min("work_date"), F.max("work_date")).first()
    base = base.filter(F.col("work_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    joined = updates.join(base, DAY, "left")
    stored = F.col("_stored").isNotNull()
    cols = fold_day(stored, F.col("first_in"), F.col("last_out"),
                    F.col("base_in"), F.col("base_out"), F.col("base_status"))
    return (joined.filter(stored | F.col("first_in").isNotNull())
            .select(*DAY, *cols))


def frozen_base(base: DataFrame, checkpoint_dir: str) -> DataFrame:
    """The base records per day, written once beside the stream's checkpoint.

    Every micro-batch joins its changed days with this table, so it is derived
    from the base snapshot once, not per batch, and a restarted stream reuses
    the same records. It is partitioned by work_date: a micro-batch touching
    a few dates reads only those folders.
    """
    return freeze(base_days(base), f"{checkpoint_dir}/base_days", "work_date")


def start_attendance_stream(spark: SparkSession, punch_dir: str, base: DataFrame,
                            sink_dir: str, checkpoint_dir: str, lateness: str = "4 days",
                            files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder of punch files; returns the running query.

    ``base`` is the fixed attendance snapshot the punches apply to; its
    per-day records are frozen beside the checkpoint on the first start.
    """
    reader = spark.readStream.schema(PUNCHES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    punches = usable_punches(reader.parquet(punch_dir)).withColumn("_ev", event_time(F.col("ts")))
    is_in = F.col("kind") == "in"
    stamp = F.struct(F.col("ts"), F.col("seq"))
    days = (punches.withWatermark("_ev", lateness)
            .groupBy(F.window("_ev", "1 day"), *DAY)
            .agg(F.min(F.when(is_in, stamp)).alias("first_in"),
                 F.max(F.when(~is_in, stamp)).alias("last_out"))
            .drop("window"))
    base_by_day = frozen_base(base, checkpoint_dir)
    writer = (days.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(batch_writer(sink_dir, lambda b: fold_updates(b, base_by_day),
                                         persist=True)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


OUTPUT_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("work_date", T.DateType()),
    T.StructField("check_in", T.TimestampNTZType()), T.StructField("check_out", T.TimestampNTZType()),
    T.StructField("status", T.StringType())])


def read_attendance_stream(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current attendance per employee-day: each day's newest emitted row."""
    out = read_batches(spark, sink_dir, OUTPUT_SCHEMA)
    return latest_per_key(out, DAY).select(*OUTPUT)
