"""Worked time per employee and date kept current from a stream of punches.

Each micro-batch adds its punches to a log with a folder per date, works out
anew the days that they can change, and reports check-ins that stayed open. A
punch pairs with neighbours less than 24 hours away, so it changes its own date
and those beside it; only the folders around these are read. Pairing is the
batch job's, which spreads a busy account over many tasks.

Punches may come ``lateness`` after later ones; older ones are dropped. Once no
accepted punch can close a check-in any more it is reported, once, and its
folder isn't read again. A repeated micro-batch replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staffgrid.operators.attendance import usable_punches
from staffgrid.operators.timesheets import DAY, begins_stretch, ordered_punches, worked_days
from staffgrid.schema import PUNCHES
from staffgrid.streaming.common import latest_per_key, read_batches

ONE_DAY = dt.timedelta(days=1)
#: Accepted punches; the last two columns name their folder.
LOG = T.StructType([*PUNCHES.fields, T.StructField("work_date", T.DateType()), T.StructField("batch_id", T.LongType())])
DAYS = T.StructType([T.StructField("employee_id", T.LongType()), T.StructField("work_date", T.DateType()),
                     T.StructField("worked_minutes", T.LongType()), T.StructField("n_unpaired", T.LongType())])
OPEN = T.StructType([T.StructField("employee_id", T.LongType()), T.StructField("check_in", T.TimestampNTZType())])


def _at(ts: dt.datetime) -> Column:
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def _around(dates: set[dt.date], reach: int) -> set[dt.date]:
    return {d + i * ONE_DAY for d in dates for i in range(-reach, reach + 1)}


def _logged(spark: SparkSession, sink_dir: str, dates: set[dt.date]) -> DataFrame:
    """The log's folders of ``dates``, at least one of which must have punches."""
    names = ",".join(sorted(d.isoformat() for d in dates))
    return spark.read.schema(LOG).option("basePath", f"{sink_dir}/punches").parquet(f"{sink_dir}/punches/work_date={{{names}}}")


def changed_days(log: DataFrame, new: DataFrame) -> DataFrame:
    """Worked time of the days that the punches ``new``, which ``log`` has too, can change."""
    beside = F.explode(F.array(*[F.date_add("work_date", i) for i in (-1, 0, 1)]))
    touched = new.select("employee_id", beside.alias("work_date")).distinct()
    own = log.join(new.select("employee_id").distinct(), "employee_id", "left_semi")
    return worked_days(own).join(touched, DAY, "left_semi")


def open_check_ins(log: DataFrame, after: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Check-ins later than ``after`` and up to ``until`` that no check-out closed within 24 hours."""
    due = (F.col("ts") <= _at(until)) if after is None else (F.col("ts") > _at(after)) & (F.col("ts") <= _at(until))
    return ordered_punches(log).filter((F.col("kind") == "in") & ~begins_stretch() & due).select("employee_id", F.col("ts").alias("check_in"))


def timesheet_writer(sink_dir: str, lateness: dt.timedelta):
    """A foreachBatch function that brings the log, the days and the open check-ins up to date."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        save = lambda df, name: df.write.mode("overwrite").parquet(f"{sink_dir}/{name}/batch_id={batch_id}")
        latest = spark.read.parquet(f"{sink_dir}/clock/batch_id={batch_id - 1}").first()["latest"] if batch_id else None
        accepted = batch if latest is None else batch.filter(F.col("ts") >= _at(latest - lateness))
        newest = dict(map(tuple, accepted.groupBy("work_date").agg(F.max("ts")).collect()))          # one row per date
        now = max([*newest.values(), *([latest] if latest else [])], default=None)
        if newest:
            (accepted.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*LOG.names)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("work_date", "batch_id").parquet(f"{sink_dir}/punches"))
            log = _logged(spark, sink_dir, _around(set(newest), 2))
            save(changed_days(log, log.filter(F.col("batch_id") == batch_id)), "days")
            # A check-in is final when a check-out in time would be too late to be accepted.
            after, until = latest and latest - lateness - ONE_DAY, now - lateness - ONE_DAY
            if after is None or after < until:
                first = after.date() if after else min(newest)
                due = {first + i * ONE_DAY for i in range((until.date() - first).days + 2)}
                save(open_check_ins(_logged(spark, sink_dir, due | set(newest)), after, until), "open")
        save(spark.range(1).select((F.lit(None).cast("timestamp_ntz") if now is None else _at(now)).alias("latest")), "clock")
    return write


def start_timesheet_stream(spark: SparkSession, punch_dir: str, sink_dir: str, checkpoint_dir: str,
                           lateness: dt.timedelta = dt.timedelta(days=4), files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder of punch files; returns the running query."""
    reader = spark.readStream.schema(PUNCHES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (usable_punches(reader.parquet(punch_dir)).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(timesheet_writer(sink_dir, lateness)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_timesheet_stream(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current worked_minutes and n_unpaired per employee and date."""
    return latest_per_key(read_batches(spark, f"{sink_dir}/days", DAYS), DAY).select(*DAYS.names)


def read_open_check_ins(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Check-ins reported as never closed: employee_id, check_in."""
    return read_batches(spark, f"{sink_dir}/open", OPEN).select(*OPEN.names)
