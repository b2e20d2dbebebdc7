"""Sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_writer(sink_dir: str, transform: Callable[[DataFrame], DataFrame],
                 persist: bool = False) -> Callable:
    """A foreachBatch function that writes each micro-batch to its own folder.

    The folder is named by batch id and written in overwrite mode, so a batch
    that Spark re-runs after a failure replaces its earlier partial output.
    With ``persist`` the micro-batch is kept for the duration of the call,
    for transforms that read it more than once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if persist:
            batch = batch.persist()
        try:
            transform(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
        finally:
            if persist:
                batch.unpersist()
    return write


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """For each key, the row of the largest ``order`` value (a partial aggregate)."""
    values = [c for c in df.columns if c not in keys and c != order]
    best = F.max_by(F.struct(*values), F.col(order))
    return df.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{c}") for c in values])


def event_time(ts: Column) -> Column:
    """A zone-less timestamp as an instant whose UTC clock equals its wall clock.

    Watermarks need TIMESTAMP; reading the wall clock as UTC makes one-day
    windows (aligned to UTC midnight) equal calendar dates in any session zone.
    """
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(ts).cast("long") * 3600 + F.minute(ts) * 60 + F.second(ts)
    micros_of_day = seconds * 1_000_000 + F.date_format(ts, "SSSSSS").cast("long")
    return F.timestamp_micros(day * 86_400_000_000 + micros_of_day)


def read_batches(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """All per-batch folders of a sink with a ``batch_id`` column; empty before the first."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(sink_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
