"""Leave requests validated as they arrive.

Validation is row-local, so the stream applies the same rule as the batch
submission and emits one normalised row per request. The Parquet file sink
commits each micro-batch in its metadata log, so a re-run batch is written
exactly once. Leave ids are not generated here; the batch submission does
that when the accepted rows are appended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staffgrid.operators.leaves import validate_leave_requests
from staffgrid.schema import LEAVE_REQUESTS


def start_leave_stream(spark: SparkSession, request_dir: str, sink_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start validating leave requests from a folder of files; returns the running query."""
    reader = spark.readStream.schema(LEAVE_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    checked = validate_leave_requests(reader.parquet(request_dir))
    writer = (checked.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_leave_stream(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything the stream has committed, read through the sink's log."""
    schema = ("seq bigint, outcome string, employee_id bigint, type string, start_date date, "
              "end_date date, status string, reason string")
    try:
        return spark.read.schema(schema).parquet(sink_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
