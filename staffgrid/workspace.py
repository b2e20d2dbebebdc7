"""Where jobs write: new folders under the cluster's shared checkpoint folder.

Jobs never write over a location they read. Each output goes to a fresh folder
under ``spark.checkpoint.dir``, which on a cluster names shared storage that
survives the loss of any executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must name storage that the driver and all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run has used."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/staffgrid/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``, after making sure that there is a shared folder for it."""
    work_root(df.sparkSession)
    return df.checkpoint()
