"""Steps the text operators share: intermediate tables and shipped code."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from staffgrid.workspace import new_location


def ship(module: str) -> None:
    """Send ``module``'s functions to executors by value, so they need no copy of it."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


ship(__name__)


def packed(**arrays) -> bytes:
    """Named arrays of any lengths as one compressed buffer."""
    columns = {name: pa.array(a) for name, a in arrays.items()}
    table = pa.table({name: pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), a) for name, a in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(buffer: bytes) -> dict[str, np.ndarray]:
    """The arrays that :func:`packed` was given."""
    table = pa.ipc.open_stream(buffer).read_all()
    return {name: table.column(name).chunk(0).values.to_numpy(zero_copy_only=False) for name in table.column_names}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like :func:`stored`, in buckets of ``key``: later grouping by ``key`` reads them in place and shuffles no second copy.

    Only a catalog's tables can have buckets. The entry goes as soon as the table is read; its files stay.
    """
    spark, path = df.sparkSession, new_location(df.sparkSession, name)
    table = "spark_catalog.default." + path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).saveAsTable(table, format="parquet", path=path, compression="zstd")
    read = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return read
