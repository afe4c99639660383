"""Reading the Parquet tables a job is given."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; projections and filters applied later
    are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def local_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows that are already on the driver; reading them starts no Python workers."""
    types = to_arrow_schema(schema)
    columns = zip(*rows) if rows else [()] * len(schema)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types), schema)


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """(directory, file pattern) for streaming table ``name`` of ``folder``:
    the table's own directory when it is one, else its single file."""
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(hadoop_path):
        return path, "*.parquet"
    return folder, f"{name}.parquet"
