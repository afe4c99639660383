"""Driving streaming queries to Parquet folders or Kafka with a checkpoint.

``trigger(availableNow=True)`` processes what the source holds and stops; the
checkpoint records progress, so a later start resumes where the last stopped
and the file sink's commit log keeps each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _start(writer: DataStreamWriter, checkpoint: str, name: str | None, every: str | None, wait: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    if wait:
        query.awaitTermination()
    return query


def run_append(stream: DataFrame, sink_path: str, checkpoint: str, name: str | None = None,
               partition_by: list[str] | None = None, wait: bool = True, every: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder.

    The query stops when the source is drained, or with ``every`` (such as
    '1 minute') goes on and looks for new messages that often.  With
    ``wait=False`` the started query is returned instead of awaited.
    """
    writer = stream.writeStream.format("parquet").option("path", sink_path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, name, every, wait)


def run_distinct(stream: DataFrame, keys: list[str], sink_path: str, checkpoint: str,
                 then: Callable[[DataFrame, int], None] | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append the rows whose ``keys`` no earlier row had, however long ago that was.

    The sink itself remembers what was seen, so nothing is kept in memory.  The
    last key should grow with time: a micro-batch reads only earlier rows within
    its own range of that key.  Each writes a folder of its own, which a retry
    overwrites.  ``prepare`` may change other columns of the new rows before they are
    written.  ``then`` gets what was written, and the micro-batch's number.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(keys)
        if batch_id:
            low, high = batch.agg(F.min(keys[-1]), F.max(keys[-1])).first()
            last = F.col(keys[-1])
            seen = (batch.sparkSession.read.parquet(sink_path)
                    .where((F.col("batch") < batch_id) & (last.between(low, high) | last.isNull()))
                    .select([F.col(k).alias(f"seen_{k}") for k in keys]))
            new = new.join(seen, [F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in keys], "left_anti")
        if prepare:
            new = prepare(new)
        path = f"{sink_path}/batch={batch_id}"
        new.write.mode("overwrite").parquet(path)
        if then:
            then(batch.sparkSession.read.schema(new.schema).parquet(path), batch_id)

    _start(stream.writeStream.foreachBatch(write), checkpoint, None, None, True)


def run_complete(stream: DataFrame, table_path: str, checkpoint: str, name: str | None = None) -> None:
    """Keep a streaming aggregate's whole result in a Parquet folder.

    Every micro-batch rewrites the table from the aggregate's state, which the
    checkpoint keeps across restarts.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    _start(stream.writeStream.outputMode("complete").foreachBatch(write), checkpoint, name, None, True)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a streaming sink committed, or an empty frame before the first commit."""
    return rows_if_any(lambda: spark.read.schema(schema).parquet(path), spark, schema)


def rows_if_any(read: Callable[[], DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    """What ``read`` gives, or an empty frame if its folder or files don't exist yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def run_to_kafka(stream: DataFrame, brokers: str, checkpoint: str, name: str | None = None,
                 wait: bool = True, every: str | None = None) -> StreamingQuery:
    """Write a ``(topic, value)`` stream to the Kafka topics its rows name
    (needs Spark's Kafka connector); delivery is at least once."""
    writer = (stream.select("topic", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers))
    return _start(writer, checkpoint, name, every, wait)
