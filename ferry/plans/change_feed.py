"""A table's changes as messages, from the snapshots that its loads leave behind.

The folder of a feed holds one snapshot per load.  A load first writes the table
as it is now, compares what it wrote with the last committed snapshot, publishes
the differences and only then commits.  After a crash the next load compares with
the same snapshot again, so a change may be sent twice but is never lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.snapshots import change_message, snapshot_changes
from ferry.streaming.runner import rows_if_any

COMMITS = "load long, snapshot string"


class ChangeFeed:
    """The changes of one table, in a shared folder.

    ``keys`` identify a row.  Changes go to ``topic`` of ``sink``.
    """

    def __init__(self, folder: str, keys: list[str], sink, topic: str):
        self.folder, self.keys, self.sink, self.topic = folder.rstrip("/"), list(keys), sink, topic

    def _last(self, spark: SparkSession) -> tuple[int, str | None]:
        commits = rows_if_any(lambda: spark.read.schema(COMMITS).json(f"{self.folder}/commits"), spark, COMMITS)
        return commits.orderBy(F.desc("load")).select("load", "snapshot").first() or (0, None)

    def snapshot(self, spark: SparkSession) -> DataFrame | None:
        """The table as the last committed load saw it, or None before the first."""
        path = self._last(spark)[1]
        return None if path is None else spark.read.parquet(f"{self.folder}/{path}")

    def _write(self, table: DataFrame) -> str:
        path = f"snapshots/{uuid.uuid4().hex}"
        table.write.parquet(f"{self.folder}/{path}")
        return path

    def _commit(self, spark: SparkSession, load: int, path: str) -> None:
        line = spark.range(1, numPartitions=1).select(F.lit(load).cast("long").alias("load"), F.lit(path).alias("snapshot"))
        line.write.json(f"{self.folder}/commits/commit={uuid.uuid4().hex}")

    def start(self, table: DataFrame) -> None:
        """Keep ``table`` for the next comparison without publishing anything, for consumers that have its rows already."""
        spark = table.sparkSession
        self._commit(spark, self._last(spark)[0] + 1, self._write(table))

    def publish(self, table: DataFrame) -> None:
        """Publish how ``table`` differs from the last snapshot, and keep it; without a snapshot every row is an insert."""
        spark = table.sparkSession
        load, last = self._last(spark)
        path = self._write(table)
        new = spark.read.schema(table.schema).parquet(f"{self.folder}/{path}")
        old = spark.createDataFrame([], table.schema) if last is None else spark.read.parquet(f"{self.folder}/{last}")
        changes = snapshot_changes(old, new, self.keys)
        self.sink.write(changes.select(F.lit(self.topic).alias("topic"), change_message(changes).alias("value")))
        self._commit(spark, load + 1, path)
