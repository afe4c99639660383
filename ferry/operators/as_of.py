"""Joining each event with the latest record as it stood when the event came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(events: DataFrame, records: DataFrame, key: str, at: str, changed: str, tie: str) -> DataFrame:
    """``events`` with ``record``: of the ``records`` with the same ``key``, the one that ``changed`` last up to ``at``.

    Among records that changed at once the greatest ``tie`` counts.  Every event gives
    one row; ``record`` is null without a key or an earlier record.

    Time is cut into hours, so that a busy key is sorted hour by hour.  What stood at the
    start of an hour is handed on from the hours before, with one row for each.
    """
    def hour(column: str):
        return F.date_trunc("hour", column).alias("hour")

    record = F.struct(changed, tie, F.struct(*records.columns).alias("row"))
    known = records.where(F.col(key).isNotNull() & F.col(changed).isNotNull()).select(
        F.col(key).alias("key"), hour(changed), F.col(changed).alias("time"), record.alias("record"))
    asked = events.select(F.col(key).alias("key"), hour(at), F.col(at).alias("time"), F.struct("*").alias("event"))
    hours = (known.groupBy("key", "hour").agg(F.max("record").alias("record"))
             .unionByName(asked.select("key", "hour").distinct(), allowMissingColumns=True)
             .groupBy("key", "hour").agg(F.max("record").alias("record")))
    earlier = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("key", "hour", F.col("hour").alias("time"), F.max("record").over(earlier).alias("record"))
    rows = known.unionByName(carried.where("record is not null")).unionByName(asked, allowMissingColumns=True)
    # At one instant, records come before events.
    so_far = (Window.partitionBy("key", "hour").orderBy("time", F.col("event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("record", F.max("record").over(so_far)).where("event is not null")
    return found.select("event.*", F.col("record.row").alias("record"))
