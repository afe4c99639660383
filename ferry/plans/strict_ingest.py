"""Loads that go on after the last row sent, instead of from its timestamp.

A timestamp cursor alone is inclusive: rows tied with it are sent again by every
load.  Here the cursor also holds the key of the last row, so a table that did not
change gives nothing new.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferry.functions.timefmt import DEFAULT_NOW, epoch_micros
from ferry.operators.extract import strict_cursor_extract
from ferry.plans import table_ingest as TI
from ferry.plans.inputs import KEY_COLUMNS, credentials_key, registry, table_reader
from ferry.session import fresh_dir
from ferry.sources.jdbc import ColumnNotFound, TableSpec
from ferry.sources.topics import ParquetTopicSink
from ferry.streaming.runner import rows_if_any

PROGRESS = "load long, source_id string, records long, at_micros long, key long"


@dataclass(frozen=True)
class KeyCursor:
    """How far a source has been sent: the greatest timestamp (UTC microseconds) and the greatest key at it."""

    at_micros: int | None = None
    key: int | None = None


class RowsAfter:
    """Reads a source's rows after a cursor, and notes the cursor that they lead to."""

    def __init__(self, reader, key_column: str, cursor: KeyCursor):
        self.reader, self.key_column, self.cursor, self.seen = reader, key_column, cursor, Observation()

    def read(self, spec: TableSpec, since_micros: int | None = None) -> DataFrame:
        rows = self.reader.read(spec, since_micros=self.cursor.at_micros)
        for name in (spec.timestamp_column, self.key_column):
            if name not in rows.columns:
                raise ColumnNotFound(f"cursor column not found: {name}")
        since = None if self.cursor.at_micros is None else F.timestamp_micros(F.lit(self.cursor.at_micros))
        rows = strict_cursor_extract(rows, spec.timestamp_column, self.key_column, since, self.cursor.key)
        at, key = F.unix_micros(spec.timestamp_column), F.col(self.key_column).cast("long")
        return rows.observe(self.seen, F.max(at).alias("at_micros"),
                            F.max_by(key, F.when(at.isNotNull(), F.struct(at, key))).alias("key"))

    def reached(self) -> KeyCursor:
        """The cursor after the rows were written; the old one if none of them had a timestamp."""
        found = self.seen.get
        return self.cursor if found["at_micros"] is None else KeyCursor(found["at_micros"], found["key"])


def last_load(spark: SparkSession, progress: str, source_id: str) -> tuple[int, int, KeyCursor] | None:
    """Number, records so far and cursor of a source's last committed load."""
    loads = rows_if_any(lambda: spark.read.schema(PROGRESS).json(progress), spark, PROGRESS)
    row = loads.where(F.col("source_id") == source_id).orderBy(F.desc("load")).first()
    return row and (row.load, row.records, KeyCursor(row.at_micros, row.key))


def load_after(spark: SparkSession, spec: TableSpec, reader, sink, progress: str, *, key_column: str,
               start: KeyCursor = KeyCursor(), now: dt.datetime | None = None) -> TI.SourceOutcome:
    """Publish a source's rows after its committed cursor, then commit records and cursor in the folder ``progress``.

    The first load begins after ``start``.  Messages also carry ``row_key`` and
    ``row_time``.  A load that fails commits nothing.
    """
    number, records, cursor = last_load(spark, progress, spec.source_id) or (0, spec.records or 0, start)
    rows = RowsAfter(reader, key_column, cursor)
    # The rows are already those to send: nothing further is left out.
    out = TI.publish_source(spec, rows, sink, now=now, snapshot=True, extra_columns={
        "row_key": F.col(key_column), "row_time": F.col(f"`{spec.timestamp_column}`")})
    if out.loaded:
        reached = rows.reached()
        line = json.dumps({"load": number + 1, "source_id": spec.source_id, "records": records + out.published_rows,
                           "at_micros": reached.at_micros, "key": reached.key})
        spark.range(1, numPartitions=1).select(F.lit(line).alias("value")).write.text(f"{progress}/commit={uuid.uuid4().hex}")
    return out


def table_ingest_strict(spark: SparkSession, folder: str, source_id: str = "service_tickets_006.1_jdbc",
                        cursor: dt.datetime | None = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
                        last_key: int | None = 1000, now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """Messages of a source's rows after the cursor, each with its row's key and time."""
    view = TI.registry_view(*registry(spark, folder))
    specs = TI.view_specs(view, credentials_key(spark, key), source_ids=[source_id])
    if not specs:
        raise LookupError(f"no table source {source_id}")
    spec, sink, metrics = specs[0], ParquetTopicSink(fresh_dir(spark, "topics")), ParquetTopicSink(fresh_dir(spark, "metrics"))
    start = KeyCursor(None if cursor is None else epoch_micros(cursor), last_key)
    out = load_after(spark, spec, table_reader(spark, folder), sink, fresh_dir(spark, "progress"),
                     key_column=KEY_COLUMNS.get(spec.table_name, "id"), start=start, now=now)
    metrics.write(TI.run_metrics(spark, TI.outcomes_frame(spark, [out]), view, now=now, details=[out]).select("topic", "value"))
    return rows_if_any(lambda: sink.read(spark).select("row_key", "row_time", "topic", "value"), spark,
                       "row_key long, row_time timestamp, topic string, value string")
