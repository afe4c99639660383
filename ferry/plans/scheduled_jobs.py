"""The table connector run after run, and what follows from its messages.

``run_schedule`` replays a schedule over tables that keep growing, each run going
on from the progress that the ones before it saved.  The other jobs check and use
what such runs publish: they find rows that no run sent, and rebuild a table from
the topics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.timefmt import DEFAULT_NOW
from ferry.operators.envelope import table_message
from ferry.operators.replica import latest_rows, missing_rows, table_rows
from ferry.plans import table_ingest as TI
from ferry.plans.inputs import CHANGE_COLUMNS, KEY_COLUMNS, SOURCE_TABLES, credentials_key, registry
from ferry.session import fresh_dir
from ferry.sources.jdbc import ParquetTableReader, TableSpec
from ferry.sources.tables import read_table
from ferry.sources.topics import ParquetTopicSink
from ferry.streaming.runner import rows_if_any

# Midnight at the start of each month, then now.
MONTHLY = (*(dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in range(2, 8)), None)


@dataclass
class Schedule:
    """What a schedule's runs published and reported."""

    topics: ParquetTopicSink
    reports: list[TI.RunReport]
    specs: list[TableSpec]

    def loaded(self, table_name: str | None = None) -> list[TableSpec]:
        """The sources that were loaded, of one table if given."""
        ids = {o.source_id for report in self.reports for o in report.details if o.loaded}
        return [s for s in self.specs if s.source_id in ids and table_name in (None, s.table_name)]

    def messages(self, spark: SparkSession) -> DataFrame:
        """Published messages with the number of their run."""
        columns = ["run", "topic", "value"]
        return rows_if_any(lambda: self.topics.read(spark).select(*columns), spark, "run int, topic string, value string")


def run_schedule(spark: SparkSession, folder: str, instants: Sequence[dt.datetime | None] = MONTHLY, *,
                 now: dt.datetime = DEFAULT_NOW, key: str | None = None, from_start: bool = False) -> Schedule:
    """Run the whole table connector once for each instant (None: the tables as they are).

    A run sees the rows that were there at its instant.  Every source's progress is
    saved as soon as its messages are written, and the next run starts from it.  With
    ``from_start`` the first run ignores the stats in the registry.
    """
    sources, datasets = registry(spark, folder)
    if from_start:
        sources = sources.withColumn("connector_stats", F.lit(None).cast("string"))
    view, secret = TI.registry_view(sources, datasets), credentials_key(spark, key)
    topics, metrics = ParquetTopicSink(fresh_dir(spark, "topics")), ParquetTopicSink(fresh_dir(spark, "metrics"))
    progress = fresh_dir(spark, "progress")
    reports = [TI.run_table_connector(
        spark, sources, datasets, ParquetTableReader(spark, folder, list(SOURCE_TABLES), CHANGE_COLUMNS, instant), topics,
        key=secret, now=now, metrics_sink=metrics, extra_columns={"run": run}, progress=progress, view=view)
        for run, instant in enumerate(instants, 1)]
    return Schedule(topics, reports, TI.view_specs(view, secret))


def run_outcomes(run: int, outcomes: DataFrame, stats: DataFrame) -> DataFrame:
    """Each loaded source with the rows a run published and its stored stats afterwards."""
    loaded = outcomes.where(F.col("job_error").isNull() & (F.col("failed_attempts") == 0))
    return loaded.join(stats, "source_id").select(
        F.lit(run).alias("run"), "source_id", "published_rows", F.col("last_fetch_timestamp").alias("cursor"), "records")


def scheduled_table_ingest(spark: SparkSession, folder: str, instants: Sequence[dt.datetime | None] = MONTHLY,
                           key: str | None = None) -> DataFrame:
    """Rows that each run of a schedule published for each source, and how far the source had got."""
    reports = run_schedule(spark, folder, instants, key=key).reports
    return reduce(DataFrame.union, [run_outcomes(run, r.outcomes, r.stats) for run, r in enumerate(reports, 1)])


def missed_row_resend(spark: SparkSession, folder: str, instants: Sequence[dt.datetime | None] = MONTHLY,
                      now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """Publish the rows that no run of a schedule sent, and return their messages.

    Such rows appeared with a cursor value that the runs had already passed, or with
    none.  Resending leaves all stored progress as it is.
    """
    done = run_schedule(spark, folder, instants, now=now, key=key, from_start=True)
    messages, parts = done.messages(spark), []
    for name in SOURCE_TABLES:
        table, specs = read_table(spark, folder, name), done.loaded(name)
        if not specs:
            continue
        published = table_rows(messages, name, table.schema, keep=("run",))
        path = fresh_dir(spark, "missed")
        missing_rows(table, [s.source_id for s in specs], published).write.partitionBy("source_id").parquet(path)
        missed = spark.read.schema(f"source_id string, row {table.schema.simpleString()}").parquet(path)
        for spec in specs:
            rows = missed.where(F.col("source_id") == spec.source_id).select("row.*")
            value = table_message(rows, dataset_id=spec.dataset_id, source_id=spec.source_id, table_name=name,
                                  has_extraction_config=spec.has_extraction_config, is_batch_event=spec.is_batch_event,
                                  extraction_key=spec.extraction_key, dedup_key=spec.dedup_key, now=now)
            parts.append(rows.select(F.lit(spec.source_id).alias("source_id"), F.col(KEY_COLUMNS[name]).alias("row_key"),
                                     F.col(spec.timestamp_column).alias("row_time"), F.lit(spec.entry_topic).alias("topic"),
                                     value.alias("value")))
    resent, schema = ParquetTopicSink(fresh_dir(spark, "resent")), "source_id string, row_key long, row_time timestamp, topic string, value string"
    if parts:
        resent.write(reduce(DataFrame.union, parts))
    return rows_if_any(lambda: resent.read(spark).select("source_id", "row_key", "row_time", "topic", "value"), spark, schema)


def table_copy_from_topic(spark: SparkSession, folder: str, table_name: str = "dealer_bookings",
                          instants: Sequence[dt.datetime | None] = MONTHLY, key: str | None = None) -> DataFrame:
    """A copy of a table for each source that publishes it, built from the messages on the entry topics alone."""
    messages = run_schedule(spark, folder, instants, key=key).messages(spark)
    rows = table_rows(messages, table_name, read_table(spark, folder, table_name).schema)
    path = fresh_dir(spark, "table-copy")
    latest_rows(rows, [KEY_COLUMNS[table_name]], CHANGE_COLUMNS[table_name]).write.parquet(path)
    return spark.read.parquet(path)
