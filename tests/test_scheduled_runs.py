"""Runs on a schedule, rows they miss, and tables rebuilt from their messages."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.operators.replica import latest_rows, missing_rows, table_rows
from ferry.plans import scheduled_jobs as S
from ferry.plans.inputs import CHANGE_COLUMNS, KEY_COLUMNS
from tests.conftest import tables

INSTANTS = (dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), None)
FOLDER = tables("sf0.001")


@pytest.fixture(scope="module")
def schedule(spark):
    return S.run_schedule(spark, FOLDER, INSTANTS, from_start=True)


def selected(row, cursor):
    return cursor is None or (row is not None and row >= cursor)


def test_runs_go_on_from_saved_progress(spark, schedule):
    """Replays the schedule on plain lists of cursor values."""
    sent = Counter((r.run, json.loads(r.value)["ingest_meta"]["source"]["meta"]["id"]) for r in schedule.messages(spark).collect())
    assert len(schedule.loaded()) > 3
    for spec in schedule.loaded():
        changed = CHANGE_COLUMNS[spec.table_name]
        rows = spark.read.parquet(f"{FOLDER}/{spec.table_name}.parquet").select(
            F.unix_micros(spec.timestamp_column).alias("at"), F.unix_micros(changed).alias("changed")).collect()
        cursor, records = None, 0
        for run, instant in enumerate(INSTANTS, 1):
            limit = None if instant is None else int(instant.timestamp() * 1_000_000)
            seen = [r.at for r in rows if (limit is None or r.changed is None or r.changed < limit) and selected(r.at, cursor)]
            assert sent[run, spec.source_id] == len(seen)
            cursor, records = max([x for x in [cursor, *seen] if x is not None], default=None), records + len(seen)
            stats = schedule.reports[run - 1].stats.where(F.col("source_id") == spec.source_id).select(
                "records", F.unix_micros("last_fetch_timestamp").alias("cursor")).first()
            assert (stats.records, stats.cursor) == (records, cursor)


def test_published_and_missed_rows_make_up_the_table(spark, schedule):
    name = "dealer_bookings"
    table = spark.read.parquet(f"{FOLDER}/{name}.parquet")
    published = table_rows(schedule.messages(spark), name, table.schema, keep=("run",))
    ids = [s.source_id for s in schedule.loaded(name)]
    missed = missing_rows(table, ids, published)
    for spec in schedule.loaded(name):
        mine = F.col("source_id") == spec.source_id
        sent, left = published.where(mine).select("row.*").distinct(), missed.where(mine).select("row.*")
        assert sent.union(left).distinct().exceptAll(table.distinct()).count() == 0
        assert table.distinct().exceptAll(sent.union(left).distinct()).count() == 0 and sent.intersect(left).count() == 0
        assert (left.count() == 0) == (spec.timestamp_column == CHANGE_COLUMNS[name])


def test_copy_equals_the_rows_sent(spark, schedule):
    table = spark.read.parquet(f"{FOLDER}/dealer_bookings.parquet")
    messages = schedule.messages(spark)
    copy = latest_rows(table_rows(messages.union(messages), "dealer_bookings", table.schema), ["booking_id"], "updated_at")
    assert copy.columns == ["source_id", *table.columns] and copy.count() == copy.select("source_id", "booking_id").distinct().count()
    assert copy.drop("source_id").distinct().exceptAll(table.distinct()).count() == 0


def test_copies_beyond_those_sent_are_missing(spark):
    table = spark.createDataFrame([(1, "a")] * 3 + [(2, "b"), (3, None)], "id long, name string")
    published = table.select(F.lit("s").alias("source_id"), F.lit(1).alias("run"), F.struct("id", "name").alias("row"))
    sent = published.where("row.id < 3").dropDuplicates(["row"])
    twice = sent.union(sent.withColumn("run", F.lit(2)))
    assert Counter(r.row.id for r in missing_rows(table, ["s"], twice).collect()) == {1: 2, 3: 1}
    assert missing_rows(table, ["s", "t"], published).groupBy("source_id").count().collect() == [("t", 5)]


def test_keys_and_measured_times(spark):
    assert set(KEY_COLUMNS) == set(CHANGE_COLUMNS)
    report = S.run_schedule(spark, FOLDER, (None,)).reports[0]
    metrics = [json.loads(r.value)["edata"]["metric"] for r in report.metrics.where("kind in ('fetch', 'processing')").collect()]
    assert metrics and all(m.get("fetched_time_in_ms", m.get("processing_time_in_ms")) > 0 for m in metrics)
