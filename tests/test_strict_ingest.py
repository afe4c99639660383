"""Loads with a cursor of timestamp and key."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.plans import table_ingest as TI
from ferry.plans.inputs import credentials_key, registry
from ferry.plans.strict_ingest import KeyCursor, last_load, load_after, table_ingest_strict
from ferry.session import fresh_dir
from ferry.sources.topics import ParquetTopicSink
from tests.conftest import tables

FOLDER = tables("sf0.001")
SOURCE = "service_tickets_006.1_jdbc"
AT = [dt.datetime(2024, 3, day) for day in (1, 2, 3)]


@pytest.fixture(scope="module")
def spec(spark):
    found, = TI.load_specs(*registry(spark, FOLDER), credentials_key(spark), source_ids=[SOURCE])
    return found


class Rows:
    """A table source that holds the given rows."""

    def __init__(self, spark, spec, rows):
        self.table = spark.createDataFrame(rows, f"id long, {spec.timestamp_column} timestamp")

    def read(self, spec, since_micros=None):
        return self.table


def micros(when):
    return int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("start, sent", [
    (KeyCursor(), [None, None, 1, 2, 2, 3, 5, 9]), (KeyCursor(micros(AT[1]), 2), [3, 5]),
    (KeyCursor(micros(AT[1]), None), [None, 2, 2, 3, 5]), (KeyCursor(micros(AT[2]), 5), [])])
def test_rows_after_a_cursor_are_sent_once(spark, spec, start, sent):
    rows = [(1, AT[0]), (2, AT[1]), (2, AT[1]), (3, AT[1]), (None, AT[1]), (5, AT[2]), (9, None), (None, None)]
    sink, progress = ParquetTopicSink(fresh_dir(spark, "strict")), fresh_dir(spark, "strict-progress")
    out = load_after(spark, spec, Rows(spark, spec, rows), sink, progress, key_column="id", start=start)
    assert out.loaded and out.published_rows == len(sent)
    if sent:
        assert sorted((r.row_key or 0) for r in sink.read(spark).collect()) == sorted(x or 0 for x in sent)
    number, records, cursor = last_load(spark, progress, SOURCE)
    assert (number, records, cursor) == (1, (spec.records or 0) + len(sent), KeyCursor(micros(AT[2]), 5))
    assert load_after(spark, spec, Rows(spark, spec, rows), sink, progress, key_column="id").published_rows == 0
    more = Rows(spark, spec, rows + [(6, AT[2]), (4, AT[2])])
    assert load_after(spark, spec, more, sink, progress, key_column="id").published_rows == 1
    assert last_load(spark, progress, SOURCE) == (3, records + 1, KeyCursor(micros(AT[2]), 6))


def test_a_failed_load_commits_nothing(spark, spec):
    class Full:
        def write(self, messages):
            raise OSError("no space left")

    progress = fresh_dir(spark, "strict-progress")
    out = load_after(spark, spec, Rows(spark, spec, [(1, AT[0])]), Full(), progress, key_column="id")
    assert out.job_error == "no space left" and last_load(spark, progress, SOURCE) is None
    out = load_after(spark, spec, Rows(spark, spec, [(1, AT[0])]), Full(), progress, key_column="missing")
    assert out.failed_attempts == 1 and last_load(spark, progress, SOURCE) is None


def test_messages_follow_the_table(spark, spec):
    c = spec.timestamp_column
    table = spark.read.parquet(f"{FOLDER}/{spec.table_name}.parquet").select(
        F.col("id" if spec.table_name == "staff_records" else "booking_id").alias("k"), F.col(c).alias("c")).collect()
    start = AT[0]
    want = Counter((r.k, r.c) for r in table if r.c and (r.c > start or (r.c == start and r.k is not None and r.k > 1000)))
    rows = table_ingest_strict(spark, FOLDER).collect()
    assert rows and Counter((r.row_key, r.row_time) for r in rows) == want
    assert {r.topic for r in rows} == {spec.entry_topic} and {json.loads(r.value)["dataset"] for r in rows} == {spec.dataset_id}
