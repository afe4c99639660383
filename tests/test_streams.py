"""Topic connector streams against brute-force routing of the same log."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ferry.plans import registry_jobs as RJ
from ferry.streaming import jobs as SJ
from ferry.streaming.routing import MissingDataset, topic_routes
from tests.conftest import tables
from tests.test_payloads import rfc_label


def _log(folder):
    return pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()


def _routes(spark, folder):
    plan = RJ.stream_route_plan(spark, folder).collect()
    by_topic = {}
    for r in plan:
        by_topic.setdefault(r.topic, []).append(r)
    return by_topic


def _expected(spark, folder, rows):
    by_topic = _routes(spark, folder)
    out = Counter()
    for m in rows:
        for r in by_topic.get(m["topic"], []):
            key = "events" if rfc_label(m["value"]) == "ARRAY" else "event"
            body = "null" if m["value"] is None else m["value"]
            out[(r.source_id, r.entry_topic, key, body)] += 1
    return out


def _strip_clock(rows):
    """(source_id, topic, envelope key, payload) of wrapped messages, without syncts."""
    out = Counter()
    for r in rows:
        head, rest = r.value.split(',"syncts":', 1)
        digits = len(rest) - len(rest.lstrip("0123456789"))
        rest = rest[digits:]
        key = "events" if rest.startswith(',"events":') else "event"
        body = rest[len(f',"{key}":'):-1]
        assert head.startswith('{"dataset":"')
        out[(r.source_id, r.topic, key, body)] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_ingest_matches_brute_force(spark, scale):
    folder = tables(scale)
    got = _strip_clock(SJ.topic_stream_ingest(spark, folder).collect())
    assert got == _expected(spark, folder, _log(folder))


def test_backfill_matches_stream_for_its_range_and_splits(spark):
    import datetime as dt
    folder = tables("sf0.01")
    utc = dt.timezone.utc
    start, mid, end = (dt.datetime(2024, 2, 1, tzinfo=utc), dt.datetime(2024, 2, 14, tzinfo=utc),
                       dt.datetime(2024, 3, 1, tzinfo=utc))
    whole = _strip_clock(SJ.topic_backfill_ingest(spark, folder, start=start, end=end).collect())
    parts = (_strip_clock(SJ.topic_backfill_ingest(spark, folder, start=start, end=mid).collect()) +
             _strip_clock(SJ.topic_backfill_ingest(spark, folder, start=mid, end=end).collect()))
    rows = [m for m in _log(folder) if start <= m["timestamp"] < end]
    assert whole == parts == _expected(spark, folder, rows)
    assert all(json.loads(r.value)["syncts"] == 1719792000000
               for r in SJ.topic_backfill_ingest(spark, folder).collect()
               if r.value.endswith("}") and rfc_label(r.value) == "OBJECT")


def test_missing_dataset_fails_at_start(spark):
    folder = tables("sf0.01")
    sc = spark.read.parquet(f"{folder}/source_configs.parquet")
    ds = spark.read.parquet(f"{folder}/datasets.parquet")
    with pytest.raises(MissingDataset):
        topic_routes(sc, ds.where(F.col("id") != "fleet_telemetry_000"))


def test_dataset_counts_and_hourly_volume(spark):
    folder = tables("sf0.01")
    by_topic = _routes(spark, folder)
    counts, hourly = Counter(), Counter()
    for m in _log(folder):
        size = len(m["value"].encode("utf-8")) if m["value"] is not None else 0
        hour = m["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for r in by_topic.get(m["topic"], []):
            counts[(r.dataset_id, r.entry_topic, rfc_label(m["value"]), "n")] += 1
            counts[(r.dataset_id, r.entry_topic, rfc_label(m["value"]), "b")] += size
            hourly[(r.entry_topic, hour, "n")] += 1
            hourly[(r.entry_topic, hour, "b")] += size
    got = Counter()
    for r in SJ.stream_dataset_counts(spark, folder).collect():
        got[(r.dataset_id, r.entry_topic, r.label, "n")] += r.messages
        got[(r.dataset_id, r.entry_topic, r.label, "b")] += r.bytes
    assert got == +counts
    got = Counter()
    for r in SJ.entry_topic_hourly_volume(spark, folder).collect():
        got[(r.entry_topic, r.hour, "n")] += r.messages
        got[(r.entry_topic, r.hour, "b")] += r.bytes
    assert got == +hourly


def test_topic_stream_source_reads_one_topic(spark):
    folder = tables("odd")
    got = Counter((r.value, r.offset) for r in SJ.topic_stream_source(spark, folder).collect())
    want = Counter((m["value"], m["offset"]) for m in _log(folder) if m["topic"] == "fleet.telemetry.raw")
    assert got == want
