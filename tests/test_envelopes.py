"""Envelopes, ids and row serialization: laws and round trips."""

import base64
import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.functions.json import rows_to_json
from ferry.operators.envelope import EnvelopeError, check_batch_keys
from ferry.plans import table_jobs as TJ
from tests.conftest import tables
from tests.oracle import norm

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def test_envelope_single_flattens_back_to_the_table(spark):
    folder = tables("odd")
    env = TJ.envelope_single(spark, folder)
    assert env.columns == ["event", "id"]
    assert env.schema["event"].dataType.fieldNames() == ["id", "first_name", "last_name", "email", "gender", "time"]
    table = spark.read.parquet(f"{folder}/staff_records.parquet")
    assert _multiset(env.select("event.*").collect()) == _multiset(table.collect())
    ids = [r.id for r in env.select("id").collect()]
    assert len(set(ids)) == len(ids) and all(UUID4.match(i) for i in ids)


def test_event_ids_are_random_uuids(spark):
    a = [r.event_id for r in TJ.event_ids(spark, tables("sf0.01")).collect()]
    b = [r.event_id for r in TJ.event_ids(spark, tables("sf0.01")).collect()]
    assert len(set(a)) == len(a) and all(UUID4.match(i) for i in a)
    assert not set(a) & set(b)


def test_stable_ids_repeat_on_replay(spark):
    a = sorted((tuple(r) for r in TJ.stable_event_ids(spark, tables("odd")).collect()), key=repr)
    b = sorted((tuple(r) for r in TJ.stable_event_ids(spark, tables("odd")).collect()), key=repr)
    assert a == b


def test_rows_to_json_round_trip(spark):
    folder = tables("odd")
    table = spark.read.parquet(f"{folder}/dealer_bookings.parquet")
    values = [r.value for r in rows_to_json(table).collect()]
    for v in values:
        obj = json.loads(v)
        assert None not in obj.values()
    back = rows_to_json(table).select(F.from_json("value", table.schema).alias("r")).select("r.*")
    assert _multiset(back.collect()) == _multiset(table.collect())
    sample = next(json.loads(v) for v in values if "attachment" in json.loads(v) and "booked_at" in json.loads(v))
    base64.b64decode(sample["attachment"], validate=True)
    assert re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z$", sample["booked_at"])


def test_table_message_build_batch_shape(spark):
    rows = TJ.table_message_build(spark, tables("sf0.01")).collect()
    table = spark.read.parquet(f"{tables('sf0.01')}/staff_records.parquet")
    assert len(rows) == table.count()
    ids = set()
    for r in rows:
        assert r.shape == "batch"
        m = json.loads(r.value)
        assert list(m) == ["events", "eid", "dataset", "syncts", "ingest_meta"]
        assert len(m["events"]) == 1 and UUID4.match(m["eid"])
        assert m["dataset"] == "dealer_bookings_001" and m["syncts"] == 1719792000
        meta = m["ingest_meta"]
        assert meta["source"]["meta"] == {"id": "dealer_bookings_001.1_jdbc", "connector_type": "jdbc",
                                          "version": "1.0.0", "entry_source": "staff_records"}
        assert meta["syncts"] == meta["processingStartTime"] == 1719792000000
        assert meta["timespans"] == meta["error"] == meta["flags"] == {}
        ids.add(m["eid"])
    assert len(ids) == len(rows)


def test_table_message_build_single_shape_keeps_source_columns_nested(spark):
    rows = TJ.table_message_build(spark, tables("sf0.01"), source_id="staff_directory_002.1_jdbc").collect()
    for r in rows[:50]:
        m = json.loads(r.value)
        assert r.shape == "single" and list(m)[:2] == ["event", "id"]
        assert "event" in m["event"] or "booking_id" in m["event"]


@pytest.mark.parametrize("ek,dk,reason", [
    ("events", "eid", None), ("Dataset", "eid", "clashing key"), ("events", "SYNCTS", "clashing key"),
    ("x", "X", "clashing key"), ("ingest_meta", "eid", "clashing key"), ("", "eid", "missing key"),
    (None, "eid", "missing key"), ("", "", "clashing key")])
def test_batch_key_checks(ek, dk, reason):
    if reason is None:
        check_batch_keys(ek, dk)
    else:
        with pytest.raises(EnvelopeError, match=reason):
            check_batch_keys(ek, dk)


def test_envelope_stamp_literal_clock(spark):
    now = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    r = TJ.envelope_stamp(spark, tables("sf0.01"), now=now).select("dataset", "syncts").distinct().collect()
    assert [tuple(x) for x in r] == [("staff_directory_002", 1719792000)]


def test_envelope_batch_holds_one_row_each(spark):
    folder = tables("odd")
    env = TJ.envelope_batch(spark, folder)
    assert env.columns == ["events", "eid"]
    table = spark.read.parquet(f"{folder}/staff_records.parquet")
    assert env.where(F.size("events") != 1).count() == 0
    assert _multiset(env.select(F.explode("events").alias("r")).select("r.*").collect()) == \
        _multiset(table.collect())


def test_lineage_meta_block(spark):
    rows = TJ.lineage_meta(spark, tables("sf0.01")).collect()
    assert rows
    traces = set()
    for r in rows:
        m = r.ingest_meta
        assert m.source.meta.asDict() == {"id": "dealer_bookings_001.1_jdbc", "connector_type": "jdbc",
                                          "version": "1.0.0", "entry_source": "staff_records"}
        assert m.processingStartTime == m.syncts == 1719792000000
        assert m.timespans == m.error == m.flags == {}
        traces.add(m.source.trace_id)
    assert len(traces) == len(rows)
