"""Single events from topic messages, and joins with records as of an event's time."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from ferry.operators.as_of import join_as_of
from ferry.operators.topics import json_to_rows
from ferry.session import fresh_dir
from ferry.sources.topics import TOPIC_SCHEMA
from ferry.streaming import jobs
from ferry.streaming.landing import QUARANTINE, land_events, split_payloads
from ferry.streaming import landing
from ferry.streaming.routing import route_messages, split_oversize, topic_routes, with_passthrough
from ferry.streaming.runner import read_sink
from ferry.streaming.topic_connector import open_topic_stream
from tests.conftest import tables

AT = dt.datetime(2024, 1, 1)


def messages(spark, values, topic="fleet.telemetry.raw"):
    return spark.createDataFrame([(None, v, topic, 0, i, AT, 0) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_payloads_are_split(spark):
    values = [' {"a": 1.50}', '[{"a":1}, 5, "{}", null, {}]', "[]", "{}", '{"a":1', None, "7"]
    rows = split_payloads(messages(spark, values)).collect()
    assert {(r.offset, r.position, r.payload) for r in rows if r.reason is None} == {
        (0, 0, ' {"a": 1.50}'), (1, 0, '{"a":1}'), (1, 4, "{}"), (3, 0, "{}")}
    assert sorted((r.offset, r.position or 0) for r in rows if r.reason) == [(1, 1), (1, 2), (1, 3), (4, 0), (5, 0), (6, 0)]


def test_late_copies_and_restarts_change_nothing(spark):
    sources, datasets = (spark.read.parquet(tables("sf0.001") + f"/{t}.parquet") for t in ("source_configs", "datasets"))
    routes, work = topic_routes(sources, datasets), fresh_dir(spark, "test-landing")
    log = messages(spark, ['{"id":"\\u0041"}', '[{"id":1},3]', "broken"])
    for part in (log, log.union(messages(spark, ["x"] * 3 + ['{"id":"late"}']).where("offset = 3"))):
        part.write.mode("append").parquet(f"{work}/in")
        land_events(open_topic_stream(spark, f"{work}/in"), routes, datasets, work, f"{work}/checkpoint")
    events = spark.read.parquet(f"{work}/events")
    assert sorted((r.offset, r.position, r.event_key) for r in events.collect()) == [(0, 0, "A"), (1, 0, None), (3, 0, "late")]
    assert sorted(r.offset for r in read_sink(spark, f"{work}/quarantine", QUARANTINE).collect()) == [1, 2]


def test_a_busy_topic_is_not_gathered_in_one_partition(spark, monkeypatch):
    sources, datasets = (spark.read.parquet(tables("sf0.001") + f"/{t}.parquet") for t in ("source_configs", "datasets"))
    routes, log = topic_routes(sources, datasets), messages(spark, ["{}"])
    frames = [route_messages(log, routes)]
    monkeypatch.setattr(landing, "run_distinct", lambda stream, *_: frames.append(stream))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        land_events(log, routes, datasets, "unused", "unused")
        plans = [frame._jdf.queryExecution().toString() for frame in frames]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 2 and not any("hashpartitioning(topic" in plan for plan in plans)


def test_texts_are_not_held_in_memory_while_they_land(spark, monkeypatch):
    sources, datasets = (spark.read.parquet(tables("sf0.001") + f"/{t}.parquet") for t in ("source_configs", "datasets"))
    routes, work, held = topic_routes(sources, datasets), fresh_dir(spark, "test-landing"), []
    messages(spark, ['{"id":"a"}', '[{"id":"b"},3]', "[]", "broken"]).write.parquet(f"{work}/in")
    for name in ("persist", "cache"):
        monkeypatch.setattr(type(routes), name, lambda frame, *_: held.append(frame.columns) or frame)
    land_events(open_topic_stream(spark, f"{work}/in"), routes, datasets, work, f"{work}/checkpoint")
    assert held == []
    assert sorted(r.event for r in spark.read.parquet(f"{work}/events").collect()) == ['{"id":"a"}', '{"id":"b"}']
    assert sorted(r.payload for r in read_sink(spark, f"{work}/quarantine", QUARANTINE).collect()) == ["3", "broken"]


def test_landed_events_follow_the_messages(spark):
    folder = tables("sf0.001")
    routes = {}
    for r in topic_routes(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("source_configs", "datasets"))).collect():
        routes.setdefault(r.source_topic, []).append(r.source_id)
    want = {}
    for m in spark.read.parquet(f"{folder}/topic_messages.parquet").collect():
        try:
            value = json.loads(m.value or "")
        except ValueError:
            continue
        parts = value if isinstance(value, list) else [value]
        want |= {(s, m.topic, m.partition, m.offset, i): part for s in routes.get(m.topic, ())
                 for i, part in enumerate(parts) if isinstance(part, dict)}
    rows = jobs.dataset_event_landing(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r[i] for i in (0, 2, 3, 4, 5)): json.loads(r.event) for r in rows} == want


def test_events_are_joined_with_bookings_without_their_text(spark, monkeypatch):
    columns = []
    monkeypatch.setattr(jobs, "dataset_event_landing", lambda *_: spark.createDataFrame([], landing.EVENTS))
    monkeypatch.setattr(jobs, "join_as_of", lambda events, *others: columns.extend(events.columns) or join_as_of(events, *others))
    assert jobs.event_master_enrichment(spark, tables("sf0.001")).count() == 0
    assert "dealer_code" in columns and "event" not in columns


@pytest.mark.parametrize("seed", [1, 2])
def test_join_as_of_matches_a_plain_search(spark, seed):
    pick = random.Random(seed)
    when = lambda: AT + dt.timedelta(minutes=10 * pick.randrange(60))
    events = [(i, pick.choice("ab") if i % 9 else None, when()) for i in range(80)]
    records = [(i, pick.choice("abc"), when(), pick.choice([None, i])) for i in range(40)]
    found = join_as_of(spark.createDataFrame(events, "event long, dealer string, at timestamp"),
                       spark.createDataFrame(records * 2, "id long, dealer string, changed timestamp, amount long"),
                       "dealer", "at", "changed", "id").collect()
    assert len(found) == len(events)
    for r in found:
        best = max(((c, i, a) for i, d, c, a in records if d == r.dealer and c <= r.at), key=lambda x: x[:2], default=None)
        assert (r.record and (r.record.changed, r.record.id, r.record.amount)) == best


def test_oversize_envelopes_and_the_default_topic(spark):
    sources, datasets = (spark.read.parquet(tables("sf0.001") + f"/{t}.parquet") for t in ("source_configs", "datasets"))
    routes = with_passthrough(topic_routes(sources, datasets))
    plain = route_messages(messages(spark, ["é", None], "local.kafka.connector.in"), routes).collect()
    assert [(r.source_id, r.topic, r.value) for r in plain] == [(None, "local.kafka.connector.out", v) for v in ("é", None)]
    routed = route_messages(messages(spark, ["éé"]), routes, AT)
    size = len(routed.first().value.encode())
    for limit, failed in ((size, False), (size - 1, True)):
        assert (split_oversize(routed, limit).first().topic == "local.failed") == failed


@pytest.mark.parametrize("extra", ["[" * 600 + "]" * 600, "9" * 1200], ids=["deep", "long number"])
def test_large_mixed_arrays_keep_their_objects(spark, extra):
    log = messages(spark, ['[5, {"id":"x","extra":' + extra + '}, "a", {"id":"y"}]'])
    assert [(r.element, r.id) for r in json_to_rows(log).collect()] == [(1, "x"), (3, "y")]
    assert [r.position for r in split_payloads(log).collect() if r.reason is None] == [1, 3]


def test_arrays_too_deep_to_split_are_kept_whole(spark):
    log = messages(spark, ['[{"id":' + "[" * 1100 + "]" * 1100 + "}]"])
    assert [(r.position, r.reason) for r in split_payloads(log).collect()] == [(None, "nested too deep to split")]
