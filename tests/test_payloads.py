"""Payload classification, parsing and wrapping against brute-force Python."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ferry.functions.json import payload_label
from ferry.plans import registry_jobs as RJ
from ferry.operators.topics import json_to_rows
from ferry.streaming import jobs as SJ
from tests.conftest import tables

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(tables(s))]


def _reject(_):
    raise ValueError("not RFC 8259")


def rfc_value(text):
    """The parsed value when text is exactly one RFC 8259 JSON value, else a sentinel."""
    if text is None:
        return _INVALID
    try:
        return json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return _INVALID


_INVALID = object()


def rfc_label(text):
    v = rfc_value(text)
    if isinstance(v, list):
        return "ARRAY"
    if isinstance(v, dict):
        return "OBJECT"
    return "NOT_A_JSON"


EDGE_PAYLOADS = [
    '[1,2]', ' [1] ', '[1,]', '[NaN]', "['a']", '[1] x', '{"a":1,"a":2}', '{"a":1', '"str"', '12', 'null',
    '{}', '[]', '', '  ', None, '[1]\n', '\t{"a":[1,{"b":2}]}\r\n', '{"a":"\\u00e9"}', '[1][2]', '{"a":1}}',
    '[01]', '[1.]', '{"a":tru}', '[true]', '{"a":"x\ty"}', '[-0]', '[1e5]', '[.5]', '{a:1}', '[1,2',
    '{"a":1,}', '[1],[2]', ' [1]', '[1] ', '{"k":"v"} ', '[Infinity]', '["\\ud800"]',
    '[' * 300 + ']' * 300, '[' * 1100 + ']' * 1100, '[' + '7' * 1200 + ']', '["' + 'z' * 21_000_000 + '"]', '{"x":"' + 'y' * 200_000 + '"}',
]


def test_edge_payload_labels(spark):
    df = spark.createDataFrame([(v,) for v in EDGE_PAYLOADS], "value string")
    got = [r.label for r in df.select(payload_label(F.col("value")).alias("label")).collect()]
    assert got == [rfc_label(v) for v in EDGE_PAYLOADS]


@pytest.mark.parametrize("scale", SCALES)
def test_classify_matches_strict_parser(spark, scale):
    log = pq.read_table(os.path.join(tables(scale), "topic_messages.parquet")).to_pylist()
    want = sorted((r["topic"], r["partition"], r["offset"], rfc_label(r["value"])) for r in log)
    got = sorted(tuple(r) for r in SJ.payload_classify(spark, tables(scale)).collect())
    assert got == want


def _typed(obj, key, kind):
    if not isinstance(obj, dict) or key not in obj:
        return None
    v = obj[key]
    if kind is str:
        return v if isinstance(v, str) else None
    if kind is int:
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
    return v if isinstance(v, dict) else None


def _record(topic, partition, offset, element, o):
    dealer, metrics = _typed(o, "dealer", dict), _typed(o, "metrics", dict)
    return (topic, partition, offset, element, _typed(o, "id", str), _typed(o, "vehicleCode", str),
            _typed(o, "date", str), _typed(dealer, "dealerCode", str), _typed(dealer, "locationId", str),
            _typed(dealer, "email", str), _typed(dealer, "phone", str), _typed(metrics, "bookingsTaken", int),
            _typed(metrics, "deliveriesPromised", int), _typed(metrics, "deliveriesDone", int))


@pytest.mark.parametrize("scale", SCALES)
def test_json_to_rows_matches_python_parse(spark, scale):
    want = []
    for r in pq.read_table(os.path.join(tables(scale), "topic_messages.parquet")).to_pylist():
        v = rfc_value(r["value"])
        key = (r["topic"], r["partition"], r["offset"])
        if isinstance(v, dict):
            want.append(_record(*key, None, v))
        elif isinstance(v, list):
            want += [_record(*key, i, e) for i, e in enumerate(v) if isinstance(e, dict)]
    got = [tuple(r) for r in SJ.json_to_rows(spark, tables(scale)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("extra", ["[" * 1100 + "]" * 1100, "9" * 1200, '"' + "y" * 21_000_000 + '"'],
                         ids=["deep", "long number", "long text"])
def test_json_to_rows_reads_payloads_of_any_size(spark, extra):
    one = '{"id":"a","extra":%s,"dealer":{"email":"e"},"metrics":{"bookingsTaken":4}}' % extra
    rows = [("t", 0, 1, one), ("t", 0, 2, f' [{one},{{"id":5,"date":"d"}}]'), ("t", 0, 3, one + "}")]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    found = json_to_rows(log).select("offset", "element", "id", "date", "email", "bookings_taken").collect()
    assert sorted(map(tuple, found), key=repr) == [
        (1, None, "a", None, "e", 4), (2, 0, "a", None, "e", 4), (2, 1, None, "d", None, None)]


def test_payload_wrap_splices_payload_unchanged(spark):
    folder = tables("odd")
    rows = SJ.payload_wrap(spark, folder).collect()
    log = {(r["topic"], r["partition"], r["offset"]): r["value"]
           for r in pq.read_table(os.path.join(folder, "topic_messages.parquet")).to_pylist()}
    for r in rows:
        payload = log[(r.topic, r.partition, r.offset)]
        key = "events" if rfc_label(payload) == "ARRAY" else "event"
        body = "null" if payload is None else payload
        assert r.wrapped == '{"dataset":"fleet_telemetry_000","syncts":1719792000000,"' + key + '":' + body + "}"


def test_wrap_escapes_dataset_id(spark):
    from ferry.functions.timefmt import DEFAULT_NOW
    from ferry.operators.topics import payload_wrap_rows
    df = spark.createDataFrame([("t", 0, 1, '[{"a":1}]')], "topic string, partition int, offset bigint, value string")
    wrapped = payload_wrap_rows(df, 'it\'s "quoted"\\', DEFAULT_NOW).first().wrapped
    assert json.loads(wrapped) == {"dataset": 'it\'s "quoted"\\', "syncts": 1719792000000, "events": [{"a": 1}]}


@pytest.mark.parametrize("scale", SCALES)
def test_malformed_payload_report_matches_python(spark, scale):
    counts = {}
    for r in pq.read_table(os.path.join(tables(scale), "topic_messages.parquet")).to_pylist():
        c = counts.setdefault(r["topic"], [0, 0, 0, 0, 0, 0])
        label, v = rfc_label(r["value"]), r["value"]
        c[0] += 1
        c[1] += label == "OBJECT"
        c[2] += label == "ARRAY"
        c[3] += label == "NOT_A_JSON"
        c[4] += v is None
        c[5] += v is not None and v.strip(" \t\n\r\x0b\x0c") == ""
    got = {r.topic: list(r)[1:] for r in SJ.malformed_payload_report(spark, tables(scale)).collect()}
    assert got == counts


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_key_estimate_within_five_percent(spark, scale):
    exact = {}
    for r in pq.read_table(os.path.join(tables(scale), "topic_messages.parquet")).to_pylist():
        keys, n = exact.setdefault(r["topic"], [set(), 0])
        if r["key"] is not None:
            keys.add(r["key"])
        exact[r["topic"]][1] = n + 1
    for r in SJ.approx_distinct_keys(spark, tables(scale)).collect():
        keys, n = exact[r.topic]
        assert r.messages == n
        assert abs(r.distinct_keys - len(keys)) <= 0.05 * len(keys)


def test_stream_route_plan_fan_in(spark):
    rows = RJ.stream_route_plan(spark, tables("sf0.01")).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.entry_topic, []).append(r)
    for topic, group in by_topic.items():
        for r in group:
            assert r.fan_in == (len(group) if topic is not None else None)
            assert r.group_id == f"kafka-{r.topic}-consumer"
