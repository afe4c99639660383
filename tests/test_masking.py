"""Personal fields masked in JSON and in both connectors.  All addresses are made up for the test."""

import json
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ferry.functions import masking
from ferry.functions.masking import mask_json, masked, pseudonym
from ferry.plans.masked_publish import PERSONAL_FIELDS, masked_message_publish, table_payload, topic_payload
from ferry.plans.table_jobs import multi_source_table_ingest
from ferry.streaming.jobs import topic_stream_ingest
from tests.conftest import tables

SECRET = "secret made up for this test"


def plain(node):
    """The same on parsed JSON."""
    if isinstance(node, list):
        return [plain(x) for x in node]
    if not isinstance(node, dict):
        return node
    return {k: plain(v) if k not in PERSONAL_FIELDS else pseudonym(v, SECRET) if isinstance(v, str) else None
            for k, v in node.items()}


@pytest.mark.parametrize("text", [
    '{"email":"A@b.example"}', ' { "x" : [ {"phone" : " 12 "} , {"phone":12,"email":null} ] } ', "[]", "null", '"email"', "{}",
    '{"email":{"phone":["]",{"a":"}"}]},"b":1}', '{"\\u0065mail":"x","note":"\\"email\\":\\"y\\""}', '{"Email":"x","email ":"y"}',
    '{"email":"","a":["email",":"],"phone":"\\ud83d"}', '{"email":[],"phone":"\\u0041é"}', '{"a":{"email":"email"},"email":true}'])
def test_masking_matches_parsed_json(text):
    assert json.loads(mask_json(text, PERSONAL_FIELDS, SECRET)) == plain(json.loads(text))


def test_other_text_stays_as_it_is():
    number = "9" * 5000 + ".10e400"
    assert mask_json('{"n": ' + number + ', "email": 5, "t":"\\/"}', PERSONAL_FIELDS, SECRET) == \
        '{"n": ' + number + ', "email": null, "t":"\\/"}'
    deep = "[" * 50_000 + '{"email":"x"}' + "]" * 50_000
    assert pseudonym("X ", SECRET) in mask_json(deep, PERSONAL_FIELDS, SECRET)


def test_only_masked_fields_are_taken_apart(monkeypatch):
    read = []
    monkeypatch.setattr(masking, "json", SimpleNamespace(loads=lambda text, **options: read.append(text) or json.loads(text, **options)))
    row = {f"column {i}": 'a "text"' for i in range(50)}
    assert mask_json(json.dumps(row | {"email": "x"}), PERSONAL_FIELDS, SECRET) == json.dumps(row | {"email": pseudonym("x", SECRET)})
    assert read == ['"email"', '"x"']


def test_rows_are_read_from_both_envelopes_in_one_parse(spark):
    messages = [('{"event":{"a":[1]},"id":"x","ingest_meta":{}}',), ('{"rows":[{"a":[1]}],"key":"x","ingest_meta":{}}',)]
    rows = spark.createDataFrame(messages, "value string").select(table_payload(F.col("value"), "ingest_meta").alias("row"))
    assert [r.row for r in rows.collect()] == ['{"a":[1]}'] * 2
    assert rows._jdf.queryExecution().analyzed().toString().count("from_json") == 1


def test_secret_shows_in_no_plan(spark):
    df = spark.createDataFrame([('{"email":"x"}',), (None,)], "value string").select(masked(F.col("value"), ["email"], SECRET).alias("m"))
    assert SECRET not in df._jdf.queryExecution().toString()
    assert [r.m for r in df.collect()] == [json.dumps({"email": pseudonym("x", SECRET)}, separators=(",", ":")), None]


def test_every_message_is_published_masked_or_kept_back(spark):
    folder, want, broken = tables("sf0.001"), Counter(), 0
    for r in multi_source_table_ingest(spark, folder).collect():
        body, = (v for k, v in json.loads(r.value).items() if k != "ingest_meta" and isinstance(v, (dict, list)))
        row = body[0] if isinstance(body, list) else body
        want[r.source_id, r.topic, json.dumps(plain(row), sort_keys=True)] += 1
    for r in topic_stream_ingest(spark, folder).withColumn("payload", topic_payload(F.col("value"))).collect():
        try:
            want[r.source_id, r.topic, json.dumps(plain(json.loads(r.payload)), sort_keys=True)] += 1
        except ValueError:
            broken += 1
    got = Counter((r.source_id, r.topic, json.dumps(json.loads(r.payload), sort_keys=True))
                  for r in masked_message_publish(spark, folder, secret=SECRET).collect())
    assert got == want and broken
