"""Fields and schemas inferred from JSON events."""

import json
from collections import defaultdict

from ferry.operators.json_fields import declared_paths, event_fields, schema_document, schema_documents
from ferry.plans.event_schemas import dataset_schema_inference
from ferry.streaming.jobs import dataset_event_landing
from tests.conftest import tables

EVENTS = ['{"a":1,"b":{"c":"5","d/e":null},"~":[{"x":1}]}', ' { "a" : 1.0 , "b": {"c": 7} }', '{"a":"{}","b":[],"A ":true}',
          '{"a":1e3,"a":{"late":1},"b":{"c":{"deep":{}}}}', "{}", '{"a":' + "9" * 60 + "}",
          '{"a":"\\u0041","b":{"":"true"}}']


class Number(str):
    """The text of a number."""


def plain_fields(events):
    """The same by walking parsed events."""
    types, counts, objects = defaultdict(set), defaultdict(int), defaultdict(int)

    def first(pairs):
        out = {}
        for k, v in pairs:
            out.setdefault(k, v)
        return out

    def walk(node, path):
        objects[path] += 1
        for name, value in node.items():
            inner = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
            kind = ("null" if value is None else "boolean" if isinstance(value, bool) else "object" if isinstance(value, dict)
                    else "array" if isinstance(value, list) else "string" if not isinstance(value, Number)
                    else "number" if set(value) & set(".eE") else "integer")
            counts[inner] += 1
            types[inner].add(kind)
            if kind == "object":
                walk(value, inner)

    for e in events:
        walk(json.loads(e, object_pairs_hook=first, parse_int=Number, parse_float=Number), "")
    return {p: (n, sorted(types[p]), n == objects[p.rpartition("/")[0]]) for p, n in counts.items()}


def test_fields_match_parsed_events(spark):
    df = spark.createDataFrame([("x", e) for e in EVENTS] + [("y", "{}"), ("y", '{"k":false}')], "dataset_id string, event string")
    fields = event_fields(df)
    rows = fields.collect()
    assert {r.path: (r.events, r.types, r.required) for r in rows if r.dataset_id == "x"} == plain_fields(EVENTS)
    assert [(r.path, r.events, r.types, r.required) for r in rows if r.dataset_id == "y"] == [("/k", 1, ["boolean"], False)]
    documents = {r.dataset_id: json.loads(r.document) for r in schema_documents(fields).collect()}
    assert documents["y"]["properties"] == {"k": {"type": "boolean"}} and "required" not in documents["y"]
    assert sorted(declared_paths(json.dumps(documents["x"]))) == sorted(plain_fields(EVENTS))
    assert event_fields(df.limit(0)).count() == 0


def test_schema_documents_nest():
    found = schema_document([("/a/b~1c", ["integer", "number"], True), ("/a", ["null", "object"], True)])
    assert json.loads(found) | {"$schema": None} == {
        "$schema": None, "type": "object", "required": ["a"],
        "properties": {"a": {"type": ["null", "object"], "required": ["b/c"], "properties": {"b/c": {"type": "number"}}}}}


def test_declared_paths():
    assert declared_paths('{"properties":{"a":{"properties":{"b":1}},"c/d":null}}') == ["/a", "/c~1d", "/a/b"]
    for schema in (None, "", "{", "[]", "5", '{"properties":[1]}', '{"properties":{"a":NaN}}'):
        assert declared_paths(schema) == []


def test_inference_over_the_landed_events(spark):
    folder, events = tables("sf0.001"), defaultdict(list)
    for r in dataset_event_landing(spark, folder).select("dataset_id", "event").collect():
        events[r.dataset_id].append(r.event)
    rows = dataset_schema_inference(spark, folder).collect()
    got = {(r.dataset_id, r.path): (r.events, r.types, r.required) for r in rows if r.events}
    assert got == {(d, p): v for d, e in events.items() for p, v in plain_fields(e).items()}
    assert len(rows) == len({(r.dataset_id, r.path) for r in rows}) and any(r.declared for r in rows)
    assert all(r.declared and r.types == [] and not r.required for r in rows if not r.events)
