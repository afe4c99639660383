"""Property tests: paging and payload labels on generated inputs."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.functions.json import payload_label
from ferry.operators import paging as P
from tests.test_payloads import rfc_label

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Naive UTC wall-clock values, as collected rows come back (the tests run with TZ=UTC).
times = st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, d, h) for d in (1, 2) for h in (0, 5)]))
names = st.one_of(st.none(), st.sampled_from(["", "a", "B", "é", "中", "a "]))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), names, times), min_size=0, max_size=40)


def _key(row):
    """Cursor order: time, then id, then name, ascending with nulls last; text by UTF-8 bytes."""
    ident, name, ts = row
    return ((ts is None, ts or dt.datetime.min), (ident is None, ident or 0),
            (name is None, (name or "").encode("utf-8")))


@SLOW
@given(data=rows, page_size=st.integers(1, 7), cap=st.integers(-1, 20))
def test_pages_partition_the_input_in_cursor_order(spark, data, page_size, cap):
    df = spark.createDataFrame(data, "id int, name string, time timestamp")
    got = sorted((r.position, r.page, (r.id, r.name, r.time)) for r in
                 P.page_assign(df, "time", page_size, tie_breakers=["id", "name"]).collect())
    want = sorted(data, key=_key)
    assert [p for p, _, _ in got] == list(range(1, len(data) + 1))
    assert [pg for _, pg, _ in got] == [(i // page_size) + 1 for i in range(len(data))]
    assert [_key(r) for _, _, r in got] == [_key(r) for r in want]
    capped = P.event_cap(df, "time", page_size, cap, tie_breakers=["id", "name"]).collect()
    keep = len(data) if cap == -1 else min(len(data), (cap // page_size + 1) * page_size)
    assert sorted(_key((r.id, r.name, r.time)) for r in capped) == [_key(r) for r in want[:keep]]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.text(max_size=3),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=2), inner, max_size=3),
    max_leaves=6)


@st.composite
def payloads(draw):
    text = json.dumps(draw(json_values), ensure_ascii=draw(st.booleans()))
    pad = st.sampled_from(["", " ", "\n", "\t", "\r\n", " ", "x", ",", "]", "}"])
    choice = draw(st.integers(0, 3))
    if choice == 1:
        text = draw(pad) + text + draw(pad)
    elif choice == 2 and text:
        text = text[: draw(st.integers(0, len(text)))]
    elif choice == 3:
        text = text + draw(pad) + text
    return text


@SLOW
@given(values=st.lists(payloads(), min_size=1, max_size=30))
def test_labels_match_a_strict_parser(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.label for r in df.select(payload_label(F.col("value")).alias("label")).collect()]
    assert got == [rfc_label(v) for v in values]
