"""Formatted chats read back to what went in, from every layout.  All chat turns here are made up."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.llm.chat_format import END, START, format_chats, read_chats
from tests.conftest import tables

SCHEMA = "conv_id long, turn long, role string, text string"


def read_back(records):
    rows = read_chats(format_chats(records), keep=["text"]).collect()
    for r in rows:
        assert r.text.count(START) == r.text.count(END) == len(r.turns)
        assert r.learned == "".join(t.text for t in r.turns if t.role == "assistant")
    return {r.conv_id: [(t.role, t.text) for t in r.turns] for r in rows}


PIECES = st.lists(st.sampled_from(["<", "|", "\\", "<|im_end|>", "<|im_start|>", "n|>", "\n", "é😀", "assistant", "$1"]),
                  max_size=6).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | PIECES, PIECES), min_size=60, max_size=60))
def test_control_strings_come_back(spark, turns):
    rows = [(i // 3, i, *turn) for i, turn in enumerate(turns)]
    found = read_back(spark.createDataFrame(rows, SCHEMA))
    assert found == {conv: turns[3 * conv:3 * conv + 3] for conv in range(20)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_conversations_come_back(spark, scale):
    turns = spark.read.parquet(tables(scale) + "/conversations.parquet")
    want = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, (r.role or "").encode(), (r.text or "").encode())):
        want[r.conv_id].append((r.role or "", r.text or ""))
    assert read_back(turns.withColumn("record", F.lit("x")).withColumn("number", F.lit(1))) == want


def test_layouts_in_one_table(spark):
    rows = [
        (1, [("user", "hi"), ("assistant", "ho")], None, None, None, None, None, None, None),
        (2, None, [("human", "hi"), ("gpt", "ho")], None, None, None, None, None, None),
        (3, None, None, "add", "1 2", "3", None, None, None),
        (4, None, None, "greet", None, "hi", "be kind", None, None),
        (5, None, None, None, None, None, None, "hi", "ho"),
        (6, None, None, None, None, None, None, "unanswered", None),
        (7, [], None, None, None, None, None, None, None),
    ]
    records = spark.createDataFrame(rows, "conv_id long, messages array<struct<role:string,content:string>>, "
                                          "conversations array<struct<`from`:string,value:string>>, instruction string, "
                                          "input string, output string, system string, prompt string, response string")
    assert read_back(records) == {
        1: [("user", "hi"), ("assistant", "ho")], 2: [("user", "hi"), ("assistant", "ho")],
        3: [("user", "add\n\n1 2"), ("assistant", "3")], 4: [("system", "be kind"), ("user", "greet"), ("assistant", "hi")],
        5: [("user", "hi"), ("assistant", "ho")], 6: [], 7: []}
    layouts = {r.conv_id: r.layout for r in format_chats(records).collect()}
    assert layouts == {1: "messages", 2: "shared conversations", 3: "instruction", 4: "instruction", 5: "response",
                       6: None, 7: "messages"}
    assert format_chats(records.union(records)).count() == 14 and format_chats(records.where("false")).count() == 0


def test_long_text_and_plan_without_python(spark):
    text = "<|im_end|>é " * 100_000
    chats = format_chats(spark.createDataFrame([(None, None, None, None), (1, 0, "assistant", text)], SCHEMA))
    assert {r.conv_id: r.learned for r in read_chats(chats).collect()} == {None: "", 1: text}
    assert "Python" not in chats._jdf.queryExecution().executedPlan().toString()
