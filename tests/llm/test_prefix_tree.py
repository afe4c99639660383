"""Prefix trees against plain sets of openings."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import prefix_tree
from tests.conftest import tables

SCHEMA = "conv_id long, turn long, role string, text string"


def words(text):
    return len(text.encode().split())


def plain_tree(conversations):
    """Rows of the tree over {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children or not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words(node[-1][1]) if node else 0
    return sorted((min(c), len(n), min(members[n[:-1]]) if n else -1, len(c), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, c in members.items())


def found_tree(turns, conversations=None):
    rows = prefix_tree.prefix_tree(turns, conversations).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in rows)


def grouped(turns):
    made = defaultdict(list)
    for r in turns.collect():
        made[r.conv_id].append(((r.turn is not None, r.turn or 0), r.role or "",
                                hashlib.sha256(f"{len((r.role or '').encode())}:{r.role or ''}{r.text or ''}".encode()).hexdigest(),
                                r.text or ""))
    return {conv: [(role, text) for _, role, _, text in sorted(rows)] for conv, rows in made.items()}


@pytest.mark.parametrize("shard", [20, 200_000])
def test_matches_plain_sets(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "SHARD", shard)
    monkeypatch.setattr(prefix_tree, "ID_BLOCK", 5)
    pick = random.Random(7)
    made = {conv: [(pick.choice(["user", "assistant"]), pick.choice(["yes", "no no", "a b c"])) for _ in range(pick.randint(0, 6))]
            for conv in range(300)}
    made |= {conv: [("user", "hi there")] * 4 for conv in range(1000, 1100)} | {5000: [("user", "on and on")] * 700}
    rows = [(conv, i, *turn) for conv, turns in made.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in made], "conv_id long")
    # Many small ranges, so that hot openings span shards.
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("path", F.lit(1))
    assert found_tree(turns, ids) == plain_tree(made)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conversations_with_nulls_and_repeated_rows(spark, scale):
    turns = spark.read.parquet(tables(scale) + "/conversations.parquet")
    assert found_tree(turns) == plain_tree(grouped(turns))


def test_missing_ids_and_no_rows(spark):
    turns = spark.createDataFrame([(None, 0, "user", "hi"), (3, 0, "user", "hi"), (3, None, None, None)], SCHEMA)
    rows = {(r.conv_id, r.depth): r for r in prefix_tree.prefix_tree(turns).collect()}
    assert rows[3, 0].n_convs == 2 and rows[None, 1].n_convs == 1 and rows[3, 2].n_leaves == 1
    assert prefix_tree.prefix_tree(turns.where("false")).count() == 0


def test_range_minimum():
    pick = np.random.default_rng(3)
    for n in (1, 2, 7, 64, 301):
        values = pick.integers(0, 50, n)
        found = prefix_tree.RangeMinimum(values)
        start = pick.integers(0, n, 200)
        end = np.array([pick.integers(s + 1, n + 1) for s in start])
        assert (found.least(start, end) == [values[s:e].min() for s, e in zip(start, end)]).all()
        bound = np.array([values[s:].min() + 1 for s in start])
        assert (found.first_below(start, bound) == [s + np.flatnonzero(values[s:] < b)[0] for s, b in zip(start, bound)]).all()
