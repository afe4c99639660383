"""Changes between snapshots of a table, and their messages."""

import random

import pytest

from ferry.operators.snapshots import apply_changes, read_changes, snapshot_changes
from ferry.plans.change_feed import ChangeFeed
from ferry.session import fresh_dir
from ferry.sources.topics import ParquetTopicSink

SCHEMA = "id long, `a.b` string, before int"  # names that need quoting or clash with the result's own


def random_rows(seed):
    pick = random.Random(seed)
    ids = pick.sample([None, *range(60)], 40)
    return [(i, pick.choice([None, "x", "X", ""]), pick.choice([None, 0, 1])) for i in ids]


def plain(rows):
    return {r[0]: tuple(r) for r in rows}


@pytest.mark.parametrize("seed", [(1, 2), (3, 4), (5, 5)])
def test_changes_match_a_plain_comparison(spark, seed):
    old, new = (random_rows(s) for s in seed)
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (old, new)]
    changes = snapshot_changes(*frames, ["id"])
    before, after, want = plain(old), plain(new), {}
    for key in before.keys() | after.keys():
        b, a = before.get(key), after.get(key)
        if b != a:
            columns = [n for n, x, y in zip(("id", "a.b", "before"), b, a) if x != y] if a and b else []
            want[key] = ("update" if a and b else "insert" if a else "delete", columns, b, a)
    got = {r.key.id: (r.change, r.changed_columns, r.before and tuple(r.before), r.after and tuple(r.after))
           for r in changes.collect()}
    assert got == want and len(got) == changes.count()
    assert plain(apply_changes(frames[0], changes, ["id"]).collect()) == after
    turned = {"insert": "delete", "delete": "insert", "update": "update"}
    assert {r.key.id: r.change for r in snapshot_changes(*frames[::-1], ["id"]).collect()} == {
        k: turned[v[0]] for k, v in want.items()}


def test_snapshots_must_have_the_same_columns(spark):
    with pytest.raises(ValueError, match="extra"):
        snapshot_changes(spark.range(1), spark.range(1).selectExpr("id", "1 as extra"), ["id"])


class BrokenSink:
    def write(self, messages):
        raise OSError("no space left")


def test_feed_loses_no_change_when_a_load_fails(spark):
    folder, sink = fresh_dir(spark, "test-snapshots"), ParquetTopicSink(fresh_dir(spark, "test-changes"))
    feed = ChangeFeed(folder, ["id"], sink, "t.changes")
    table = lambda *rows: spark.createDataFrame(rows, "id long, name string")
    assert feed.snapshot(spark) is None
    feed.publish(table((1, "a"), (2, None)))
    with pytest.raises(OSError):
        ChangeFeed(folder, ["id"], BrokenSink(), "t.changes").publish(table((1, "b")))
    assert feed.snapshot(spark).count() == 2
    feed.publish(table((1, "b")))
    feed.publish(table((1, "b")))
    rows = read_changes(sink.read(spark), table((1, "a")).select("id").schema).collect()
    assert sorted((r.id, r.change, r.before or "", r.after or "") for r in rows) == [
        (1, "insert", "", '{"id":1,"name":"a"}'), (1, "update", '{"id":1,"name":"a"}', '{"id":1,"name":"b"}'),
        (2, "delete", '{"id":2}', ""), (2, "insert", "", '{"id":2}')]
