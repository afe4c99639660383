"""Prefix tree of conversations: which openings they share, and what computing those once saves.

A conversation becomes the digests of its turns in a row, so that sorting brings
shared openings together.  Ranges of the sorted conversations are shards.  Each
writes its tree as balanced parentheses: finding the parenthesis that closes a
node delimits its subtree, counting pairs that close at once gives its leaves,
and cumulative sums over the nodes in order give everything else.

Only the nodes on a shard's first and last path can go on in its neighbours.
These two spines are merged, by the same steps, into the top of the tree; it
grows with the number of shards and not with that of conversations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ferry.llm.text import cut_lineage, word_count

WIDTH = 16  # bytes of a turn's digest
SHARD = 200_000  # nodes after which a range of conversations starts its next shard
ID_BLOCK = 4096  # conversation ids that are listed at a time
NOBODY = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256(b"").hexdigest()



def _struct(**types: T.DataType | list[str]) -> T.StructType:
    """A field of each given type; ``numbers`` lists names of long fields that come first."""
    numbers = types.pop("numbers")
    return T.StructType([T.StructField(name, T.LongType()) for name in numbers] +
                        [T.StructField(name, kind) for name, kind in types.items()])


NODE = _struct(numbers=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"],
               ends_sha256=T.StringType())
# Of a node on a spine: what ends in it or hangs from it beside the spine.
PART = _struct(numbers=["words", "ends", "first", "children", "leaves", "saved"], ends_sha256=T.StringType())
SHARD_ROWS = T.StructType([*NODE, T.StructField("spine", T.LongType()), T.StructField("path", T.BinaryType()),
                           T.StructField("parts", T.ArrayType(PART))])
TOP_ROWS = T.StructType([*NODE, T.StructField("spines", T.ArrayType(T.LongType()))])


class RangeMinimum:
    """Minima of aligned blocks of 1, 2, 4 ... numbers, which answer many questions at once."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1:
            if len(self.levels[-1]) % 2:
                self.levels[-1] = np.append(self.levels[-1], NOBODY)
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))
        self.blocks = np.concatenate(self.levels)
        self.starts = np.cumsum([0, *map(len, self.levels)])

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least number of each range [start, end)."""
        found = np.full(len(start), NOBODY)
        for blocks in self.levels:
            for odd, at in (((start < end) & (start % 2 == 1), start), ((start < end) & (end % 2 == 1), end - 1)):
                found[odd] = np.minimum(found[odd], blocks[at[odd]])
            start, end = (start + 1) // 2, end // 2
        return found

    def first_below(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on with a number below ``bound``; there must be one.

        Goes right, by greater blocks where it can, to a block that holds such a
        number, and down into it.
        """
        place, level, todo = start.copy(), np.zeros(len(start), dtype=np.int64), np.arange(len(start))
        while len(todo):
            at, height = place[todo], level[todo]
            hit = self.blocks[self.starts[height] + at] < bound[todo]
            more = ~hit | (height > 0)
            at = np.where(hit, at * 2, at + 1)
            up = ~hit & (at % 2 == 0)
            todo = todo[more]
            place[todo], level[todo] = np.where(up, at // 2, at)[more], (height + up - hit)[more]
        return place


class Shard:
    """The tree over sorted paths: its parentheses, and the nodes in the order in which they open."""

    def __init__(self):
        self.path, self.open, self.first = b"", [0], None
        self.parentheses, self.parent, self.depth = [1], [-1], [0]
        self.parts = [[0, 0, NOBODY, 0, 0, 0]]  # words, ends, first, children, leaves, saved
        self.digests: dict[int, str] = {}

    def enter(self, path: bytes, words: Iterable[int]) -> list[int]:
        """The nodes from the root down ``path``, which must not sort before the last one."""
        both = range(min(len(path), len(self.path)) // WIDTH)
        same = bisect_left(both, True, key=lambda d: path[:(d + 1) * WIDTH] != self.path[:(d + 1) * WIDTH])
        self.parentheses += [-1] * (len(self.open) - 1 - same)
        del self.open[same + 1:]
        for n in list(words)[same:]:
            self.parent.append(self.open[-1])
            self.open.append(len(self.depth))
            self.depth.append(len(self.open) - 1)
            self.parentheses.append(1)
            self.parts.append([n, 0, NOBODY, 0, 0, 0])
        self.path = path
        self.first = self.first or (path, [*self.open])
        return self.open

    def add(self, node: int, ends: int, first: int | None, children: int = 0, leaves: int = 0, saved: int = 0) -> None:
        own = self.parts[node]
        own[1:] = own[1] + ends, min(own[2], NOBODY if first is None else first), own[3] + children, own[4] + leaves, own[5] + saved

    def measure(self) -> dict[str, np.ndarray]:
        """Each node's own values and its sums over the subtree."""
        steps = np.array(self.parentheses + [-1] * len(self.open), dtype=np.int64)
        words, ends, first, children, leaves, saved = np.array(self.parts, dtype=np.int64).T
        opens, excess = np.flatnonzero(steps == 1), np.cumsum(steps)
        closes = RangeMinimum(excess).first_below(opens, excess[opens])
        node, after = np.arange(len(opens)), np.cumsum(steps == 1)[closes]
        leaf = (steps[opens + 1] == -1) & (children == 0)

        def in_subtree(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[after] - sums[node]

        convs, parent = in_subtree(ends), np.array(self.parent)
        own = (convs - 1) * words
        return {"conv": RangeMinimum(first).least(node, after), "depth": np.array(self.depth), "parent": parent,
                "convs": convs, "children": children + np.bincount(parent[1:], minlength=len(node)),
                "leaf": leaf, "leaves": in_subtree(leaf + leaves), "own": own, "saved": in_subtree(own + saved)}

    def columns(self, of: dict[str, np.ndarray], nodes: np.ndarray) -> list[pa.Array]:
        """The columns of ``NODE``."""
        def ids(at: np.ndarray) -> pa.Array:
            return pa.array(of["conv"][at], pa.int64(), mask=(at < 0) | (of["conv"][at] == NOBODY))

        return [ids(nodes), pa.array(of["depth"][nodes]), ids(of["parent"][nodes]),
                *[pa.array(of[name][nodes]) for name in ("convs", "children", "leaves", "saved")],
                pa.array([self.digests.get(i, NO_ENDS) for i in nodes.tolist()], pa.string())]

    def finish(self, spine: int) -> Iterator[pa.RecordBatch]:
        """The nodes beside the spines, with the spine they hang from if any, and then both spines."""
        of, schema = self.measure(), to_arrow_schema(SHARD_ROWS)
        spines = {spine: self.first, spine + 1: (self.path, self.open)}
        on = np.zeros(len(self.depth), dtype=np.int64)
        for number, (_, nodes) in reversed(spines.items()):
            on[nodes] = number - spine + 1
        inner = np.flatnonzero(on == 0)
        above = on[of["parent"][inner]]
        yield pa.RecordBatch.from_arrays(
            [*self.columns(of, inner), pa.array(spine + above - 1, mask=above == 0),
             *[pa.nulls(len(inner), schema.field(name).type) for name in ("path", "parts")]], schema=schema)
        # Of a spine node's sums, leave out itself and what lies further down a spine.
        beside = {"ends": of["convs"].copy(), "children": of["children"].copy(), "leaves": of["leaves"] - of["leaf"],
                  "saved": of["saved"] - of["own"]}
        lower = np.flatnonzero(on)[1:]
        further = {"ends": of["convs"], "children": np.ones_like(on), "leaves": of["leaves"], "saved": of["saved"]}
        for name, values in beside.items():
            np.subtract.at(values, of["parent"][lower], further[name][lower])
        parts = []
        for number, (_, nodes) in spines.items():
            # The nodes that both spines share count in the first one.
            parts.append([{"words": self.parts[i][0], "first": int(of["conv"][i])} | (
                {"ends_sha256": self.digests.get(i)} | {k: int(v[i]) for k, v in beside.items()}
                if on[i] == number - spine + 1 else dict.fromkeys(beside, 0)) for i in nodes])
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(2, field.type) for field in schema][:-3], pa.array([*spines]),
             pa.array([path for path, _ in spines.values()], pa.binary()), pa.array(parts, schema.field("parts").type)],
            schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over the sorted rows (path, words, ends, first, ids) of a partition."""
    spine, shard = TaskContext.get().partitionId() << 32, Shard()
    for path, same in groupby(_rows(batches), itemgetter(0)):
        if len(shard.depth) > SHARD:
            yield from shard.finish(spine)
            spine, shard = spine + 2, Shard()
        digest, between, node = hashlib.sha256(), b"", None
        for _, words, ends, first, ids in same:
            node = shard.enter(path, words)[-1] if node is None else node
            shard.add(node, ends, first)
            if ids:
                digest.update(between + ids.encode())
                between = b","
        shard.digests[node] = digest.hexdigest()
    if shard.first:
        yield from shard.finish(spine)


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top of the tree from the sorted spines (path, spine, parts) of all shards."""
    top, spines = Shard(), {}
    for path, spine, parts in _rows(batches):
        for node, part in zip(top.enter(path, [part["words"] for part in parts[1:]]), parts):
            top.add(node, *[part[name] for name in ("ends", "first", "children", "leaves", "saved")])
            spines.setdefault(node, []).append(spine)
            if part["ends_sha256"]:
                top.digests[node] = part["ends_sha256"]
    if spines:
        nodes = np.arange(len(top.depth))
        yield pa.RecordBatch.from_arrays([*top.columns(top.measure(), nodes), pa.array([spines[i] for i in nodes.tolist()])],
                                         schema=to_arrow_schema(TOP_ROWS))


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as ``conv_id``, ``path`` (16 bytes for each turn) and ``words`` of its turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), word_count(text).alias("words"))
                        .alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An opening is a conversation's first ``depth`` turns; the root has none.  Its
    members are the conversations that start with it.  Returns ``conv_id`` (the
    smallest member, which with ``depth`` names the node), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` (words
    that need not be computed again, in the whole subtree), and ``ends_sha256``
    (of the ids of members that have no further turns, ascending, joined by commas).

    Turns are ordered by ``turn`` (null first), those that share a number by role and
    digest.  A null role or text is empty, so repeated rows are turns of their own.
    Rows without ``conv_id`` form one conversation that no id stands for.
    ``conversations`` may list ids that count even without turns.  Other columns
    are not read; an empty input gives no rows.  A task must hold 16 bytes for
    each turn of its longest conversation.
    """
    # Equal conversations are listed in blocks of ids, however many there are.
    sequences = turn_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.first("words").alias("words"), F.count("*").alias("ends"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    shards = cut_lineage(sequences.repartitionByRange("path").sortWithinPartitions("path", "block")
                         .select("path", "words", "ends", "first", "ids").mapInArrow(_build_shards, SHARD_ROWS))
    spines = shards.where("path is not null").select("path", "spine", "parts")
    top = cut_lineage(spines.coalesce(1).sortWithinPartitions("path", "spine").mapInArrow(_merge_spines, TOP_ROWS))
    inner, names = shards.where("path is null"), top.drop("spines").columns
    parents = top.select(F.explode("spines").alias("spine"), (F.col("depth") + 1).alias("depth"),
                         F.col("conv_id").alias("parent_conv_id"))
    hanging = inner.where("spine is not null").drop("parent_conv_id").join(parents, ["spine", "depth"])
    return top.select(names).union(inner.where("spine is null").select(names)).union(hanging.select(names))
