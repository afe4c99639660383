"""SimHash groups against a comparison of all pairs, and the parts they rest on."""

import random

import numpy as np
import pytest
import xxhash

from ferry.llm import simhash
from ferry.llm.components import connected_components
from tests.conftest import tables


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(b" ".join(run), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """The least id reachable over values with at most two differing bits."""
    ids = sorted(values)
    codes = np.array([values[i] for i in ids], dtype=np.uint64)
    group = dict(zip(ids, ids))
    for i, code in zip(ids, codes):
        for j in np.flatnonzero(np.bitwise_count(codes ^ code) <= 2):
            a, b = group[i], group[ids[j]]
            if a != b:
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_comparison_of_all_pairs(spark, scale):
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables(scale) + "/documents.parquet").collect()}
    marks = {i: plain_fingerprint(text) for i, text in texts.items()}
    rows = simhash.near_duplicates(spark, tables(scale)).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{mark:016x}" for i, mark in marks.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(marks)


@pytest.mark.parametrize("crowd", [2, 64])
def test_links_miss_no_close_pair(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(5)
    values = {pick.getrandbits(64) for _ in range(60)} | {0, 1, 3, 7, 15}
    for value in list(values):
        for _ in range(4):
            for _ in range(pick.randint(1, 3)):
                value ^= 1 << pick.randrange(64)
            values.add(value)
    signed = {int(np.uint64(v).astype(np.int64)): v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    rows = links.collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 2 for r in rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == plain_groups(signed)


def test_every_word_is_near_one_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    nearest = words ^ simhash.error_patterns()[simhash.syndrome(words)]
    assert (simhash.syndrome(nearest) == 0).all() and (np.bitwise_count(nearest ^ words) <= 3).all()
    assert len(np.unique(simhash.error_patterns())) == 2048


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (900, 900)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_one_document_of_each_group_stays(documents):
    base = " ".join(f"word{i}" for i in range(3000))
    docs = documents([base, base + " end", "other text here", None, "", base.upper()])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, 4}
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0
