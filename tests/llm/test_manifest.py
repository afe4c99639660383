"""Manifests against a plain Merkle tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ferry.llm import manifest
from tests.conftest import tables


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if row[f] is None else str(row[f]) for f in manifest.LEAF_FIELDS]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(leaves):
    """The root, and for each leaf the (left, right) neighbours on its way up."""
    paths, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i - 1], "") if i % 2 else ("", level[i + 1] if i + 1 < len(level) else ""))
        level, at = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)], [i // 2 for i in at]
    return level[0], paths


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row.lang, []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    made = {}
    for lang in order:
        members = sorted(((r.doc_id is not None, r.doc_id or 0, leaf(r)) for r in groups[lang]))
        made[lang] = members, *tree([m[2] for m in members])
    root, upper = tree([made[lang][1] for lang in order])
    return sorted((made[lang][0][i][2], made[lang][1], root, tuple(path + above))
                  for lang, above in zip(order, upper) for i, path in enumerate(made[lang][2]))


def check(docs):
    got = sorted((r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof))
                 for r in manifest.dataset_manifest(docs).collect())
    assert got == plain_manifest(docs.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_plain_tree(spark, scale):
    check(spark.read.parquet(tables(scale) + "/documents.parquet"))


@pytest.mark.parametrize("step", [1, 2, 8])
def test_small_and_uneven_trees(spark, documents, monkeypatch, step):
    monkeypatch.setattr(manifest, "LEVELS", step)
    monkeypatch.setattr(manifest, "SUBTREE", 1 << step)
    docs = documents(["é", None, ""])
    for lang, n in ((None, 1), ("de", 2), ("zz", 21), ("", 5)):
        docs = docs.union(documents([f"text {i}" for i in range(n)], first=100, lang=lang))
    check(docs.withColumn("tree", F.lit(1)).withColumn("proof", F.lit("x")))
    check(documents(["one"]))


def test_repeated_rows_and_null_ids(documents):
    docs = documents(["same", "other"])
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    check(docs.union(docs).union(nameless).union(nameless))
    assert manifest.dataset_manifest(docs.where("false")).count() == 0


def test_only_untouched_rows_verify(documents):
    docs = documents([f"text {i}" for i in range(40)])
    claimed = manifest.leaf_digest(*[F.concat(F.col(f), F.when(F.col("doc_id") == 7, "x").otherwise("")) if f == "text"
                                     else F.col(f) for f in manifest.LEAF_FIELDS])
    rows = manifest.dataset_manifest(docs.withColumn("claimed", claimed), keep=["claimed"])
    broken = rows.where(manifest.fold_proof(F.col("claimed"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in broken.collect()] == [7]
