"""Merkle manifest of a dataset: a root digest, and for every document a proof that it belongs to it.

Documents of one language form a tree in the order of their ids, and the roots
of the languages form the top tree.  Only every eighth level of a tree is
stored.  To extract proofs, the levels between are computed again for each
aligned subtree of 256 stored nodes, give the siblings on each path and are
dropped.  Subtrees are rows of their own, so a language may hold any share of
the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.text import cut_lineage
from ferry.operators.paging import assign_positions

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 8  # from one stored level to the next
SUBTREE = 1 << LEVELS
MOST_TREES = 100_000  # languages whose sizes are broadcast


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of a row: each field as UTF-8 length, ':' and text, or '-' for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _levels(digests: Column, height: Column) -> Column:
    """The nodes of a subtree level by level, from ``digests`` up; a node without a neighbour is hashed alone."""
    def above(level: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")),
            lambda i: F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256))

    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(digests),
                       lambda levels, _: F.array_append(levels, above(F.element_at(levels, -1))))


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of the path from node ``place`` of the first level, below the last level."""
    def beside(level: Column, i: Column) -> Column:
        at = F.call_function("shiftright", place, i)
        return F.struct(F.when(at % 2 == 1, F.get(level, at - 1)).otherwise("").alias("left"),
                        F.when(at % 2 == 0, F.coalesce(F.get(level, at + 1), F.lit(""))).otherwise("").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """Every eighth level of the trees over ``nodes`` (``tree``, ``place`` from 0, ``leaves`` of the tree, ``digest``, ``row``).

    Each is a table of subtrees: ``tree``, ``place``, ``height`` and ``members`` in
    order.  The last one has one row per tree; ``top`` is a subtree's upper node.
    """
    most = nodes.agg(F.max(_height(F.col("leaves")))).first()[0] or 0
    stored = []
    for below in range(0, max(most, 1), LEVELS):
        subtrees = nodes.groupBy("tree", "leaves", F.floor(F.col("place") / SUBTREE).alias("place")).agg(
            F.sort_array(F.collect_list(F.struct(F.pmod("place", F.lit(SUBTREE)).cast("int").alias("at"), "digest", "row")))
            .alias("members"))
        height = F.greatest(F.lit(0), F.least(F.lit(LEVELS), _height(F.col("leaves")) - below))
        subtrees = subtrees.withColumn("height", height)
        top = F.element_at(F.element_at(_levels(F.col("members.digest"), F.col("height")), -1), 1)
        stored.append(cut_lineage(subtrees.withColumn("top", top)))
        nodes = stored[-1].select("tree", "leaves", "place", F.col("top").alias("digest"), F.lit(None).alias("row"))
    return stored


def _proofs(stored: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves' ``row`` and ``digest`` with their ``proof``.

    ``above`` has for each ``tree`` the ``proof`` of its root and other columns to hand down (``given``).
    """
    paths = above.withColumn("place", F.lit(0).cast("long"))
    for subtrees in reversed(stored):
        joined = subtrees.join(paths, ["tree", "place"]).withColumn("levels", _levels(F.col("members.digest"), F.col("height")))
        members = F.transform("members", lambda m: F.struct(
            m["at"].alias("at"), m["digest"].alias("digest"), m["row"].alias("row"),
            F.concat(_siblings(F.col("levels"), m["at"]), F.col("proof")).alias("proof")))
        paths = joined.select("tree", "given", (F.col("place") * SUBTREE).alias("first"), F.explode(members).alias("m")).select(
            "tree", "given", (F.col("first") + F.col("m.at")).alias("place"), "m.digest", "m.row", "m.proof")
    return paths


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document with its place in the dataset's Merkle tree.

    Returns ``doc_id``, the columns named in ``keep``, ``leaf`` (digest of the
    ``fields``), ``subroot`` (of its language), ``root`` (of the dataset) and
    ``proof``: from the leaf up, the digests left and right of the path.

    Leaves of a language ascend by ``doc_id`` (null first), rows that share an id by
    digest, so the root doesn't depend on the order of rows.  A null language
    comes before all others.  Repeated rows are leaves of their own; other
    columns are not read; an empty input gives no rows.
    """
    # A text that sorts like the language, with null first.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("lang")), F.lit("0"))
    rows = docs.select(tree.alias("tree"), "doc_id", leaf_digest(*[F.col(f) for f in fields]).alias("digest"),
                       F.struct("doc_id", *keep).alias("row"))
    placed = assign_positions(rows, [F.col("tree"), F.col("doc_id").asc_nulls_first(), F.col("digest")])
    trees = cut_lineage(placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("leaves")))
    # A shuffle on the language would bring all documents of the commonest one to one task.
    trees = F.broadcast(trees) if trees.count() <= MOST_TREES else trees
    nodes = placed.join(trees, "tree").select("tree", (F.col("position") - F.col("first")).alias("place"), "leaves",
                                              "digest", "row")
    stored = _stored_levels(nodes)
    languages = assign_positions(stored[-1].select(F.col("tree").alias("row"), F.col("top").alias("digest")), [F.col("row")])
    count = languages.count()
    upper = _stored_levels(languages.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"),
                                            F.lit(count).cast("long").alias("leaves"), "digest", "row"))
    root = upper[-1].select("tree", F.col("top").alias("given"),
                            F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    subroots = _proofs(upper, root).select(
        F.col("row").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("given").alias("root")).alias("given"),
        "proof")
    return _proofs(stored, subroots).select("row.*", F.col("digest").alias("leaf"), "given.subroot", "given.root", "proof")
