"""Exact deduplication, shared lines and source mixing against reference SQL and small cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.llm import exact_dedup, line_dedup, mixing
from tests.conftest import tables
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (exact_dedup.exact_duplicates, exact_dedup.EXACT_DUPLICATES_SQL),
    (line_dedup.repeated_lines, line_dedup.REPEATED_LINES_SQL)])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_matches(job(spark, tables(scale)), duck(tables(scale)), sql)


def test_frequent_and_rare_copies_agree(documents):
    docs = documents(["Same"] * 40 + ["pair", "PAIR", None, "", "É", "é"] + [f"text {i}" for i in range(30)])
    for counters in (3, 1000):
        rows = {r.doc_id: r for r in exact_dedup.duplicate_decisions(docs, counters).collect()}
        assert len(rows) == 76
        assert {rows[i].keep_id for i in range(1, 41)} == {40} and rows[1].group_size == 40
        assert rows[41].keep_id == 42 and rows[43].keep_id == 44 and rows[45].kept and rows[46].kept
        kept = {i for i, r in rows.items() if r.kept}
        assert {r.doc_id for r in exact_dedup.drop_duplicates(docs, counters).collect()} == kept


def test_frequent_values_misses_none(spark):
    values = ["a"] * 300 + ["b"] * 200 + [f"v{i}" for i in range(500)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(7)
    found = {r.value for r in exact_dedup.frequent_values(df, "value", 9).collect()}
    assert {"a", "b"} <= found and len(found) <= 10


def test_repeated_rows_keep_one_copy_and_all_columns(documents):
    docs = documents(["x", "y"]).union(documents(["x", "y"])).withColumn("winner", F.lit(1)).withColumn("place", F.lit(2))
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r.text for r in kept.collect()) == {"x": 1, "y": 1}
    assert Counter(r.kept for r in exact_dedup.duplicate_decisions(docs).collect()) == {True: 2, False: 2}


def test_shared_lines_go_everywhere(documents):
    docs = documents([f"own {i}\n  Shared Line\t\n" + "\n".join(f"{i}-{k}" for k in range(i * 9)) + "\nshared line"
                      for i in range(20)] + [None, ""])
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(rows) == 22
    for i in range(20):
        lines = docs.where(F.col("doc_id") == i + 1).first().text.split("\n")
        assert rows[i + 1].text == "\n".join(x for x in lines if x.strip().lower() != "shared line")
        assert rows[i + 1].n_dropped == 2 and rows[i + 1].n_lines == len(lines)
    assert rows[21].text == "" and rows[21].n_lines == 1


def test_repeated_rows_count_as_one_document(documents):
    docs = documents(["line a"] * 5)
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(docs.union(docs)).collect()} == {0}
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(docs, min_documents=5).collect()} == {1}


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshares the excess of capped sources, round by round."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while free and left > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mix_meets_targets(spark, scale):
    rows = mixing.source_mix(spark, tables(scale)).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(tables(scale) + "/documents.parquet").collect()}
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len((docs[r.doc_id].text or "").encode().split()) and r.taken in (0, r.size, 2 * r.size)
        sizes[source] += r.size
        taken[source] += r.taken
        longest[source] = max(longest[source], r.size)
    want = expected_targets(sizes)
    assert len(rows) == len(docs)
    for r in rows:
        assert r.target == pytest.approx(want[docs[r.doc_id].source])
        assert r.source_size == sizes[docs[r.doc_id].source]
    for source, target in want.items():
        assert abs(taken[source] - target) <= longest[source] / 2 + 1


def test_mixed_rows_follow_the_decisions(documents):
    docs = documents([("one two three " * (i % 7), f"s{i % 5}" if i % 5 else None) for i in range(200)])
    docs = docs.withColumn("copies", F.lit(9)).withColumn("size", F.lit(9))
    copies = {r.doc_id: r.copies for r in mixing.mix_decisions(docs).collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})


def test_source_without_words_leaves_the_others_mixed(documents):
    docs = documents([("one two three", "full")] * 6 + [(None, "hollow"), ("", "hollow"), (" \n", "hollow")])
    rows = {r.doc_id: r for r in mixing.mix_decisions(docs).collect()}
    assert len(rows) == 9 and {rows[i].copies for i in (7, 8, 9)} == {0}
    assert rows[1].target == 27 and rows[7].source_size == rows[7].target == 0
    copies = Counter({i: r.copies for i, r in rows.items() if r.copies})
    assert sum(copies.values()) == 9 and Counter(r.doc_id for r in mixing.mix_sources(docs).collect()) == copies


def test_empty_tables(documents):
    none = documents(["x"]).where("false")
    for operator in (exact_dedup.duplicate_decisions, exact_dedup.drop_duplicates, line_dedup.drop_repeated_lines,
                     mixing.mix_decisions, mixing.mix_sources):
        assert operator(none).count() == 0
