"""Toxicity and quality of every document, odd ones included."""

import re
from collections import Counter

from ferry.llm import quality, toxicity
from tests.conftest import tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_a_plain_count(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet").select("doc_id", "text").collect()
    rows = quality.document_quality(spark, tables("odd")).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in rows) == Counter((d.doc_id, *plain_counts(d.text)) for d in docs)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_every_document_gets_a_toxicity(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet").select("doc_id").collect()
    rows = toxicity.document_toxicity(spark, tables("odd")).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_toxicity_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    docs = documents(["calm words", None, ""])
    assert toxicity.drop_toxic(docs, labels).count() == 3 and toxicity.drop_toxic(docs.limit(0), labels).count() == 0
