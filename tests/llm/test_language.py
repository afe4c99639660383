"""The language model against naive Bayes in plain Python, with many languages and odd texts."""

import math
import random
from collections import Counter

import numpy as np

from ferry.llm.language import BITS, ORDERS, document_languages, fit_languages, identify_languages
from ferry.llm.models import hash_grams
from tests.conftest import tables


def plain_grams(text):
    codes = np.array([ord(c) if c.isalpha() else 32 for c in text.lower() + " \n"])
    return Counter(b for n in ORDERS for b in hash_grams(codes, n, BITS)[:1 - n].tolist() + [0] * (n - 1))


def plain_language(text, counts):
    if not any(c.isalpha() for c in text or ""):
        return "und", 0.0
    scores = {}
    for lang, seen in counts.items():
        size = sum(seen.values()) + 0.5 * (1 << BITS)
        scores[lang] = sum(n * math.log((seen[g] + 0.5) / size) for g, n in plain_grams(text).items())
    best = max(scores.values())
    return max(sorted(scores), key=scores.get), 1 / sum(math.exp(s - best) for s in scores.values())


def test_every_language_is_learned(spark):
    pick = random.Random(7)
    words = lambda i: " ".join("".join(chr(0x4E00 + 20 * i + pick.randrange(20)) for _ in range(4)) for _ in range(12))
    rows = [(None if i % 50 == 0 else 3 * i + k, words(i), f"l{i:03}", 1) for i in range(260) for k in range(2)]
    odd = [(None, None, None, 1), (1, "", "l001", 1), (1, "12 !", None, 1), (2, "Ünseen words", None, 1), (3, None, "only null", 1)]
    docs = spark.createDataFrame(rows + odd + odd[:2], "doc_id long, text string, lang string, size int")
    counts = {}
    for _, text, lang, _ in rows + odd + odd[:2]:
        if text is not None and lang is not None:
            counts.setdefault(lang, Counter()).update(plain_grams(text))
    model = fit_languages(docs)
    assert {lang: dict(zip(b.tolist(), n.tolist())) for lang, (b, n) in model.items()} == counts and len(model) == 260
    found = identify_languages(docs.select("text", "doc_id"), model).collect()
    assert len(found) == docs.count()
    some = [(None, t, None, 1) for t in (rows[0][1], rows[-1][1])] + odd
    got = identify_languages(spark.createDataFrame(some, docs.schema).coalesce(1), model).collect()
    for (_, text, _, _), r in zip(some, got):
        lang, score = plain_language(text, counts)
        assert r.lang_pred == lang and math.isclose(r.score, score, rel_tol=1e-2, abs_tol=1e-6)


def test_empty_tables_and_models(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert fit_languages(docs) == {} and fit_languages(docs.limit(0)) == {}
    assert identify_languages(docs, {}).collect() == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), {}).count() == 0


def test_repeated_rows_and_nulls_are_all_answered(spark):
    docs = spark.read.parquet(tables("odd") + "/documents.parquet")
    rows = document_languages(spark, tables("odd")).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.lang_pred for r in rows)
