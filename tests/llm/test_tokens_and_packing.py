"""Token counts and packing against the tokenizer library itself."""

import math
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ferry.llm import packing, tokens
from tests.conftest import tables

# Made-up texts with special strings, odd white space, long words and several scripts.
ODD_TEXTS = [None, "", " ", "a  b\n\n c\t d e\x1cf", "It's <|endoftext|> x<|startoftext|>y, isn't it?", "ΑΣ Σ. é É",
             "word, word. ., 12.5, a1.", "x" * 5000, "日本語 テキスト, кот.", "one two three " * 3000,
             "DENİZLİ. DENİZLİ, İ.", *(f"ab{chr(c)}. {chr(c)}," for c in (*range(0x958, 0x960), 0x9DC, 0x9DD, 0x9DF))]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return tokens.tokenizer_file(request.param)


@pytest.fixture(scope="module")
def caches():
    """Word caches that last over all examples, so that remembered words are used too."""
    return [tokens.WordCache(Path(tokens.tokenizer_file(name)).read_text("utf-8"), tokens.packed_ids)
            for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]


def whole(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(documents, tokenizer):
    rows = {r.doc_id: r for r in tokens.count_tokens(documents(ODD_TEXTS), tokenizer, frequent=5).collect()}
    for i, text in enumerate(ODD_TEXTS, 1):
        n = len(whole(tokenizer, text))
        assert (rows[i].n_tokens, rows[i].over_limit, rows[i].n_bytes) == (n, n > 2048, len((text or "").encode()))


def test_all_documents_match_the_library(spark):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in spark.read.parquet(tables("odd") + "/documents.parquet").collect()}
    rows = tokens.token_counts(spark, tables("odd")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)


@given(st.lists(st.lists(st.sampled_from([
    "ab", "Word", "é", "É", "ß", "ª", "µ", "\u0301", "İ", "'s", "'", "7", "_", ".", "!!", "$", "&", "<|endoftext|>", "-", " ",
    "\n", "\u00a0", "中", "ﬁ", "[", "#*"]), max_size=8).map("".join), max_size=20))
@settings(max_examples=150, deadline=None)
def test_words_and_punctuation_match_the_library(caches, texts):
    for cache in caches:
        found = [b"".join(words) for words in cache.look_up(texts)]
        assert found == [tokens.packed_ids(cache.ids(text)) for text in texts]


def test_packing_round_trip(documents, tokenizer):
    docs = documents(ODD_TEXTS + ["some words here"] * 50)
    size = 64
    ids = {i: whole(tokenizer, r) + [1] for i, r in enumerate(ODD_TEXTS + ["some words here"] * 50, 1)}
    rows = packing.pack_documents(docs, tokenizer, size).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == r.piece * size and len(part) == r.length
        assert r.ids_crc32 == crc32(np.array(part, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r.length)
    assert {i: sum(n) for i, n in pieces.items()} == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / size) + 1


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_plan_uses_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=33)
    placed, sequences = np.zeros(33, dtype=int), 0
    for times, filling in packing.plan_sequences(counts):
        assert sum(n * k for n, k in filling) <= 32
        sequences += times
        for n, k in filling:
            placed[n] += times * k
    assert (placed == counts).all()
    free = []  # first-fit decreasing, a known good packing
    for n in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(free) if room >= n), None)
        if at is None:
            free.append(32 - n)
        else:
            free[at] -= n
    assert sequences <= len(free) + 1


def test_empty_tables(documents, tokenizer):
    none = documents(["x"]).where("false")
    assert tokens.count_tokens(none, tokenizer).count() == 0
    assert packing.pack_documents(none, tokenizer).count() == 0
