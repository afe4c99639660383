"""Token counts and token ids from public tokenizer files.

Tokenizers that drop white space give each blank-separated word the same tokens
wherever it stands, so a word needs to be encoded only once per worker.
Counting goes further: the lengths of the most frequent words are broadcast
and only the others are encoded.  No word is ever shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.text import read_documents, worker_memory

# Characters of words that a worker remembers, and of texts it splits at a time.
REMEMBERED, PORTION = 4_000_000, 1_000_000
# Punctuation that often follows a word.
MARKS = ".,;:!?*$%#&"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one $TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def portions(texts: list[str], size: int = PORTION) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters."""
    part, length = [], 0
    for text in texts:
        part.append(text)
        length += len(text)
        if length >= size:
            yield part
            part, length = [], 0
    if part:
        yield part


def words_of(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as unsigned 32-bit numbers."""
    return array("I", ids).tobytes()


class WordCache:
    """What ``measure`` (a length, or packed ids) makes of each word's token ids.

    Words seen lately are remembered in two generations of bounded size.  Where a
    tokenizer keeps white space, so that words can't be encoded one by one,
    whole texts take the place of words.

    Most words are Latin letters, perhaps with punctuation after them.  Where the
    tokenizer rewrites such letters one by one and parts them from the
    punctuation, its model is asked for the letters alone, which saves most of the
    time and serves all spellings that differ in case or punctuation.
    """

    def __init__(self, definition: str, measure: Callable):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.measure = measure
        self.seen, self.older, self.length, self.stems = {}, {}, 0, {}
        self.by_word = self._joins(["ab", "b1", "c"], " ") and self._joins(["c", "d"], "\n")
        self.letters = self._plain_letters() if self.by_word else {}
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{MARKS}]*)") if self.letters else None

    def _joins(self, parts: list[str], between: str) -> bool:
        return self.ids(between.join(parts)) == [*chain(*map(self.ids, parts))]

    def _pieces(self, text: str) -> list[str]:
        """What the model gets to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _plain_letters(self) -> dict[int, str]:
        """Latin letters and what the model sees of each, if that never depends on their neighbours."""
        letters = [c for c in map(chr, range(0x100)) if c.isalpha()]
        seen = {c: self._pieces(c) for c in letters}
        letters = [c for c in letters if len(seen[c]) == 1
                   and all(self._pieces(c + mark) == seen[c] + self._pieces(mark) for mark in MARKS)]
        table = {ord(c): seen[c][0] for c in letters}
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        pairs = "".join(a + b for a in letters for b in letters)
        if self._pieces(pairs) != [pairs.translate(table)] or any(set(token) <= {*letters, *MARKS} for token in added):
            return {}
        return table

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> None:
        for start in range(0, len(words), 10_000):
            some = words[start:start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.seen.update((word, self.measure(e.ids)) for word, e in zip(some, encoded))

    def _stem(self, letters: str):
        piece = letters.translate(self.letters)
        if piece not in self.stems:
            self.stems[piece] = self.measure([token.id for token in self.tokenizer.model.tokenize(piece)])
        return self.stems[piece]

    def _learn(self, words: set[str]) -> None:
        if self.length > REMEMBERED:
            self.seen, self.older, self.length, self.stems = {}, self.seen, 0, {}
        new = words.difference(self.seen)
        self.length += sum(map(len, new))
        again = new & self.older.keys()
        self.seen.update(zip(again, map(self.older.__getitem__, again)))
        new -= again
        plain = [found for found in map(self.plain.fullmatch, new) if found] if self.plain else []
        new.difference_update([found[0] for found in plain])
        new.update({found[2] for found in plain} - {""})
        self._encode(list(new.difference(self.seen)))
        for found in plain:
            word, letters, marks = found[0], found[1], found[2]
            self.seen[word] = self._stem(letters) + self.seen[marks] if marks else self._stem(letters)

    def look_up(self, texts: list[str], known: dict | None = None) -> Iterator[Iterator]:
        """For each text the measures of its words, in order; ``known`` ones aren't encoded."""
        for part in portions(texts):
            words = [words_of(text) if self.by_word else [text] for text in part]
            self._learn(set(chain.from_iterable(words)).difference(known or ()))
            seen = self.seen
            for own in words:
                yield (known[w] if w in known else seen[w] for w in own) if known else map(seen.__getitem__, own)


def frequent_words(docs: DataFrame, words: int = 50_000, sample: int = 20_000) -> list[str]:
    """The most frequent words of about ``sample`` documents, for use as a cache.

    What is found decides only how fast texts are counted, never the counts.  The
    sampled texts are brought together and counted there, so no words are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in portions(batch.column(0).to_pylist()):
                counts.update(w for w in chain.from_iterable(map(words_of, part)) if len(w) <= 64)
                if len(counts) > 20 * words:
                    counts = Counter(dict(counts.most_common(4 * words)))
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in counts.most_common(words)], pa.string())], ["word"])

    texts = docs.where("text is not null").select("text")
    share = min(1.0, sample / max(1, texts.count()))
    return [row.word for row in texts.sample(share, seed=1).repartition(1).mapInArrow(count, "word string").collect()]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, frequent: int = 50_000) -> DataFrame:
    """Tokens of every text, as the ``tokenizers`` library counts them with the
    file ``tokenizer``, without added special tokens, truncation or padding.

    Returns per row ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  Null counts as empty; other
    columns are not read; an empty input gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    encoder = WordCache(definition, len)
    lengths = {w: len(encoder.ids(w)) for w in frequent_words(docs, frequent)} if encoder.by_word else {}
    shared = docs.sparkSession.sparkContext.broadcast((definition, lengths))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, lengths = shared.value
        cache = worker_memory(WordCache, definition, len)
        for texts in batches:
            yield pd.Series([sum(n) for n in cache.look_up(texts.tolist(), lengths)], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


PIECES = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("crcs", T.ArrayType(T.LongType()))])


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Every text as token ids, ``end_id`` appended, cut into pieces of ``size`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` (of the piece's ids as little-endian unsigned 32-bit numbers).
    """
    from zlib import crc32

    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache = worker_memory(WordCache, shared.value, packed_ids)
        for texts in batches:
            rows = []
            for words in cache.look_up(texts.tolist()):
                ids = b"".join(words) + end
                rows.append((len(ids) // 4, [crc32(ids[i:i + 4 * size]) for i in range(0, len(ids), 4 * size)]))
            yield pd.DataFrame(rows, columns=["n_tokens", "crcs"])

    start = F.col("piece").cast("long") * size
    return (docs.select("doc_id", cut(F.coalesce(F.col("text"), F.lit(""))).alias("ids"))
            .select("doc_id", "ids.n_tokens", F.posexplode("ids.crcs").alias("piece", "ids_crc32"))
            .select("doc_id", "piece", start.alias("start"),
                    F.least(F.lit(size).cast("long"), F.col("n_tokens") - start).alias("length"), "ids_crc32"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all ``documents`` with the word-level BPE vocabulary, against a context of 2,048."""
    return count_tokens(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
