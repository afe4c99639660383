"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.models import hash_grams, letter_table, segments
from ferry.llm.text import read_documents

ORDERS, BITS = (2, 3), 16
UNKNOWN = "und"


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Text numbers, starts, whether each text has a letter, and n-gram buckets by position."""
    for numbers, starts, codes in segments([text.lower() for text in texts]):
        letters = letter_table()[codes]
        codes = np.where(letters, codes, 32)
        grams = [hash_grams(codes, n, BITS) for n in ORDERS]
        # What would reach into the next text marks the end of its own.
        ends = np.append(starts[1:], len(codes))
        for n, buckets in zip(ORDERS, grams):
            for back in range(1, n):
                buckets[ends - back] = 0
        yield numbers, starts, np.add.reduceat(letters, starts, dtype=np.int64) > 0, grams


def fit_languages(docs: DataFrame, per_language: int = 4000) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For every language the n-gram buckets that its texts fill, and how often.

    Learns from ``text`` and non-null ``lang`` of about ``per_language`` documents
    for each value of ``lang``, chosen by a hash of the id; repeated rows count each
    time.  An empty table gives no languages.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    # One row per language, of which the model holds far more.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("size")))
    sample = known.join(sizes, "lang").where(chance < per_language / F.col("size")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, langs = np.unique(np.array(batch.column(1).to_pylist(), dtype=object), return_inverse=True)
            for numbers, starts, _, grams in _grams(batch.column(0).to_pylist()):
                of = np.repeat(langs[numbers], np.diff(np.append(starts, len(grams[0]))))
                cells, n = np.unique(np.concatenate([of << BITS | buckets for buckets in grams]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own[cells >> BITS], pa.string()), pa.array(cells % (1 << BITS)),
                                                  pa.array(n)], ["lang", "bucket", "n"])

    rows = (sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("cells")).orderBy("lang").toArrow())
    model = {}
    for lang, cells in zip(rows["lang"].to_pylist(), rows["cells"]):
        buckets, n = cells.values.flatten()
        model[lang] = buckets.to_numpy().astype(np.uint16), n.to_numpy()
    return model


def log_probabilities(buckets: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The log probability of each bucket in a language, with half an n-gram more in each than was seen."""
    table = np.full(1 << BITS, 0.5)
    table[buckets] += n
    return np.log(table / table.sum()).astype(np.float32)


def identify_languages(docs: DataFrame, model: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``docs`` columns ``doc_id`` and ``held_out`` (if there) with ``lang_pred`` and ``score``.

    ``score`` is the probability of the predicted language, all being equally
    likely beforehand; of equally likely ones the first by name is taken.  Texts that
    are null or have no letter get ``und`` and 0, as do all texts if the model is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value, UNKNOWN], dtype=object)
        for texts in batches:
            total, lettered = np.zeros((len(texts), len(names))), np.zeros(len(texts), dtype=bool)
            total[:, -1] = -np.inf
            for numbers, starts, has_letters, grams in _grams(texts.tolist()):
                lettered[numbers[has_letters]] = True
                # The table of one language at a time, however many there are.
                for i, cells in enumerate(shared.value.values()):
                    row = log_probabilities(*cells)
                    np.add.at(total[:, i], numbers, np.add.reduceat(sum(row[g] for g in grams), starts, dtype=np.float64))
            lettered &= len(names) > 1
            best = np.where(lettered, total.argmax(axis=1), len(names) - 1)
            highest = np.where(lettered, total.max(axis=1), 0)
            yield pd.DataFrame({"lang_pred": names[best], "score": np.where(
                lettered, 1 / np.maximum(np.exp(total - highest[:, None]).sum(axis=1), 1), 0.0)})

    keep = [c for c in ("doc_id", "held_out") if c in docs.columns]
    return docs.select(*keep, predict(F.coalesce("text", F.lit(""))).alias("found")).select(*keep, "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is kept out of the training."""
    docs = read_documents(spark, folder).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    return identify_languages(docs, fit_languages(docs.where("not held_out")))
