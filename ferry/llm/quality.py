"""Quality filtering: countable rules, then a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.models import calibrate, hash_grams, labelled_sample, segments, sigmoid
from ferry.llm.text import BLANKS, read_documents
from ferry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BITS = 16  # buckets of each of the three kinds of n-gram
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, and
    words in three-word windows that occur more than once in the text."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        uses = Counter(windows)
        within = np.zeros(len(words), dtype=bool)
        for at, window in enumerate(windows):
            if uses[window] > 1:
                within[at:at + 3] = True
        repeated = int(within.sum())
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Text numbers, and for character trigrams, words and word pairs the (starts, buckets)."""
    for numbers, starts, codes in segments([text.lower() for text in texts]):
        blank = (codes == 32) | (codes - 9 < 5)
        first = np.flatnonzero(~blank & np.append(True, blank[:-1]))
        place = np.arange(len(codes)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(codes)]])))
        values = np.where(blank, 0, codes).astype(np.uint64) * ((place.astype(np.uint64) + np.uint64(7)) ** np.uint64(3))
        words = np.add.reduceat(values, first) if len(first) else np.zeros(0, np.uint64)
        # A word that repeats the one before it falls into the first bucket of pairs.
        pairs = words - np.append(np.uint64(0), words[:-1]) if len(words) else words
        spread = lambda x: ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)
        at = np.searchsorted(first, starts)
        yield numbers, [(starts, hash_grams(np.where(blank, 32, codes), 3, BITS)),
                        (at, spread(words) + (1 << BITS)), (at, spread(pairs) + (2 << BITS))]


def _scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """For each text the sum over the kinds of n-gram of their mean weight."""
    sums, sizes = np.zeros((len(texts), 3)), np.zeros((len(texts), 3))
    for numbers, kinds in _buckets(texts):
        for kind, (starts, buckets) in enumerate(kinds):
            total = np.append(0, np.cumsum(weights[buckets], dtype=np.float64))
            ends = np.append(starts[1:], len(buckets))
            np.add.at(sums[:, kind], numbers, total[ends] - total[starts])
            np.add.at(sizes[:, kind], numbers, ends - starts)
    return (sums / np.maximum(sizes, 1)).sum(axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 4000, passes: int = 8
                ) -> tuple[np.ndarray, float, float]:
    """Weights of all buckets, slope and intercept of a logistic model of ``quality``.

    Learns from at most ``most`` labelled documents by adaptive gradient steps; a
    fifth of them is left for the calibration.  Without labels of both kinds every
    text gets a probability of 1.
    """

    @F.pandas_udf("buckets binary, shares binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.tolist():
            values = np.zeros(3 << BITS, dtype=np.float32)
            for _, kinds in _buckets([text]):
                for _, buckets in kinds:
                    np.add.at(values, buckets, np.float32(1 / max(1, len(buckets))))
            used = np.flatnonzero(values)
            rows.append((used.astype("<u4").tobytes(), values[used].tobytes()))
        return pd.DataFrame(rows, columns=["buckets", "shares"])

    rows = (labelled_sample(docs, labels, "quality", most)
            .select("doc_id", "label", describe("text").alias("x")).select("doc_id", "label", "x.*").toArrow())
    truth, weights = rows["label"].to_numpy().astype(float), np.zeros(3 << BITS, dtype=np.float32)
    if not len(truth) or truth.min() == truth.max():
        return weights, 0.0, 35.0
    features = [(np.frombuffer(b, "<u4").astype(np.int64), np.frombuffer(s, np.float32))
                for b, s in zip(rows["buckets"].to_pylist(), rows["shares"].to_pylist())]
    order = np.random.default_rng(0).permutation(np.argsort(rows["doc_id"].to_numpy(), kind="stable"))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    balance = np.where(truth > 0.5, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    squares, bias = np.full(3 << BITS, 1e-6, dtype=np.float32), 0.0
    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(used):
            buckets, shares = features[i]
            error = balance[i] * (sigmoid(weights[buckets] @ shares + bias) - truth[i])
            step = np.float32(error) * shares
            squares[buckets] += step * step
            weights[buckets] -= np.float32(0.5) * step / np.sqrt(squares[buckets])
            bias -= 0.02 * error
    scores = np.array([weights[features[i][0]] @ features[i][1] for i in held])
    return weights, *calibrate(scores, truth[held])


def judge_quality(docs: DataFrame, model: tuple[np.ndarray, float, float], least: float = 0.5) -> DataFrame:
    """The counts of every text and whether it is kept.

    Texts of under 50 words, or with more than half their words in repeated
    three-word windows, fail the rules (``base_failed``).  Others are kept if the
    model gives them a probability of good quality of ``least`` or more.  Null
    counts as empty; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS) + ", good double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, slope, intercept = shared.value
        for texts in batches:
            found = pd.DataFrame([text_counts(text) for text in texts], columns=list(COUNTS), dtype="int64")
            yield found.assign(good=sigmoid(slope * _scores(texts.tolist(), weights) + intercept))

    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (docs.select("doc_id", judge(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    docs = read_documents(spark, folder)
    return judge_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
