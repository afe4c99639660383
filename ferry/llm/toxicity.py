"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike as far as they share three-character subsequences, each
counting less the more characters it skips, so "idxiot" stays close to "idiot".
Runs like "i-d-i-o-t" or "ixdxixoxt" are also compared without what stands between
their letters, and stretches of longer runs with the landmarks of about their length.
A text is described by how close its words come to each of a set of landmark words
(Nystroem's approximation of the kernel); a linear machine on that description is
trained on labelled texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.models import calibrate, labelled_sample, sigmoid
from ferry.llm.text import read_documents, worker_memory
from ferry.llm.tokens import portions
from ferry.sources.tables import read_table

DECAY = 0.6  # for each skipped character
# Places of the second and third character after the first; at most two are skipped.
STEPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
LEAST = 0.35  # similarities below this count as none
LEAST_WITHIN = 0.5  # the same for a stretch of a run: a long run has many, and some are a little alike by chance
SPARE = 2  # characters by which a stretch may be longer than a landmark
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
MARKS = ".,;:!?\"'()[]{}"
# At least three characters with the same one or two between them.
FILLED = re.compile(r"\S(\S\S??)\S(?:\1\S)+")
REMEMBERED = 150_000  # words in each of two generations


def subsequences(word: str) -> dict[int, float]:
    """Weight of each three-character subsequence of a word."""
    weights: dict[int, float] = defaultdict(float)
    codes = [ord(c) for c in word]
    for i in range(len(codes)):
        for a, b in STEPS:
            if i + b < len(codes):
                weights[codes[i] << 42 | codes[i + a] << 21 | codes[i + b]] += DECAY ** (b - 2)
    return weights


def norm(word: str) -> float:
    return sum(w * w for w in subsequences(word).values()) ** 0.5


def greatest(found: Iterable[np.ndarray | None]) -> np.ndarray | None:
    close = [x for x in found if x is not None]
    return np.maximum.reduce(close) if close else None


def spellings(run: str) -> set[str]:
    """A run of characters as it stands, with its letters only, and both without a filler that keeps coming back."""
    plain = {run} if run.isalpha() else {run, "".join(filter(str.isalpha, run))}
    return plain | {FILLED.sub(lambda m: m[0][::len(m[1]) + 1], form) for form in plain}


def words_and_runs(text: str) -> set[str]:
    """The words of a text, and its runs without blanks that have a dot or comma inside."""
    text = text.lower()
    words = SPACED.sub(lambda m: m[0].replace(" ", ""), text.replace(".", " ").replace(",", " ")).split()
    marked = (run.strip(MARKS) for run in text.split() if "." in run or "," in run)
    return {*words, *(run for run in marked if "." in run or "," in run)}


class LandmarkKernel:
    """Similarity of words to fixed landmark words, remembered for words seen before."""

    def __init__(self, landmarks: tuple[str, ...]):
        own = [subsequences(word) for word in landmarks]
        self.keys = np.array(sorted(set(chain.from_iterable(own))) or [0], dtype=np.uint64)
        place = {int(key): i for i, key in enumerate(self.keys)}
        self.weights = np.zeros((len(self.keys), len(landmarks)), dtype=np.float32)
        for column, (word, weights) in enumerate(zip(landmarks, own)):
            for key, weight in weights.items():
                self.weights[place[key], column] = weight / norm(word)
        self.most = self.weights.max(axis=1, initial=0)
        # For each width of a stretch: the landmarks it is compared with, and their greatest weights.
        sizes = np.array([len(word) for word in landmarks], dtype=int)
        self.widths = {int(width): (own := (sizes <= width) & (width <= sizes + SPARE), self.weights[:, own].max(axis=1))
                       for width in np.unique(sizes[:, None] + np.arange(SPARE + 1))}
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self._slots(self.keys)] = True
        self.seen: dict[str, np.ndarray | None] = {}
        self.older = self.seen

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def closest(self, runs: list[str]) -> list[np.ndarray | None]:
        """The greatest similarity of any spelling or stretch of each run to each landmark, or None."""
        forms = [spellings(run) for run in runs]
        names = list(set().union(*forms))
        found = dict(zip(names, self.similarities(names, within=True)))
        return [greatest(map(found.__getitem__, own)) for own in forms]

    def _stretches(self, words: list[str], lengths: np.ndarray, owner: np.ndarray, codes: np.ndarray, at: np.ndarray,
                   weight: np.ndarray, row: np.ndarray) -> dict[int, np.ndarray]:
        """By word number, the similarity of the closest stretches within it."""
        n, starts, places = len(owner), np.cumsum(lengths) - lengths, defaultdict(set)
        for width, (_, most) in self.widths.items():
            total = np.concatenate([[0], np.cumsum(np.bincount(at, weight * most[row], minlength=n))])
            size = sum(max(0, width - b) * DECAY ** (2 * b - 4) for _, b in STEPS)
            starting = total[width - 2:n - 1] - total[:max(0, n + 1 - width)]  # those that start early enough to fit
            first = np.flatnonzero(starting >= LEAST_WITHIN * size ** 0.5 - 1e-6)
            last = first + width - 1
            for i in first[(owner[first] == owner[last]) & (codes[last] != 0)]:
                word = int(owner[i])
                start = int(i - starts[word])
                places[words[word][start:start + width]].add(word)
        names, result = list(places), {}
        for start in range(0, len(names), 20_000):
            some = names[start:start + 20_000]
            for name, close in zip(some, self.similarities(some)):
                if close is not None:
                    close = np.where(self.widths[len(name)][0] & (close >= LEAST_WITHIN), close, 0).astype(np.float32)
                    if close.any():
                        for word in places[name]:
                            result[word] = np.maximum(result[word], close) if word in result else close
        return result

    def similarities(self, words: list[str], within: bool = False) -> list[np.ndarray | None]:
        """The similarity to each landmark, or None for words close to none; of stretches ``within`` them too if asked."""
        lengths = np.array([len(word) for word in words]) + 4
        # Four zeros after each word keep subsequences within it.
        codes = np.frombuffer("\0\0\0\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        owner, codes = np.repeat(np.arange(len(words)), lengths), np.append(codes, np.zeros(4, np.uint64))
        n = len(owner)
        size, found = np.zeros(len(words)), []
        for a, b in STEPS:
            last = codes[b:b + n]
            weight = DECAY ** (b - 2)
            whole = (last != 0) & (codes[:n] != 0)
            size += np.bincount(owner[whole], minlength=len(words)) * weight ** 2
            keys = codes[:n] << np.uint64(42) | codes[a:a + n] << np.uint64(21) | last
            at = np.flatnonzero(whole & self.maybe[self._slots(keys)])
            row = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            same = self.keys[row] == keys[at]
            found.append((at[same], row[same], np.full(int(same.sum()), weight)))
        at, row, weight = map(np.concatenate, zip(*found))
        stretches = self._stretches(words, lengths, owner, codes, at, weight, row) if within else {}
        who = owner[at]
        # The squared weights above leave out repeated subsequences, so this bound is never too low.
        bound = np.bincount(who, weight * self.most[row], minlength=len(words)) / np.sqrt(np.maximum(size, 1e-9))
        near = bound[who] >= LEAST
        who, row, weight = who[near], row[near], weight[near]
        order = np.argsort(who, kind="stable")
        who, row, weight = who[order], row[order], weight[order].astype(np.float32)
        result: list[np.ndarray | None] = [None] * len(words)
        firsts = np.flatnonzero(np.diff(who, prepend=-1))
        for start in range(0, len(firsts), 2000):
            own = firsts[start:start + 2000]
            end = firsts[start + 2000] if start + 2000 < len(firsts) else len(who)
            close = np.add.reduceat(self.weights[row[own[0]:end]] * weight[own[0]:end, None], own - own[0])
            names = who[own]
            for i in np.flatnonzero(close.max(axis=1) >= LEAST * np.sqrt(size[names])):
                word = int(names[i])
                exact = close[i] / np.float32(norm(words[word]))
                if exact.max() >= LEAST:
                    result[word] = np.where(exact >= LEAST, exact, 0).astype(np.float32)
        for word, close in stretches.items():
            result[word] = greatest([result[word], close])
        return result

    def describe(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text the greatest similarity of any of its words to each landmark."""
        none = np.zeros(self.weights.shape[1], dtype=np.float32)
        for part in portions(texts):
            words = [words_and_runs(text) for text in part]
            if len(self.seen) > REMEMBERED:
                self.seen, self.older = {}, self.seen
            new = set().union(*words) - self.seen.keys()
            again = new & self.older.keys()
            self.seen.update(zip(again, map(self.older.__getitem__, again)))
            new = list(new - again)
            for start in range(0, len(new), 20_000):
                some = new[start:start + 20_000]
                self.seen.update(zip(some, self.closest([word.strip(MARKS) for word in some])))
            for own in words:
                close = greatest(map(self.seen.__getitem__, own))
                yield none if close is None else close


def choose_landmarks(sample: DataFrame, landmarks: int) -> tuple[str, ...]:
    """The words whose texts are labelled 1 most clearly more often than texts are on the whole."""
    seen = sample.agg(F.avg("label").alias("rate"), F.sum("label").alias("ones")).first()
    rate, least = seen.rate or 0.0, max(2, 0.01 * (seen.ones or 0))
    # Copies of one text would make any of its words look telling.
    words = sample.dropDuplicates(["text"]).select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    found = (words.where("length(word) between 3 and 40").groupBy("word")
             .agg(F.sum("label").alias("ones"), F.count("*").alias("n")).where(F.col("ones") >= least)
             .withColumn("excess", (F.col("ones") - F.col("n") * rate) / F.sqrt(F.col("n") * rate + 1))
             .where("excess > 1.5").orderBy(F.desc("excess"), "word").limit(landmarks))
    return tuple(row.word for row in found.collect())


def fit_machine(features: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """A linear machine with squared hinge loss and both classes weighing the same; the last weight is the bias."""
    x, sign = np.hstack([features, np.ones((len(features), 1), features.dtype)]), np.where(labels > 0.5, 1.0, -1.0)
    balance = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum()))
    rate = 0.5 / (float((balance * (x ** 2).sum(axis=1)).sum()) + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (2 * penalty * ahead - 2 * x.T @ (balance * sign * short))
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8000, landmarks: int = 100
                 ) -> tuple[tuple[str, ...], np.ndarray, float]:
    """Landmarks, their weights and the bias of a calibrated model.

    Learns from at most ``most`` documents with a ``toxic`` label.  Without labels of
    both kinds there are no landmarks and every score is 0 or 1, whichever was seen (0 if none).
    """
    sample = labelled_sample(docs, labels, "toxic", most)
    marks = choose_landmarks(sample, landmarks)

    @F.pandas_udf("binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([x.tobytes() for x in worker_memory(LandmarkKernel, marks).describe(texts.tolist())], dtype=object)

    rows = sample.select("label", describe("text").alias("features")).toArrow()
    truth = rows["label"].to_numpy().astype(float)
    if not marks or truth.min() == truth.max():
        return (), np.zeros(0), 35.0 if len(truth) and truth.min() == 1 else -35.0
    seen = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(truth), -1)
    own = LandmarkKernel(marks)
    among = np.stack([np.zeros(len(marks)) if x is None else x for x in own.similarities(list(marks))])
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-3 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    machine = fit_machine(seen @ whiten, truth)
    weights = whiten @ machine[:-1]
    slope, intercept = calibrate(seen @ weights + machine[-1], truth)
    return marks, slope * weights, slope * machine[-1] + intercept


def score_toxicity(docs: DataFrame, model: tuple[tuple[str, ...], np.ndarray, float]) -> DataFrame:
    """``docs`` with the probability ``score`` that a text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks, weights, bias = shared.value
        for texts in batches:
            if marks:
                found = [float(x @ weights) for x in worker_memory(LandmarkKernel, marks).describe(texts.tolist())]
            yield pd.Series(sigmoid(np.array(found if marks else np.zeros(len(texts))) + bias), dtype="float64")

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; all columns are kept as they are."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return score_toxicity(rows, fit_toxicity(docs, labels)).where(F.col("score") < limit).select("document.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of the documents is kept out of the training."""
    docs = read_documents(spark, folder).select("doc_id", "text", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    scored = score_toxicity(docs, fit_toxicity(docs.where("not held_out"), read_table(spark, folder, "labels")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
