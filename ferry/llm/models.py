"""Small helpers for fitting and scoring text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.text import cut_lineage

# Characters that are turned into arrays at a time.
SEGMENT = 1_000_000


def segments(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The characters of all texts in arrays of bounded size.

    Yields (text numbers, start of each text, codes).  Texts end with a blank
    and a line break; a text longer than ``SEGMENT`` goes on in the next array.
    """
    numbers, parts, length = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(len(text), 1), SEGMENT):
            parts.append(text[start:start + SEGMENT] + " \n")
            numbers.append(number)
            length += len(parts[-1])
            if length >= SEGMENT:
                yield _codes(numbers, parts)
                numbers, parts, length = [], [], 0
    if parts:
        yield _codes(numbers, parts)


def _codes(numbers: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(part) for part in parts])
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.array(numbers), np.cumsum(lengths) - lengths, codes


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def hash_grams(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket for the ``n`` characters from each position on (the last ones are padded)."""
    mixed = codes.astype(np.uint64)
    total = mixed.copy()
    for step in range(1, n):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total[:-step] += mixed[step:]
    total *= np.uint64(0xC2B2AE3D27D4EB4F)
    return (total >> np.uint64(64 - bits)).astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents.

    The choice depends only on a hash of the ids.  A document labelled twice counts
    as 1 if any label says so.
    """
    chosen = cut_lineage(labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
                         .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities (Platt's method, by Newton steps)."""
    positive = labels > 0.5
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    design, at = np.stack([scores, np.ones_like(scores)], axis=1), np.zeros(2)
    for _ in range(50):
        p = sigmoid(design @ at)
        weight = np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve(design.T @ (design * weight[:, None]) + 1e-6 * np.eye(2), design.T @ (p - target))
        at -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])
