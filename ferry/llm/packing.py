"""Packing token sequences into fixed-size contexts.

Only the number of pieces of each length matters for the plan, so the driver
sees a histogram of at most ``size`` counts.  It solves the configuration linear
program over that histogram by multiplicative weights: prices of lengths that
are already covered fall, and a knapsack recurrence finds the fillings of one
sequence worth most at those prices.  The fractional solution is rounded to whole
sequences, the rest is filled largest first, and Spark deals the pieces out to
the planned places.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import cut_lineage, read_documents
from ferry.llm.tokens import token_pieces, tokenizer_file

Filling = tuple[tuple[int, int], ...]  # (length, how many) in one sequence, longest first


def best_fillings(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over every capacity: the greatest total price, and the first length to use (0: none)."""
    size = len(prices) - 1
    value, choice = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    for room in range(1, size + 1):
        total = prices[1:room + 1] + value[room - 1::-1]
        best = int(total.argmax())
        if total[best] > value[room - 1]:
            value[room], choice[room] = total[best], best + 1
        else:
            value[room], choice[room] = value[room - 1], -1  # one token stays free
    return value, choice


def solve_fillings(counts: np.ndarray, rounds: int = 12, rate: float = 0.5) -> dict[Filling, float]:
    """An approximate solution of the configuration program: how often to use each filling.

    ``counts[n]`` pieces have length ``n``.  Each round prices all lengths, takes
    for every length the best filling that holds it, and uses those in
    proportion to the demand.  The average over the rounds is returned.
    """
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered = np.zeros(size + 1)
    uses: dict[Filling, float] = {}
    for turn in range(rounds):
        prices = np.full(size + 1, -1.0)
        excess = covered[lengths] / counts[lengths] - turn / rounds
        prices[lengths] = lengths / size * np.exp(-rate * np.clip(excess * rounds, -8, 8) / 8)
        _, choice = best_fillings(prices)
        for length in lengths.tolist():
            filling, room = Counter([length]), size - length
            while room > 0 and choice[room]:
                step = int(choice[room])
                if step > 0:
                    filling[step] += 1
                room -= abs(step)
            amount = counts[length] / rounds / sum(filling.values())
            key = tuple(sorted(filling.items(), reverse=True))
            uses[key] = uses.get(key, 0.0) + amount
            for n, times in key:
                covered[n] += amount * times
    return uses


def plan_sequences(counts: np.ndarray, rounds: int = 12) -> list[tuple[int, Filling]]:
    """Fillings with whole numbers of sequences that use up ``counts`` exactly."""
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    plan: list[tuple[int, Filling]] = []

    def take(filling: Filling, most: int) -> int:
        times = min(most, *(int(left[n]) // k for n, k in filling))
        if times > 0:
            plan.append((times, filling))
            for n, k in filling:
                left[n] -= times * k
        return times

    solved = solve_fillings(counts, rounds)
    # Fullest fillings first, and among them those with the longest pieces, which are hardest to place.
    by_fill = sorted(solved, key=lambda f: (-sum(n * k for n, k in f), [-n for n, _ in f]))
    for filling in by_fill:
        if sum(n * k for n, k in filling) == size:
            take(filling, int(np.ceil(solved[filling])))
    open_lengths = np.flatnonzero(left).tolist()
    while open_lengths:
        room, filling, available = size, Counter(), left.copy()
        while room > 0 and (at := bisect_right(open_lengths, room)):
            while at and not available[open_lengths[at - 1]]:
                at -= 1
            if not at:
                break
            length = open_lengths[at - 1]
            times = min(room // length, int(available[length]))
            filling[length] += times
            available[length] -= times
            room -= times * length
        take(tuple(sorted(filling.items(), reverse=True)), int(left.max()))
        open_lengths = [n for n in open_lengths if left[n]]
    return plan


def place_pieces(pieces: DataFrame, size: int, blocks: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens.

    Pieces of one length are numbered in ``blocks`` parts, so that a very common
    length is not sorted in one task.  The plan says which numbers go where.
    """
    pieces = cut_lineage(pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))))
    sizes = pieces.groupBy("length", "block").agg(F.count("*").alias("own"))
    starts = cut_lineage(sizes.withColumn(
        "first", F.sum("own").over(Window.partitionBy("length").orderBy("block")) - F.col("own")))
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in starts.groupBy("length").agg(F.sum("own").alias("n")).collect():
        counts[row.length] = row.n
    runs, base, taken = [], 0, np.zeros(size + 1, dtype=np.int64)
    for times, filling in plan_sequences(counts):
        offset = 0
        for length, each in filling:
            runs.append((length, taken[length], each, base, offset))
            taken[length] += times * each
            offset += length * each
        base += times
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = shared.value
        # Runs are sorted by length and first number; a combined key finds the run of each piece.
        span = int(runs[:, 1].max(initial=0)) + int(number.max()) + 1 if len(number) else 1
        run = runs[np.searchsorted(runs[:, 0] * span + runs[:, 1], length.to_numpy() * span + number.to_numpy(), "right") - 1]
        step = number.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + step // run[:, 2],
                             "offset": run[:, 4] + step % run[:, 2] * run[:, 0]})

    order = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("own", F.row_number().over(order) - 1)
                .join(starts.select("length", "block", "first"), ["length", "block"]))
    return numbered.withColumn("place", place("length", F.col("first") + F.col("own"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all texts into few sequences of at most ``size`` tokens.

    Texts are encoded with the ``tokenizers`` file ``tokenizer`` without special
    tokens, and ``end_id`` closes each.  Only longer ones are cut.  Returns one row
    per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (pieces of a sequence follow each other
    without gaps).  A null text is empty and takes one token; repeated rows are
    packed once each; other columns are not read; an empty input gives no rows.
    """
    return place_pieces(token_pieces(docs, tokenizer, size, end_id), size)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4,096 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
