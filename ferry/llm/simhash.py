"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints of 64 bits link when at most two bits differ.  They are cut into three
segments; two differing bits leave one segment equal and at most one difference in
the segment after it (taken in a circle).  The perfect Golay code puts every
23-bit word within three bits of exactly one codeword, so a segment and its one-bit
neighbours decode to a handful of codewords.  Fingerprints with an equal segment
and a codeword in common are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.text import cut_lineage, read_documents

SEED = 42
GENERATOR = 0xC75  # generator polynomial of the binary Golay code
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (shift, width) of the three parts of a fingerprint
CROWD = 64  # fingerprints with one key beyond which they aren't compared in pairs


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash over the XXH64 hashes of all word shingles of the text with A-Z lower-cased.

    Shingles that repeat count each time; a text with fewer words is one shingle; one without words gets 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64, n)
    planes = hashes.view(np.uint8).reshape(n, 8)
    ones = np.stack([np.bincount(planes[:, i], minlength=256) @ byte_bits() for i in range(8)])
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


@lru_cache(maxsize=1)
def byte_bits() -> np.ndarray:
    """The eight bits of each byte value, lowest first."""
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """The pattern of at most three wrong bits that each syndrome stands for."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, dtype=np.int64)
    table[syndrome(patterns)] = patterns
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ error_patterns()[syndrome(words)]) >> 11


def golay_keys(fingerprints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of segments: the key of each fingerprint, and those of its one-bit neighbours in the second."""
    parts = [fingerprints.astype(np.uint64) >> np.uint64(shift) & np.uint64((1 << width) - 1) for shift, width in SEGMENTS]
    parts = [part.astype(np.int64) for part in parts]
    keys = []
    for i, part in enumerate(parts):
        after = (i + 1) % 3
        flips = np.array([1 << bit for bit in range(SEGMENTS[after][1])])
        base = (i << 22 | part) << 12
        keys.append((base | codeword_index(parts[after]),
                     base[:, None] | codeword_index(parts[after][:, None] ^ flips)))
    return keys


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each different key of each fingerprint; ``own`` marks those of the fingerprint itself."""
    for batch in batches:
        fingerprints = batch.column(0).to_numpy(zero_copy_only=False)
        for own, near in golay_keys(fingerprints):
            near.sort(axis=1)
            new = np.diff(near, axis=1, prepend=-1) != 0
            new &= near != own[:, None]
            marks = np.concatenate([fingerprints, np.repeat(fingerprints, new.sum(axis=1))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks), pa.array(np.concatenate([own, near[new]])),
                 pa.array(np.arange(len(marks)) < len(own))], ["fingerprint", "key", "own"])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``fingerprint`` values with at most two differing bits.

    Where more than ``CROWD`` fingerprints share a key, each is tied to the values one
    bit away instead; two fingerprints differ in at most two bits exactly if they
    have such a value in common, so a crowd needs no comparison in pairs.
    """
    keys = cut_lineage(fingerprints.mapInArrow(_with_keys, "fingerprint long, key long, own boolean"))
    crowded = cut_lineage(keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("key"))
    few = keys.join(crowded, "key", "left_anti")
    pairs = (few.where("own").select("key", F.col("fingerprint").alias("a"))
             .join(few.select("key", F.col("fingerprint").alias("b")), "key")
             .where("a <> b and bit_count(a ^ b) <= 2").select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *(F.expr(f"shiftleft(1L, {bit})") for bit in range(64)))
    balls = (keys.join(crowded, "key", "left_semi").select("fingerprint").distinct()
             .select("fingerprint", F.explode(flips).alias("flip"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre")))
    least = balls.groupBy("centre").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(balls.join(least, "centre").select(F.col("fingerprint").alias("a"), "b").where("a <> b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Every document's fingerprint and group.

    Returns per row ``doc_id``, ``fingerprint`` (long) and ``component_id``: the
    smallest ``doc_id`` reachable over fingerprints that differ in at most two bits.
    Null and empty texts have fingerprint 0; other columns are not read; an empty
    input gives no rows.
    """

    @F.pandas_udf("long")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    marked = cut_lineage(docs.select("doc_id", of_text(F.coalesce("text", F.lit(""))).alias("fingerprint")))
    heads = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("head"))
    groups = connected_components(fingerprint_links(heads.select("fingerprint")))
    heads = heads.join(groups, heads.fingerprint == groups.node, "left").select(
        "fingerprint", "head", F.coalesce("component", "fingerprint").alias("component"))
    least = heads.groupBy("component").agg(F.min("head").alias("component_id"))
    return marked.join(heads.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest id of each group; all columns are kept as they are.

    Repeated rows with that id stay together; exact deduplication tells them apart.
    """
    others = near_duplicate_groups(docs, shingle).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(cut_lineage(others), "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
