"""Exact deduplication with a separate path for very frequent texts.

Misra-Gries summaries, one per partition, find every digest that may be
frequent.  An exact second count turns those few digests into verified
winners, which are broadcast: copies of a frequent text are settled where they
are read.  All other digests have smaller groups and go through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import cut_lineage, lower_ascii, read_documents


def text_digest(column: str = "text"):
    """SHA-256 (lowercase hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(F.col(column), F.lit(""))), 256)


def frequent_values(df: DataFrame, column: str, counters: int = 1000) -> DataFrame:
    """Every value of a string column that makes up over 2 / (counters + 1) of the rows.

    Each partition keeps a Misra-Gries summary of ``counters`` counters, whose
    counts fall short by at most rows / (counters + 1).  Summed counts therefore
    keep every such value, and at most ``counters + 1`` values pass the
    threshold, so the result (``column``) is safe to broadcast.  Some of them may
    be a little rarer; none is missed.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for pair in pc.value_counts(batch.column(0)).to_pylist():
                counts[pair["values"]] = counts.get(pair["values"], 0) + pair["counts"]
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {value: n - cut for value, n in counts.items() if n > cut}
        # The row with a null value carries the number of rows seen.
        yield pa.RecordBatch.from_arrays([pa.array([None, *counts], pa.string()),
                                          pa.array([rows, *counts.values()], pa.int64())], ["value", "seen"])

    sums = (df.select(column).where(F.col(column).isNotNull())
            .mapInArrow(summarise, "value string, seen long").groupBy("value").agg(F.sum("seen").alias("seen")))
    sums = cut_lineage(sums)
    counted = sums.where("value is null").first()
    return (sums.where("value is not null").where(F.col("seen") * (counters + 1) >= (counted.seen if counted else 0))
            .select(F.col("value").alias(column)))


def _verified_winners(digests: DataFrame, order: list[str], counters: int) -> DataFrame:
    """One row per frequent digest: the greatest ``order`` struct and the exact group size."""
    frequent = frequent_values(digests, "text_sha256", counters)
    return cut_lineage(digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256")
                       .agg(F.max(F.struct(*order)).alias("winner"), F.count("*").alias("winner_size")))


def duplicate_decisions(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """One row per document saying which copy of its text stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The row with the greatest ``doc_id`` stays (a null id is the least);
    of repeated rows with that same id exactly one is kept.  Other columns of
    ``docs`` are not read.  Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``; an empty input gives no rows.
    """
    digests = cut_lineage(docs.select("doc_id", text_digest().alias("text_sha256"),
                                      F.monotonically_increasing_id().alias("row")))
    winners = _verified_winners(digests, ["doc_id", "row"], counters)
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    others = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    # Groups are summed up before the shuffle, and only repeated texts are joined back.  With the
    # lineage cut, Spark knows how many they are and can split a large group between tasks.
    repeated = cut_lineage(others.groupBy("text_sha256")
                           .agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("winner_size"))
                           .where("winner_size > 1"))
    rest = (others.join(repeated, "text_sha256", "left")
            .withColumn("winner", F.coalesce("winner", F.struct("doc_id", "row")))
            .withColumn("winner_size", F.coalesce("winner_size", F.lit(1).cast("long"))))
    return frequent.unionByName(rest).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), F.col("winner_size").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """``docs`` with one row per distinct text, chosen as in ``duplicate_decisions``.

    All columns are returned unchanged, whatever their names.  Losing copies of
    frequent texts are dropped before the shuffle that settles the rest.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id"), text_digest().alias("text_sha256"))
    winners = _verified_winners(rows.select("doc_id", "text_sha256"), ["doc_id"], counters)
    best = Window.partitionBy("text_sha256").orderBy(F.col("doc_id").desc_nulls_last())
    return (rows.join(F.broadcast(winners), "text_sha256", "left")
            .where(F.col("winner").isNull() | F.col("doc_id").eqNullSafe(F.col("winner.doc_id")))
            .withColumn("place", F.row_number().over(best)).where("place = 1").select("document.*"))


# What ``exact_duplicates`` returns, for documents with unique ids.
EXACT_DUPLICATES_SQL = """
WITH keyed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM keyed WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays, for every row of ``documents``."""
    return duplicate_decisions(read_documents(spark, folder))
