"""Mixing sources to target weights by thresholds on a hash.

Every document has a fixed hash.  A source that should contribute part of its
words takes the documents below a hash threshold.  Thresholds come from
histograms of words by source and hash digit: the bucket in which the budget
runs out is split again by the next digit, and only that bucket.  Documents are
then filtered by comparing two numbers, without sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import cut_lineage, read_documents, word_count

# A hash has four digits of 15 bits, so a histogram has at most 32,768 buckets per source.
DIGITS, DIGIT_BITS = 4, 15


def _position() -> Column:
    """A document's place between 0 and 2^60, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 4)


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` words.

    Sources in code-point order (null last) have the given weights, repeating,
    and share ``share`` times all words.  No target exceeds ``most`` times its
    source's size; what is left over goes to the others by weight.  Filling all
    sources to a common level per weight, capped ones first, gives that result
    in one pass over the (few) sources.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    to_here = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.row_number().over(by_name) - 1
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", number)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("left_over", F.sum("source_size").over(every) * F.lit(float(share))
                        - F.sum("cap").over(to_here) + F.col("cap"))
            .withColumn("weight_left", F.sum("weight").over(every) - F.sum("weight").over(to_here) + F.col("weight"))
            .withColumn("level", F.col("left_over") / F.col("weight_left"))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _refine(sized: DataFrame, thresholds: DataFrame, digit: int) -> DataFrame:
    """Add the next digit to each source's threshold.

    ``prefix`` holds the digits found so far and ``budget`` the words still to
    take among the documents that share them.
    """
    shift = DIGIT_BITS * (DIGITS - 1 - digit)
    bucket = F.shiftright(F.col("position"), shift)
    inside = sized.withColumnRenamed("source", "from").join(
        thresholds, F.col("from").eqNullSafe(F.col("source")) & (F.shiftright(bucket, DIGIT_BITS) == F.col("prefix")))
    sums = inside.groupBy("source", "source_size", "target", "whole", "budget", bucket.alias("bucket")).agg(
        F.sum("size").alias("words"))
    below = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    return (sums.withColumn("below", below).where("below <= budget")
            .groupBy("source", "source_size", "target", "whole", "budget")
            .agg(F.max(F.struct("bucket", "below", "words")).alias("edge"))
            .select("source", "source_size", "target", "whole", (F.col("budget") - F.col("edge.below")).alias("budget"),
                    F.col("edge.bucket").alias("prefix"), F.col("edge.words").alias("words")))


def mix_thresholds(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Per source: how many ``whole`` times all documents are taken, and the
    ``limit`` below which a document's position earns one more copy.

    The last bucket is taken if that brings the source nearer its target.
    """
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))  # a source without words
    found = (source_targets(sized, weights, share, most).withColumn("whole", F.floor(ratio))
             .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("prefix", F.lit(0).cast("long")))
    for digit in range(DIGITS):
        found = _refine(sized, found, digit)
    last = F.when(F.col("budget") * 2 >= F.col("words"), 1).otherwise(0)
    return cut_lineage(found.select(
        "source", "source_size", "target", "whole",
        F.when(F.col("target") < F.col("source_size") * F.lit(float(most)), F.col("prefix") + last)
        .otherwise(0).alias("limit")))


def _copies() -> Column:
    return (F.col("whole") + F.when(F.col("position") < F.col("limit"), 1).otherwise(0)).cast("int")


def mix_decisions(docs: DataFrame, **mix) -> DataFrame:
    """How often the mix takes each document.

    Returns per row of ``docs``: ``doc_id``, ``size`` (words; null text has none),
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``copies``.  Null is a source of its own.  Repeated rows share one decision.
    An empty input gives no rows; other columns are not read.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    _position().alias("position")))
    found = mix_thresholds(sized, **mix).withColumnRenamed("source", "of")
    return (sized.join(found, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies())
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies"))


def mix_sources(docs: DataFrame, **mix) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, kept or repeated, with all
    columns unchanged.  The decisions are those of ``mix_decisions``."""
    rows = docs.select(F.struct("*").alias("document"), "source", _position().alias("position"))
    sized = cut_lineage(docs.select("source", word_count(F.col("text")).alias("size"), _position().alias("position")))
    found = mix_thresholds(sized, **mix).withColumnRenamed("source", "of")
    return (rows.join(found, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies())
            .where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``: weights 3, 1, 2 over half as many words again as there are."""
    return mix_decisions(read_documents(spark, folder))
