"""Dropping lines that many documents share.

Line hashes are dealt out in ranges and sorted by document and position, so
that a document's first use of a line is told by comparing neighbours.  Those
first uses are counted; the result is a bitmap of the lines to drop for each
document that has any, which is joined to the texts only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import BLANKS, cut_lineage, lower_ascii, read_documents

LINE_BREAK = "\n"


def _text():
    return F.coalesce(F.col("text"), F.lit(""))


def repeated_line_bitmaps(docs: DataFrame, min_documents: int = 10, min_length: int = 1,
                          blocks: int = 64) -> DataFrame:
    """The lines of each document whose key occurs in at least ``min_documents`` documents.

    A key is the line without ASCII white space at its ends and with A-Z
    lower-cased; keys shorter than ``min_length`` never count.  Rows that agree
    in ``doc_id`` and text count as one document.  Returns ``doc_id``,
    ``digest`` (hash of the text, which tells apart rows that share an id) and
    ``dropped``, 64 lines to a number, for documents that lose a line.

    ``blocks`` splits the uses of one line by document, so that a line found
    everywhere is sorted and counted in that many ranges.
    """
    line = lower_ascii(F.btrim(F.col("line"), F.lit(BLANKS)))
    keys = cut_lineage(
        docs.select("doc_id", F.xxhash64(_text()).alias("digest"),
                    F.posexplode(F.split(_text(), LINE_BREAK)).alias("position", "line"))
        .select("doc_id", "digest", "position", line.alias("key")).where(F.length("key") >= min_length)
        .select("doc_id", "digest", "position", F.xxhash64("key").alias("high"),
                F.xxhash64(F.lit(1), F.col("key")).alias("low"),
                F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")))
    place = ["high", "low", "block"]
    in_order = Window.partitionBy(*place).orderBy("doc_id", "digest", "position")
    document = F.struct("doc_id", "digest")
    # Written out so that the join below can split the uses of a very common line.
    common = cut_lineage(
        keys.repartitionByRange(*place).sortWithinPartitions(*place, "doc_id", "digest", "position")
        .withColumn("before", F.lag(document).over(in_order))
        .where(~document.eqNullSafe(F.col("before")))
        .groupBy("high", "low").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents))
    word = F.floor(F.col("position") / 64).cast("int")
    bit = F.expr("shiftleft(1L, position % 64)")
    marks = (keys.join(common, ["high", "low"], "left_semi").groupBy("doc_id", "digest", word.alias("word"))
             .agg(F.bit_or(bit).alias("bits")).groupBy("doc_id", "digest")
             .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")))
    # Words without a dropped line are filled in as zeros, so that a line finds its bit by index.
    filled = F.flatten(F.transform("words", lambda w, i: F.concat(
        F.array_repeat(F.lit(0).cast("long"),
                       w["word"] - F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1) - 1),
        F.array(w["bits"]))))
    return marks.select("doc_id", "digest", filled.alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Every document without the lines that ``min_documents`` documents share.

    Returns per row: ``doc_id``, ``text`` (lines left, joined by line breaks;
    null counts as one empty line), ``n_lines`` before dropping and
    ``n_dropped``.  Other columns are not read; an empty input gives no rows.
    """
    marks = repeated_line_bitmaps(docs, min_documents, min_length).withColumnRenamed("doc_id", "of")
    texts = docs.select("doc_id", _text().alias("text"), F.xxhash64(_text()).alias("own"))
    lines = F.split("text", LINE_BREAK)
    kept = F.filter(lines, lambda _, i: F.coalesce(F.get("dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
                    .bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)) == 0)
    dropped = F.coalesce(F.aggregate("dropped", F.lit(0), lambda n, bits: n + F.bit_count(bits)), F.lit(0))
    return (texts.join(marks.hint("shuffle_hash"),
                       F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("own") == F.col("digest")), "left")
            .select("doc_id", F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, LINE_BREAK)).alias("text"),
                    F.size(lines).cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped")))


# What ``repeated_lines`` returns.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
        generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10),
marked AS (SELECT *, key IN (SELECT key FROM common) AS gone FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten documents share."""
    left = drop_repeated_lines(read_documents(spark, folder))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
