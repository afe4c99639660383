"""From raw documents to packed training sequences.

Toxic documents go first, then exact and near copies; what is left is mixed to
the target weights of its sources and packed.  Every stage reads all that the one
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.llm.exact_dedup import drop_duplicates
from ferry.llm.mixing import mix_sources
from ferry.llm.packing import pack_documents
from ferry.llm.simhash import drop_near_duplicates
from ferry.llm.text import read_documents
from ferry.llm.tokens import tokenizer_file
from ferry.llm.toxicity import drop_toxic
from ferry.session import bound_python_batches, fresh_dir
from ferry.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bound_python_batches(spark)
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bound_python_batches(spark)
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bound_python_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written to the shared work folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
