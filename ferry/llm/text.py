"""Column expressions and readers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import ensure_checkpoint_dir
from ferry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"
# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Words of ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@lru_cache(maxsize=1)
def worker_memory(build: Callable, *arguments):
    """``build(*arguments)``, shared by all tasks of a Python worker.

    A worker keeps only the last such object, so what earlier jobs remembered
    does not add to its memory.
    """
    return build(*arguments)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so
    that later steps neither repeat its work nor depend on single executors.

    The shuffle files behind it are no longer needed then and are deleted.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(setting, before)
