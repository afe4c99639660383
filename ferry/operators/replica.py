"""Comparing and copying tables by the messages that carry their rows.

Messages come in two envelope shapes and may be sent again or out of order.
Their rows are decoded with the table's own schema, so that values come back
exactly as the table has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import JSON_OPTIONS, to_json_text
from ferry.operators.registry import DEFAULT_META_FIELD


def table_rows(messages: DataFrame, table_name: str, schema: T.StructType, keep: tuple[str, ...] = (),
               meta_field: str = DEFAULT_META_FIELD) -> DataFrame:
    """The rows of ``table_name`` that ``messages`` (``value``) carry, as ``source_id``, the columns ``keep`` and ``row``.

    The lineage block names a message's source and table; messages of other tables
    are left out.  The row is the one field of the envelope, whatever its name, that
    holds an object or an array and isn't the lineage block.  Fields that a message
    leaves out are null.
    """
    # Values as the text that stands in the message.
    fields = F.from_json("value", "map<string,string>")
    read = messages.select(*keep, fields.alias("fields")).select(*keep, "fields", F.col("fields")[meta_field].alias("meta"))
    read = read.where(F.get_json_object("meta", "$.source.meta.entry_source") == table_name)
    body = F.map_filter("fields", lambda name, text: (name != meta_field) & text.rlike(r"^\s*[\[{]"))
    rows = F.from_json(F.element_at(F.map_values(body), 1), T.ArrayType(schema), JSON_OPTIONS)
    return read.select(F.get_json_object("meta", "$.source.meta.id").alias("source_id"), *keep, F.explode(rows).alias("row"))


def latest_rows(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per source and key: that with the greatest ``version``, in whatever order and however often rows came."""
    newest = F.max(F.struct(F.col(f"row.{version}").alias("version"), "row"))
    return (rows.groupBy("source_id", *[F.col(f"row.{k}").alias(f"key_{k}") for k in keys])
            .agg(newest["row"].alias("row")).select("source_id", "row.*"))


def row_digest(row: Column) -> Column:
    return F.sha2(to_json_text(row), 256)


def missing_rows(table: DataFrame, source_ids: list[str], published: DataFrame) -> DataFrame:
    """The rows of ``table`` that were not published for each source, as ``source_id`` and ``row``.

    ``published`` has ``source_id``, ``run`` and ``row``.  A run may send a row again that
    an earlier one sent, so the copies of a row that count as published are the most
    that one run sent.  If the table has more, the rest are missing.
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in table.columns])
    distinct = (table.select(everything.alias("row")).withColumn("digest", row_digest(F.col("row"))).groupBy("digest")
                .agg(F.first("row").alias("row"), F.count("*").alias("copies")))
    sent = (published.select("source_id", "run", row_digest(F.col("row")).alias("digest"))
            .groupBy("source_id", "run", "digest").agg(F.count("*").alias("sent"))
            .groupBy("source_id", "digest").agg(F.max("sent").alias("sent")))
    wanted = distinct.withColumn("source_id", F.explode(F.array(*[F.lit(s) for s in source_ids])))
    left = F.greatest(F.lit(0), F.col("copies") - F.coalesce("sent", F.lit(0))).cast("int")
    return (wanted.join(sent, ["source_id", "digest"], "left")
            .select("source_id", "row", F.explode(F.array_repeat(F.lit(0), left))).select("source_id", "row"))
