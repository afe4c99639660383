"""Landing topic messages as single events, one table per dataset.

A message counts once however often and late it is delivered.  Arrays are split
into their elements; what is not an event goes to a quarantine with its source and
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.json import ANY_SIZE, ARRAY, OBJECT, payload_label, single_value, typed_field
from ferry.operators.registry import parse_datasets
from ferry.streaming.routing import join_routes
from ferry.streaming.runner import run_distinct

MESSAGE = ["topic", "partition", "offset"]
EVENTS = ("source_id string, dataset_id string, topic string, partition int, offset long, position int, "
          "timestamp timestamp, event_key string, event string")
QUARANTINE = ("source_id string, dataset_id string, topic string, partition int, offset long, position int, "
              "timestamp timestamp, payload string, reason string")


def text_field(event: Column, name: Column | str, inner: str = "$") -> Column:
    """A top-level field of an event of any size, or what ``inner`` finds in it, if that is a string."""
    return typed_field(F.from_json(event, "map<string,variant>", ANY_SIZE)[name], inner, "string")


def parse_payloads(messages: DataFrame) -> DataFrame:
    """``messages`` with the parts of each payload, an array of (position, payload, reason), in place of its ``value``.

    An object is one event at position 0, an array gives its elements; the text
    of an object stays as it stands in the message.  The reason is null for an event.  An
    array nested more than 1,000 deep can't be split and stays whole, with that reason.
    """
    value, label = F.col("value"), payload_label(F.col("value"))
    texts = F.from_json(value, "array<string>", ANY_SIZE)
    # A string may hold the text of an object; the parsed array tells them apart.
    kinds = F.transform(F.try_variant_get(single_value(value), "$", "array<variant>"),
                        lambda v: F.schema_of_variant(v).startswith("OBJECT"))

    def part(position: Column, payload: Column, reason: Column) -> Column:
        return F.struct(position.cast("int").alias("position"), payload.alias("payload"), reason.cast("string").alias("reason"))

    elements = F.transform(texts, lambda text, i: part(
        i, text, F.when(~F.coalesce(F.get(kinds, i), text.startswith("{"), F.lit(False)), "element is not an object")))
    parts = (F.when(label == OBJECT, F.array(part(F.lit(0), value, F.lit(None))))
             .when(label == ARRAY, F.coalesce(elements, F.array(part(F.lit(None), value, F.lit("nested too deep to split")))))
             .otherwise(F.array(part(F.lit(None), value, F.lit("not a JSON object or array")))))
    return messages.select(*[c for c in messages.columns if c != "value"], parts.alias("parts"))


def list_parts(parsed: DataFrame) -> DataFrame:
    """One row for each of the ``parts``, as ``position``, ``payload`` and ``reason`` beside all other columns."""
    return parsed.select(*[c for c in parsed.columns if c != "parts"], F.inline("parts"))


def split_payloads(messages: DataFrame) -> DataFrame:
    """The parts of each payload as rows.  An empty array gives none."""
    return list_parts(parse_payloads(messages))


def land_events(stream: DataFrame, routes: DataFrame, datasets: DataFrame, root: str, checkpoint: str) -> None:
    """Write the events of all routed topics to ``<root>/events``, by dataset, and the rest to ``<root>/quarantine``.

    Each micro-batch first writes the messages that were not there before to
    ``<root>/messages``, with their payloads already split.  Events and quarantine are
    both read from there, so no text is parsed twice or held in memory between the two.  A
    batch that is tried again replaces its own files only.
    """
    keys = parse_datasets(datasets).select("dataset_id", "data_key")
    targets = routes.select("source_topic", "source_id", "dataset_id").join(keys, "dataset_id")

    def split(new: DataFrame, batch_id: int) -> None:
        parts = join_routes(list_parts(new), targets)
        key = text_field(F.col("event"), F.col("data_key"))
        events = parts.where("reason is null").withColumnRenamed("payload", "event").withColumn("event_key", key)
        columns = [c.split()[0] for c in EVENTS.split(", ")]
        (events.select(*columns, F.col("dataset_id").alias("dataset")).write.mode("overwrite").partitionBy("dataset")
         .parquet(f"{root}/events/batch={batch_id}"))
        columns = [c.split()[0] for c in QUARANTINE.split(", ")]
        parts.where("reason is not null").select(columns).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

    run_distinct(join_routes(stream, targets.select("source_topic"), "left_semi"), MESSAGE, f"{root}/messages", checkpoint, split,
                 lambda new: parse_payloads(new.select(*MESSAGE, "timestamp", "value")))
