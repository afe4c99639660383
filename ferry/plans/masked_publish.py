"""Both connectors with personal fields masked before anything is published."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.json import is_one_json_value
from ferry.functions.masking import masked
from ferry.functions.timefmt import DEFAULT_NOW
from ferry.operators.registry import DEFAULT_META_FIELD
from ferry.plans import table_ingest as TI
from ferry.plans.inputs import credentials_key, registry, table_reader
from ferry.session import bound_python_batches, fresh_dir
from ferry.sources.tables import stream_location
from ferry.sources.topics import ParquetTopicSink
from ferry.streaming.routing import join_routes, route_messages, topic_routes
from ferry.streaming.runner import read_sink, rows_if_any
from ferry.streaming.topic_connector import ROUTED_SCHEMA, open_topic_stream

PERSONAL_FIELDS = ("email", "dealer_email", "phone", "dealer_phone")
SECRET_VARIABLE = "FERRY_MASK_SECRET"
QUARANTINE = "source_id string, topic string, partition int, offset long, payload string"


class MaskingSink:
    """Masks the JSON messages that go to another sink.  Envelope fields must not be named like personal ones."""

    def __init__(self, sink, fields: Sequence[str], secret: str):
        self.sink, self.fields, self._secret = sink, tuple(fields), secret

    def write(self, messages: DataFrame) -> None:
        self.sink.write(messages.withColumn("value", masked(F.col("value"), self.fields, self._secret)))


def ingest_masked(stream: DataFrame, routes: DataFrame, root: str, checkpoint: str, fields: Sequence[str], secret: str,
                  now: dt.datetime | None = None) -> None:
    """Mask and route topic messages to ``<root>/topics``; payloads that aren't valid JSON go to ``<root>/quarantine``.

    A null payload counts as JSON null.  Each micro-batch writes folders of its own,
    which a retry overwrites.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("value").isNull() | is_one_json_value(F.col("value"))
        good = batch.where(valid).withColumn("value", masked(F.col("value"), fields, secret))
        route_messages(good, routes, now).write.mode("overwrite").parquet(f"{root}/topics/batch={batch_id}")
        (join_routes(batch.where(~valid), routes)
         .select("source_id", F.col("entry_topic").alias("topic"), "partition", "offset", F.col("value").alias("payload"))
         .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}"))

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())


def topic_payload(value: Column) -> Column:
    """The payload within a topic message's envelope, as it stands there."""
    return F.regexp_extract(value, r'^\{"dataset":"(?:[^"\\]|\\.)*+","syncts":\d+,"events?":([\s\S]*)\}$', 1)


def table_payload(value: Column, meta_field: str = DEFAULT_META_FIELD) -> Column:
    """The row within a table message's envelope, which holds it alone or in an array of one."""
    rows = F.map_filter(F.from_json(value, "map<string,string>"), lambda k, v: (k != meta_field) & v.rlike(r"^[\[{]"))
    return F.btrim(F.element_at(F.map_values(rows), 1), F.lit("[]"))


def masked_message_publish(spark: SparkSession, folder: str, fields: Sequence[str] = PERSONAL_FIELDS,
                           secret: str | None = None, now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """The masked row or payload of every message that the table and topic connectors publish.

    The secret is the argument or ``$FERRY_MASK_SECRET``.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise RuntimeError(f"no secret for pseudonyms: set {SECRET_VARIABLE}")
    bound_python_batches(spark)
    sources, datasets = registry(spark, folder)
    log, root = ParquetTopicSink(fresh_dir(spark, "topics")), fresh_dir(spark, "masked")
    TI.run_table_connector(spark, sources, datasets, table_reader(spark, folder), MaskingSink(log, fields, secret),
                           key=credentials_key(spark, key), now=now)
    where, glob = stream_location(spark, folder, "topic_messages")
    ingest_masked(open_topic_stream(spark, where, glob=glob), topic_routes(sources, datasets), root, f"{root}/checkpoint",
                  fields, secret, now)
    tables = rows_if_any(lambda: log.read(spark), spark, ROUTED_SCHEMA)
    topics = read_sink(spark, f"{root}/topics", ROUTED_SCHEMA)
    return (tables.select("source_id", "topic", table_payload(F.col("value")).alias("payload"))
            .union(topics.select("source_id", "topic", topic_payload(F.col("value")).alias("payload"))))
