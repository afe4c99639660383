"""Routing topic messages to their datasets' entry topics.

The registry yields one route per topic source: its topic, its dataset and
the envelope head text for that dataset.  Messages are joined to the routes
on their topic -- a stream-static join against a table with one row per
source, which is broadcast -- so a message of a topic read by two sources
gives two envelopes, and messages of topics without a source drop out.  The
work per message is a label and a string concatenation, all in the JVM, with
no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.json import payload_label
from ferry.functions.timefmt import epoch_millis
from ferry.operators.envelope import payload_wrap, wrap_head
from ferry.operators.registry import parse_datasets, stream_source_select
from ferry.operators.topics import MAX_EVENT_BYTES, failed_topic, payload_bytes


class MissingDataset(LookupError):
    """A topic source points at a dataset that does not exist."""


def topic_routes(source_configs: DataFrame, datasets: DataFrame, source_ids: list[str] | None = None) -> DataFrame:
    """One route per topic source; fails when a source's dataset is missing.

    Topic sources are chosen whatever their status.
    """
    srcs = stream_source_select(source_configs)
    if source_ids is not None:
        srcs = srcs.where(F.col("source_id").isin(*source_ids))
    ds = parse_datasets(datasets).select(F.col("dataset_id").alias("_ds"), "entry_topic")
    routes = srcs.join(ds, srcs["dataset_id"] == ds["_ds"], "left")
    missing = routes.where(F.col("_ds").isNull()).select("source_id", "dataset_id").collect()
    if missing:
        raise MissingDataset("topic sources without a dataset: " +
                             ", ".join(f"{r.source_id} -> {r.dataset_id}" for r in missing))
    return routes.select(F.col("topic").alias("source_topic"), "source_id", "dataset_id", "entry_topic",
                         "brokers", wrap_head(F.col("dataset_id")).alias("head"))


def join_routes(messages: DataFrame, routes: DataFrame, how: str = "inner") -> DataFrame:
    """``messages`` joined to the few routes of their ``topic``.  They stay in their partitions, however busy a topic is."""
    return messages.join(F.broadcast(routes), messages["topic"] == routes["source_topic"], how)


def route_messages(messages: DataFrame, routes: DataFrame, now: dt.datetime | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """(source_id, topic, value) for every message of a routed topic.

    ``syncts`` is ``now`` in epoch milliseconds, or the micro-batch's
    processing time when None.  ``keep`` lists message columns to carry along.
    """
    j = join_routes(messages, routes)
    label = payload_label(F.col("value"))
    value = F.when(F.col("head").isNull(), F.col("value")).otherwise(
        payload_wrap(F.col("value"), None, epoch_millis(now), label=label, head=F.col("head")))
    return j.select("source_id", F.col("entry_topic").alias("topic"), value.alias("value"),
                    *[messages[c].alias(c) for c in keep])


def routed_with_shape(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Routed messages with dataset, entry topic, payload label and byte size."""
    j = join_routes(messages, routes)
    return j.select("dataset_id", "entry_topic", payload_label(F.col("value")).alias("label"),
                    payload_bytes(F.col("value")).alias("bytes"), messages["timestamp"].alias("timestamp"))


def split_oversize(routed: DataFrame, max_bytes: int = MAX_EVENT_BYTES, env: str = "local") -> DataFrame:
    """Send envelopes of more than ``max_bytes`` to the failed topic instead of their entry topic."""
    return routed.withColumn("topic", F.when(payload_bytes(F.col("value")) > max_bytes, F.lit(failed_topic(env)))
                             .otherwise(F.col("topic")))


def with_passthrough(routes: DataFrame, brokers: str | None = None, env: str = "local") -> DataFrame:
    """``routes`` and one more, from the default input topic to the default output topic.

    It has no source and no envelope, so ``route_messages`` leaves its payloads as they are.
    """
    extra = {"source_topic": f"{env}.kafka.connector.in", "entry_topic": f"{env}.kafka.connector.out", "brokers": brokers}
    return routes.union(routes.sparkSession.range(1).select(
        *[F.lit(extra.get(name)).cast("string").alias(name) for name in routes.columns]))


def passthrough(messages: DataFrame, env: str = "local") -> DataFrame:
    """Messages of '<env>.kafka.connector.in' bound for '<env>.kafka.connector.out', unchanged."""
    return messages.where(F.col("topic") == f"{env}.kafka.connector.in").select(
        F.lit(f"{env}.kafka.connector.out").alias("topic"), "value")
