"""The topic connector as streaming queries.

``start_topic_ingest`` reads topic messages as a stream, routes and wraps
them and appends the envelopes to the entry topics, with one checkpoint per
query.  Run with ``availableNow`` it drains what is there and stops; starting
it again with the same checkpoint resumes without losing or repeating
messages.  ``start_per_source_ingest`` runs one query per topic source, so a
source can be added to a running connector while the others keep their
progress.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.sources.topics import stream_kafka_topics, stream_topic_log
from ferry.streaming.routing import route_messages, split_oversize
from ferry.streaming.runner import read_sink, run_append, run_to_kafka

ROUTED_SCHEMA = "source_id string, topic string, value string"


def open_topic_stream(spark: SparkSession, log_folder: str | None = None, glob: str = "*.parquet",
                      brokers: str | None = None, topics: list[str] | None = None,
                      group_id: str | None = None) -> DataFrame:
    """Topic messages as a stream: from a folder of Parquet message files, or
    from Kafka brokers when no folder is given."""
    if log_folder is not None:
        stream = stream_topic_log(spark, log_folder, glob)
        return stream.where(F.col("topic").isin(*topics)) if topics else stream
    if not brokers or not topics:
        raise ValueError("a Kafka stream needs brokers and topics")
    return stream_kafka_topics(spark, brokers, topics, group_id=group_id)


def open_source_streams(spark: SparkSession, routes: DataFrame, log_folder: str | None = None,
                        glob: str = "*.parquet") -> DataFrame:
    """The messages of every routed topic as one stream.

    Offline, one stream over the Parquet message log.  With Kafka, each topic is
    read from its own brokers in a consumer group of its own; the routing join then
    fans messages out to every source of their topic.  The registry is small; routes
    are collected.
    """
    if log_folder is not None:
        return open_topic_stream(spark, log_folder, glob)
    topics = routes.where("brokers is not null").select("brokers", "source_topic").distinct()
    streams = [stream_kafka_topics(spark, r.brokers, [r.source_topic], group_id=f"kafka-{r.source_topic}-consumer")
               for r in topics.orderBy("brokers", "source_topic").collect()]
    if not streams:
        raise ValueError("no topic sources to read")
    return reduce(DataFrame.unionByName, streams)


def start_topic_ingest(stream: DataFrame, routes: DataFrame, sink_path: str | None, checkpoint: str,
                       name: str | None = None, wait: bool = True, *, brokers: str | None = None,
                       every: str | None = None, max_bytes: int | None = None, env: str = "local",
                       now: dt.datetime | None = None) -> StreamingQuery:
    """Route and wrap every message of ``stream`` into the entry topics.

    They are written to the Kafka ``brokers`` if given, else to Parquet files in
    ``sink_path``.  The connector stops when the source is drained, or with
    ``every`` keeps running and looks for messages that often.  With
    ``max_bytes``, larger envelopes go whole to the topic '<env>.failed' instead.
    Messages are stamped with ``now``, or with the time they are processed.
    """
    routed = route_messages(stream, routes, now)
    if max_bytes is not None:
        routed = split_oversize(routed, max_bytes=max_bytes, env=env)
    if brokers:
        return run_to_kafka(routed, brokers, checkpoint, name=name, wait=wait, every=every)
    return run_append(routed, sink_path, checkpoint, name=name, partition_by=["topic"], wait=wait, every=every)


def _folder_name(source_id: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "._-" else f"%{ord(ch):02X}" for ch in source_id)


def start_per_source_ingest(spark: SparkSession, routes: DataFrame, root: str,
                            log_folder: str | None = None, glob: str = "*.parquet") -> list[str]:
    """One streaming query per topic source, each with its own sink folder
    ``<root>/sinks/<source>`` and checkpoint ``<root>/checkpoints/<source>``.

    Sources already running resume from their checkpoints; a new source
    starts from the beginning of its topic.  Returns the source ids run.  The
    registry is small; routes are collected.
    """
    started, queries = [], []
    for r in routes.orderBy("source_id").collect():
        stream = open_topic_stream(spark, log_folder, glob, brokers=r.brokers, topics=[r.source_topic],
                                   group_id=f"kafka-{r.source_topic}-consumer")
        one = routes.where(F.col("source_id") == r.source_id)
        name = _folder_name(r.source_id)
        queries.append(start_topic_ingest(stream, one, f"{root}/sinks/{name}", f"{root}/checkpoints/{name}",
                                          wait=False))
        started.append(r.source_id)
    for q in queries:
        q.awaitTermination()
    return started


def read_per_source_sinks(spark: SparkSession, root: str, source_ids: list[str]) -> DataFrame:
    """Everything the per-source queries committed, as one frame."""
    parts = [read_sink(spark, f"{root}/sinks/{_folder_name(s)}", ROUTED_SCHEMA).select("source_id", "topic", "value")
             for s in source_ids]
    if not parts:
        return spark.createDataFrame([], ROUTED_SCHEMA)
    return reduce(DataFrame.unionByName, parts)
