"""Topic-connector jobs over the given tables.

The ``topic_messages`` table stands for the source topics: stream jobs read
it as a file stream, drain it with ``availableNow`` into a Parquet sink with a
checkpoint below the shared work folder, and return what the sink committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.timefmt import DEFAULT_NOW, utc_literal
from ferry.operators import topics as TP
from ferry.operators.as_of import join_as_of
from ferry.operators.registry import stream_source_select
from ferry.plans.inputs import registry
from ferry.session import fresh_dir
from ferry.sources.tables import read_table, stream_location
from ferry.sources.topics import ParquetTopicSink
from ferry.streaming import routing as RT
from ferry.streaming.landing import EVENTS, land_events, text_field
from ferry.streaming.runner import read_sink, rows_if_any, run_append, run_complete, run_distinct
from ferry.streaming.topic_connector import ROUTED_SCHEMA, open_source_streams, open_topic_stream, start_topic_ingest

LOG_TABLE = "topic_messages"
UTC = dt.timezone.utc


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_TABLE)


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    where, glob = stream_location(spark, folder, LOG_TABLE)
    return open_topic_stream(spark, where, glob=glob)


# Batch views of the log -------------------------------------------------------

def payload_classify(spark: SparkSession, folder: str) -> DataFrame:
    """ARRAY, OBJECT or NOT_A_JSON for every message."""
    return TP.payload_classify(_log(spark, folder))


def payload_wrap(spark: SparkSession, folder: str, dataset_id: str = "fleet_telemetry_000",
                 now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every payload spliced unchanged into a dataset envelope."""
    return TP.payload_wrap_rows(_log(spark, folder), dataset_id, now)


def json_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed booking records from object and array payloads."""
    return TP.json_to_rows(_log(spark, folder))


def malformed_payload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: payloads that are not JSON, null or blank."""
    return TP.malformed_payload_report(_log(spark, folder))


def topic_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets seen, redeliveries, next offset."""
    return TP.topic_partition_progress(_log(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct message keys per topic."""
    return TP.approx_distinct_keys(_log(spark, folder))


def oversize_event_quarantine(spark: SparkSession, folder: str, max_bytes: int = TP.MAX_EVENT_BYTES,
                              env: str = "local") -> DataFrame:
    """Messages above the maximum event size, sent to the failed topic."""
    log = _log(spark, folder)
    size = F.octet_length("value")
    failed = ParquetTopicSink(fresh_dir(spark, "failed"))
    oversize = log.where(size > max_bytes)
    failed.write(oversize.select(F.lit(TP.failed_topic(env)).alias("topic"), "value",
                                 F.col("topic").alias("source_topic"), "partition", "offset"))
    return TP.oversize_messages(log, max_bytes, env)


def topic_backfill_ingest(spark: SparkSession, folder: str,
                          start: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=UTC),
                          end: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=UTC),
                          now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Re-ingest a past stretch of the log in batch, as the stream would."""
    sc, ds = registry(spark, folder)
    routes = RT.topic_routes(sc, ds)
    log = _log(spark, folder).where((F.col("timestamp") >= utc_literal(start)) &
                                    (F.col("timestamp") < utc_literal(end)))
    sink = ParquetTopicSink(fresh_dir(spark, "backfill"))
    sink.write(RT.route_messages(log, routes, now=now))
    return rows_if_any(lambda: sink.read(spark).select("source_id", "topic", "value"), spark, ROUTED_SCHEMA)


# Streams -----------------------------------------------------------------------

def topic_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The topic connector over every topic source."""
    sc, ds = registry(spark, folder)
    routes = RT.topic_routes(sc, ds)
    out = fresh_dir(spark, "topic-ingest")
    where, glob = stream_location(spark, folder, LOG_TABLE)
    stream = open_source_streams(spark, routes, where, glob=glob)
    start_topic_ingest(stream, routes, f"{out}/sink", f"{out}/checkpoint")
    return read_sink(spark, f"{out}/sink", ROUTED_SCHEMA).select("source_id", "topic", "value")


def stream_oversize_routing(spark: SparkSession, folder: str, max_bytes: int = TP.MAX_EVENT_BYTES, env: str = "local",
                            now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The topic connector with envelopes of more than ``max_bytes`` sent to the failed topic."""
    sc, ds = registry(spark, folder)
    routes, out = RT.topic_routes(sc, ds), fresh_dir(spark, "sized")
    start_topic_ingest(_stream(spark, folder), routes, f"{out}/sink", f"{out}/checkpoint", max_bytes=max_bytes, env=env, now=now)
    routed = read_sink(spark, f"{out}/sink", ROUTED_SCHEMA)
    return routed.select("source_id", "topic", "value", TP.payload_bytes(F.col("value")).alias("bytes"))


def dataset_event_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The single events of all topic sources, each once, from their datasets' tables."""
    sc, ds = registry(spark, folder)
    root = fresh_dir(spark, "landing")
    land_events(_stream(spark, folder), RT.topic_routes(sc, ds), ds, root, f"{root}/checkpoint")
    return read_sink(spark, f"{root}/events", EVENTS).drop("batch", "dataset")


def event_master_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed event with its dealer's latest booking record as it stood when the event came."""
    code = text_field(F.col("event"), "dealer", "$.dealerCode")
    events = dataset_event_landing(spark, folder).withColumn("dealer_code", code).drop("event", "event_key")
    bookings = read_table(spark, folder, "dealer_bookings").select("dealer_code", "booking_id", "location_id", "amount", "updated_at")
    joined = join_as_of(events, bookings, "dealer_code", "timestamp", "updated_at", "booking_id")
    return joined.select("source_id", "dataset_id", "topic", "partition", "offset", "position", "dealer_code",
                         "record.booking_id", "record.location_id", "record.amount", F.col("record.updated_at").alias("record_time"))


def topic_stream_source(spark: SparkSession, folder: str, source_id: str = "fleet_telemetry_000.2_kafka") -> DataFrame:
    """One topic source's topic, read as a stream of strings."""
    sc, _ = registry(spark, folder)
    src = stream_source_select(sc).where(F.col("source_id") == source_id).first()
    if src is None:
        raise LookupError(f"no topic source {source_id}")
    where, glob = stream_location(spark, folder, LOG_TABLE)
    stream = open_topic_stream(spark, where, glob=glob, brokers=src.brokers,
                               topics=[src.topic], group_id=f"kafka-{src.topic}-consumer")
    out = fresh_dir(spark, "topic-source")
    run_append(stream.select("value", "topic", "partition", "offset", "timestamp"),
               f"{out}/sink", f"{out}/checkpoint")
    return read_sink(spark, f"{out}/sink",
                     "value string, topic string, partition int, offset bigint, timestamp timestamp")


def stream_passthrough(spark: SparkSession, folder: str, env: str = "local") -> DataFrame:
    """Copy the default input topic to the default output topic."""
    out = fresh_dir(spark, "passthrough")
    run_append(RT.passthrough(_stream(spark, folder), env), f"{out}/sink", f"{out}/checkpoint")
    return read_sink(spark, f"{out}/sink", "topic string, value string").select("topic", "value")


def replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each message identity, however late it is delivered again."""
    out = fresh_dir(spark, "dedup")
    run_distinct(_stream(spark, folder), ["topic", "partition", "offset"], f"{out}/sink", f"{out}/checkpoint")
    return read_sink(spark, f"{out}/sink", "key string, value string, topic string, partition int, "
                                           "offset bigint, timestamp timestamp, timestampType int").drop("batch")


def stream_dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of routed messages per dataset, entry topic and shape."""
    sc, ds = registry(spark, folder)
    routed = RT.routed_with_shape(_stream(spark, folder), RT.topic_routes(sc, ds))
    counts = routed.groupBy("dataset_id", "entry_topic", "label").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("bigint").alias("bytes"))
    out = fresh_dir(spark, "dataset-counts")
    run_complete(counts, f"{out}/table", f"{out}/checkpoint")
    return read_sink(spark, f"{out}/table", "dataset_id string, entry_topic string, label string, "
                                            "messages bigint, bytes bigint")


def entry_topic_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly routed message and byte volume per entry topic, late messages included."""
    sc, ds = registry(spark, folder)
    routed = RT.routed_with_shape(_stream(spark, folder), RT.topic_routes(sc, ds))
    hourly = routed.groupBy("entry_topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("bigint").alias("bytes"))
    out = fresh_dir(spark, "hourly-volume")
    run_complete(hourly.select("entry_topic", F.col("w.start").alias("hour"), "messages", "bytes"),
                 f"{out}/table", f"{out}/checkpoint")
    return read_sink(spark, f"{out}/table", "entry_topic string, hour timestamp, messages bigint, bytes bigint")


# Reference SQL (DuckDB, tables as views under their names) -------------------

PASSTHROUGH_SQL = """
SELECT 'local.kafka.connector.out' AS topic, value FROM topic_messages WHERE topic = 'local.kafka.connector.in'
"""

DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
"""

TOPIC_SOURCE_MESSAGES_SQL = """
SELECT value, topic, "partition", "offset", "timestamp" FROM topic_messages WHERE topic = 'fleet.telemetry.raw'
"""

PARTITION_PROGRESS_SQL = """
SELECT topic, "partition", count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS redelivered, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, max("timestamp") AS last_timestamp
FROM topic_messages GROUP BY topic, "partition"
"""

OVERSIZE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", strlen(value)::BIGINT AS bytes, 'local.failed' AS failed_topic
FROM topic_messages WHERE strlen(value) > 1048576
"""
