"""Topic logs and topic sinks.

Messages always travel as ``(topic, value)`` text columns, so a Kafka topic
and a Parquet message log are interchangeable.  ``ParquetTopicSink`` is the
offline transport: an append-only message log partitioned by topic.  Kafka
reads and writes use Spark's Kafka connector when it is on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a topic message as Spark's Kafka source yields them, with key and
# value as text.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


class ParquetTopicSink:
    """Append-only message log in Parquet, in one folder per topic.

    ``topic`` is also stored as a column, since a name such as 007 read from a
    folder name would become a number.

    Every write lands in its own ``batch=<id>`` folder, so concurrent writers
    never share a commit folder and a failed write leaves no partial batch.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, messages: DataFrame) -> None:
        batch = f"{self.path}/batch=b{uuid.uuid4().hex}"
        (messages.withColumn("folder", F.col("topic")).write.mode("errorifexists").partitionBy("folder")
         .parquet(batch))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("basePath", self.path).parquet(self.path).drop("batch", "folder")


class KafkaTopicSink:
    """Unkeyed JSON messages appended to Kafka topics named by the ``topic`` column."""

    def __init__(self, bootstrap_servers: str, options: dict[str, str] | None = None):
        self.servers, self.options = bootstrap_servers, dict(options or {})

    def write(self, messages: DataFrame) -> None:
        (messages.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.servers).options(**self.options).save())


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet log of topic messages, read in batch."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_topic_log(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     files_per_batch: int = 1000) -> DataFrame:
    """A folder of Parquet topic-message files, read as a stream.

    A backlog is worked off in micro-batches of ``files_per_batch`` files; files
    added later are picked up by later ones.
    """
    return (spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", str(files_per_batch)).parquet(folder))


def kafka_source_options(brokers: str, topics: list[str], group_id: str | None = None,
                         messages_per_batch: int = 50_000_000) -> dict[str, str]:
    """Options of a Kafka stream that starts at the oldest message its topics still hold."""
    options = {"kafka.bootstrap.servers": brokers, "subscribe": ",".join(topics), "startingOffsets": "earliest",
               "maxOffsetsPerTrigger": str(messages_per_batch)}
    return options | ({"kafka.group.id": group_id} if group_id else {})


def stream_kafka_topics(spark: SparkSession, brokers: str, topics: list[str], group_id: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Kafka topics as a stream of text messages (needs Spark's Kafka connector).

    ``options`` are added to those of ``kafka_source_options`` or replace them.
    """
    settings = kafka_source_options(brokers, topics, group_id) | (options or {})
    raw = spark.readStream.format("kafka").options(**settings).load()
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp", "timestampType")
