"""What the events of each dataset look like, beside what the registry says they should."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.json_fields import FIELDS, declared_paths, event_fields, schema_documents
from ferry.operators.registry import stream_source_select
from ferry.plans.inputs import registry
from ferry.session import fresh_dir
from ferry.sources.tables import local_frame
from ferry.streaming.jobs import dataset_event_landing


def declared_fields(sources: DataFrame, datasets: DataFrame) -> DataFrame:
    """The paths that the ``data_schema`` of each topic-fed dataset declares.  The registry is small; its rows are collected."""
    fed = datasets.join(stream_source_select(sources).select("dataset_id").distinct(), "dataset_id", "left_semi")
    rows = [(r.dataset_id, path) for r in fed.select("dataset_id", "data_schema").collect() for path in declared_paths(r.data_schema)]
    return local_frame(sources.sparkSession, sorted(set(rows)), T.StructType.fromDDL("dataset_id string, path string"))


def compare_fields(found: DataFrame, declared: DataFrame) -> DataFrame:
    """One row per field that events hold or a schema declares."""
    both = found.join(declared.withColumn("declared", F.lit(True)), ["dataset_id", "path"], "full_outer")
    return both.select("dataset_id", "path", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                       F.coalesce("types", F.array().cast("array<string>")).alias("types"),
                       F.coalesce("required", F.lit(False)).alias("required"),
                       F.coalesce("declared", F.lit(False)).alias("declared"))


def dataset_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of every topic-fed dataset; its inferred JSON Schema is written to the shared work folder."""
    events = dataset_event_landing(spark, folder)
    path = fresh_dir(spark, "event-fields")
    event_fields(events.select("dataset_id", "event")).write.parquet(path)
    found = spark.read.schema(FIELDS).parquet(path)
    schema_documents(found).write.json(fresh_dir(spark, "event-schemas"))
    return compare_fields(found, declared_fields(*registry(spark, folder)))
