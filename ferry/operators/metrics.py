"""Metric events of table-connector runs.

A run reports one fetch metric per fetch (the final, unpublished fetch
included), one processing metric per published page, one error metric per
failed fetch attempt and one job error per source that cannot be processed.
Page counts follow from each source's selected row count and page size, so
the events are generated by Spark (``spark.range`` per source) instead of being
assembled one by one on the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.errors import JOB_FAILED, error_label
from ferry.functions.ids import random_id
from ferry.functions.json import to_json_text
from ferry.functions.timefmt import epoch_millis
from ferry.operators.registry import active_source_select, envelope_key_reason, parse_datasets, parse_sources
from ferry.sources.tables import local_frame

JOB_NAME = "JDBCConnectorJob"
METRICS_VERSION = "1.0.0"
CONNECTOR_VERSION = "1.0.0"
METRICS_TOPIC = "spark.stats"
PDATA_ID = "Connectors"

LOAD_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("selected_rows", T.LongType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("pages_published", T.LongType()),
])

EDATA_COLUMNS = ["source_id", "dataset_id", "kind", "metric", "err", "errMsg"]


def _metric_map(*pairs: tuple[str, Column]) -> Column:
    """map<string,bigint> of the given metrics, null values left out."""
    m = F.create_map(*[x for name, value in pairs for x in (F.lit(name), value.cast("bigint"))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


# Pages per generated chunk: bounds the array one row expands into.
PAGE_CHUNK = 1 << 20

_CHUNK_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()), T.StructField("dataset_id", T.StringType()),
    T.StructField("selected_rows", T.LongType()), T.StructField("batch_size", T.IntegerType()),
    T.StructField("fetch_ms", T.LongType()), T.StructField("process_ms", T.LongType()),
    T.StructField("first_page", T.IntegerType()), T.StructField("last_page", T.IntegerType()),
])


def _all_pages(spark: SparkSession, loads, extra: int) -> DataFrame:
    """(source_id, dataset_id, batch_size, page, n, load_fetch_ms, load_process_ms) for pages 1..P+extra of every loaded source.

    The driver only lists chunks of at most PAGE_CHUNK pages per source (one
    row per loaded source and chunk); executors expand them.  Row counts
    follow from the selected rows and page size: every page but the last is
    full, and pages past the end count 0.  ``loads`` is a DataFrame or a
    list of rows already on the driver.
    """
    chunks = []
    rows = loads if isinstance(loads, list) else loads.collect()
    for r in (r if isinstance(r, dict) else r.asDict() for r in rows):  # one row per loaded source
        last = int(r["pages_published"]) + extra
        for first in range(1, last + 1, PAGE_CHUNK):
            chunks.append((r["source_id"], r["dataset_id"], int(r["selected_rows"]), int(r["batch_size"]),
                           r.get("fetch_ms"), r.get("process_ms"), first, min(last, first + PAGE_CHUNK - 1)))
    table = local_frame(spark, chunks, _CHUNK_SCHEMA)
    if len(chunks) > 1:
        table = table.repartition(len(chunks))
    page = F.explode(F.sequence(F.col("first_page"), F.col("last_page"))).alias("page")
    # A load is one pass, so its measured times are shared out: fetches alike, pages by their rows.
    fetches = F.greatest(F.lit(1), F.ceil(F.col("selected_rows") / F.col("batch_size")) + 1)
    pages = table.select("source_id", "dataset_id", "selected_rows", "batch_size", page,
                         F.ceil(F.col("fetch_ms") / fetches).alias("load_fetch_ms"), "process_ms")
    size = F.col("batch_size").cast("bigint")
    n = F.greatest(F.lit(0).cast("bigint"),
                   F.least(size, F.col("selected_rows") - (F.col("page").cast("bigint") - 1) * size))
    share = F.ceil(F.col("process_ms") * F.col("n") / F.greatest(F.lit(1), F.col("selected_rows")))
    return pages.withColumn("n", n).select("source_id", "dataset_id", "batch_size", "page", "n", "load_fetch_ms",
                                           share.alias("load_process_ms"))


def _timings(timings: DataFrame | None, run_id: int | None) -> DataFrame | None:
    if timings is None:
        return None
    # Repeated timing rows are copies of one measurement.
    t = timings.where(F.col("run_id") == F.lit(run_id)) if run_id is not None else timings
    return t.dropDuplicates(["run_id", "source_id", "page"]).select(
        "source_id", "page", "fetch_ms", "process_ms")


def fetch_metrics(spark: SparkSession, loads: DataFrame, timings: DataFrame | None = None,
                  run_id: int | None = None) -> DataFrame:
    """One row per fetch of each loaded source: pages 1..P+1.

    The last fetch counts the rows of the first unpublished page when a cap
    ended the run, otherwise 0.
    """
    pages = _all_pages(spark, loads, extra=1)
    t = _timings(timings, run_id)
    ms = F.col("load_fetch_ms")
    if t is not None:
        pages = pages.join(t, ["source_id", "page"], "left")
        ms = F.col("fetch_ms")
    return pages.select("source_id", "dataset_id", F.col("page").alias("batch_count"),
                        F.col("n").alias("fetched_event_count"), ms.alias("fetched_time_in_ms"))


def processing_metrics(spark: SparkSession, loads: DataFrame, timings: DataFrame | None = None,
                       run_id: int | None = None) -> DataFrame:
    """One row per published page of each loaded source."""
    pages = _all_pages(spark, loads, extra=0)
    t = _timings(timings, run_id)
    ms = F.col("load_process_ms")
    if t is not None:
        pages = pages.join(t, ["source_id", "page"], "left")
        ms = F.col("process_ms")
    return pages.select("source_id", "dataset_id", F.col("page").alias("batch_count"),
                        F.col("n").alias("processed_event_count"), ms.alias("processing_time_in_ms"))


def running_event_count(spark: SparkSession, loads: DataFrame) -> DataFrame:
    """Running total of published rows per source, page by page.

    Every page before the last is full, so the rows before page k are
    (k - 1) * B: no ordered window over pages is needed.
    """
    pages = _all_pages(spark, loads, extra=0)
    before = ((F.col("page") - 1) * F.col("batch_size")).cast("bigint")
    return pages.select("source_id", "page", "n", before.alias("published_before"),
                        (before + F.col("n")).alias("published_after"))


def attempt_error_metrics(failures: DataFrame, source_configs: DataFrame) -> DataFrame:
    """One error metric per failed fetch attempt, repeats included."""
    srcs = source_configs.select(F.col("id").alias("source_id"), "dataset_id")
    return failures.join(srcs, "source_id", "left").select(
        "run_id", "source_id", "dataset_id", F.col("page").alias("batch_count"),
        F.col("attempt").alias("failure_count"),
        error_label(F.col("exception_class"), F.col("message")).alias("err"),
        F.col("message").alias("errMsg"))


def job_error_reason(batch_size: Column, has_config: Column, is_batch: Column,
                     extraction_key: Column, dedup_key: Column) -> Column:
    """Why a selected source cannot be processed, or null."""
    key_reason = envelope_key_reason(has_config, extraction_key, dedup_key)
    return (F.when(F.coalesce(batch_size, F.lit(0)) < 1, F.lit("batch size missing or below 1"))
             .when(~has_config, F.lit("missing extraction config"))
             .when(F.coalesce(is_batch, F.lit(False)) & key_reason.isNotNull(), F.lit("clashing key")))


def job_error_metrics(datasets: DataFrame, source_configs: DataFrame) -> DataFrame:
    """One error metric per active source that cannot be processed."""
    active = active_source_select(source_configs, datasets).select("source_id")
    src = parse_sources(source_configs).join(active, "source_id", "left_semi")
    ds = parse_datasets(datasets).select(F.col("dataset_id").alias("_ds"), "has_extraction_config",
                                         "is_batch_event", "extraction_key", "dedup_key")
    j = src.join(ds, src["dataset_id"] == ds["_ds"])
    reason = job_error_reason(F.col("batch_size"), F.col("has_extraction_config"), F.col("is_batch_event"),
                              F.col("extraction_key"), F.col("dedup_key"))
    empty = F.create_map().cast("map<string,bigint>")
    return (j.withColumn("errMsg", reason).where(F.col("errMsg").isNotNull())
            .select("source_id", "dataset_id", empty.alias("metric"), F.lit(JOB_FAILED).alias("err"), "errMsg"))


def edata_rows(fetch: DataFrame | None = None, processing: DataFrame | None = None,
               attempt_errors: DataFrame | None = None, job_errors: DataFrame | None = None) -> DataFrame:
    """Metric rows of every kind as (source_id, dataset_id, kind, metric, err, errMsg)."""
    none = F.lit(None).cast("string")
    parts = []
    if fetch is not None:
        parts.append(fetch.select("source_id", "dataset_id", F.lit("fetch").alias("kind"), _metric_map(
            ("batch_count", F.col("batch_count")), ("fetched_event_count", F.col("fetched_event_count")),
            ("fetched_time_in_ms", F.col("fetched_time_in_ms"))).alias("metric"),
            none.alias("err"), none.alias("errMsg")))
    if processing is not None:
        parts.append(processing.select("source_id", "dataset_id", F.lit("processing").alias("kind"), _metric_map(
            ("batch_count", F.col("batch_count")), ("processed_event_count", F.col("processed_event_count")),
            ("processing_time_in_ms", F.col("processing_time_in_ms"))).alias("metric"),
            none.alias("err"), none.alias("errMsg")))
    if attempt_errors is not None:
        parts.append(attempt_errors.select("source_id", "dataset_id", F.lit("attempt_error").alias("kind"),
                                           _metric_map(("batch_count", F.col("batch_count")),
                                                       ("failure_count", F.col("failure_count"))).alias("metric"),
                                           "err", "errMsg"))
    if job_errors is not None:
        parts.append(job_errors.select("source_id", "dataset_id", F.lit("job_error").alias("kind"),
                                       "metric", "err", "errMsg"))
    return reduce(DataFrame.unionByName, parts)


def source_labels(source_configs: DataFrame) -> DataFrame:
    """Per source, the configuration values that label its metrics."""
    return parse_sources(source_configs).select("source_id", "db_type", "database_name", "table_name", "batch_size")


def metric_envelope(edata: DataFrame, labels_by_source: DataFrame, datasets: DataFrame, *,
                    env: str = "local", now: dt.datetime | None = None, job: str = JOB_NAME,
                    connector_version: str = CONNECTOR_VERSION, metrics_version: str = METRICS_VERSION,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Wrap metric rows in full metric events.

    Header (eid, ets, mid), actor, context, the dataset object with its data
    version as text ('1' when unknown or null) and eight ordered labels taken
    from the source configuration (``source_labels``).  ``datasets`` needs
    ``id`` and ``data_version``.  Unknown sources or datasets give nulls.
    """
    src = labels_by_source.select(
        F.col("source_id").alias("_src"), "db_type", "database_name", "table_name", "batch_size")
    ds = datasets.select(F.col("id").alias("_ds"), F.col("data_version").alias("_version"))
    j = (edata.join(src, edata["source_id"] == src["_src"], "left")
         .join(ds, edata["dataset_id"] == ds["_ds"], "left"))

    def label(key: str, value: Column) -> Column:
        return F.struct(F.lit(key).alias("key"), value.cast("string").alias("value"))

    labels = F.array(
        label("job", F.lit(job)), label("databaseType", F.col("db_type")),
        label("databaseName", F.col("database_name")), label("tableName", F.col("table_name")),
        label("batchSize", F.col("batch_size")), label("metricsVersion", F.lit(metrics_version)),
        label("connectorVersion", F.lit(connector_version)), label("datasetId", F.col("dataset_id")))
    return j.select(
        *keep,
        F.lit("METRIC").alias("eid"),
        epoch_millis(now).alias("ets"),
        random_id().alias("mid"),
        F.struct(F.lit(job).alias("id"), F.lit("SYSTEM").alias("type")).alias("actor"),
        F.struct(F.lit(env).alias("env"),
                 F.struct(F.lit(PDATA_ID).alias("id"), F.lit(job).alias("pid"),
                          F.lit(connector_version).alias("ver")).alias("pdata")).alias("context"),
        F.struct(F.col("dataset_id").alias("id"), F.lit("Dataset").alias("type"),
                 F.coalesce(F.col("_version").cast("string"), F.lit("1")).alias("ver")).alias("object"),
        F.struct("metric", labels.alias("labels"), "err", "errMsg").alias("edata"),
    )


def metric_messages(events: DataFrame, topic: str = METRICS_TOPIC) -> DataFrame:
    """Metric events as JSON messages on the metrics topic, null fields left out."""
    body = F.struct("eid", "ets", "mid", "actor", "context", "object", "edata")
    return events.select("dataset_id", "kind", F.lit(topic).alias("topic"), to_json_text(body).alias("value"))
