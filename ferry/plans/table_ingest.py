"""The table connector: load table sources by cursor and publish envelopes.

A run picks the active table sources from the registry (a few rows, collected
to the driver), and for each one builds a single lazy plan: read the table
with the cursor predicate pushed into the scan, keep the pages the event cap
allows, wrap every row in its envelope and append the messages to the
dataset's entry topic.  The write is observed, so the published row count and
the new cursor describe exactly the rows written; stats are committed only
after that write succeeds.  Without a cap a load is one pass with no sort and
no shuffle.  Sources are independent and load concurrently.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.ids import stable_id, utc_text
from ferry.functions.json import JSON_OPTIONS, to_json_text
from ferry.operators import metrics as M
from ferry.operators.cursor_counts import cursor_counts
from ferry.operators.envelope import CONNECTOR_VERSION, EnvelopeError, check_batch_keys, table_message
from ferry.operators.extract import incremental_extract
from ferry.operators.paging import check_cap, first_rows, pages_published, pages_total
from ferry.operators.registry import (DEFAULT_META_FIELD, active_table_source_ids, parse_datasets, parse_sources,
                                     table_source_specs_parsed)
from ferry.sources.jdbc import ColumnNotFound, ReadError, TableSpec
from ferry.sources.tables import local_frame
from ferry.streaming.runner import rows_if_any


@dataclass
class SourceOutcome:
    """What one source's load did; one row per source reaches the driver."""

    source_id: str
    dataset_id: str | None
    table_name: str | None
    batch_size: int | None
    selected_rows: int = 0
    pages_total: int = 0
    pages_published: int = 0
    published_rows: int = 0
    high_water_micros: int | None = None
    failed_attempts: int = 0
    error_class: str | None = None
    error_message: str | None = None
    job_error: str | None = None
    fetch_ms: int | None = None
    process_ms: int | None = None

    @property
    def loaded(self) -> bool:
        return self.job_error is None and self.failed_attempts == 0


OUTCOME_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()), T.StructField("dataset_id", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("batch_size", T.IntegerType()),
    T.StructField("selected_rows", T.LongType()), T.StructField("pages_total", T.LongType()),
    T.StructField("pages_published", T.LongType()), T.StructField("published_rows", T.LongType()),
    T.StructField("high_water_micros", T.LongType()), T.StructField("failed_attempts", T.LongType()),
    T.StructField("error_class", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("job_error", T.StringType()), T.StructField("fetch_ms", T.LongType()),
    T.StructField("process_ms", T.LongType()),
])


@dataclass
class RunReport:
    """Outcomes of a run, as DataFrames."""

    outcomes: DataFrame
    messages: DataFrame | None = None
    stats: DataFrame | None = None
    metrics: DataFrame | None = None
    details: list[SourceOutcome] = field(default_factory=list)


@dataclass
class RegistryView:
    """The registry parsed once for a run: small local tables, so every frame
    built from them is cheap to plan."""

    sources: DataFrame
    datasets: DataFrame


def local_copy(df: DataFrame) -> DataFrame:
    """A small frame evaluated once and held as local rows (registry only)."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def registry_view(source_configs: DataFrame, datasets: DataFrame, stats: DataFrame | None = None,
                  earlier: DataFrame | None = None) -> RegistryView:
    """Parse the registry once; ``stats`` (committed stats) replace stored ones.

    Loads that the registry doesn't know of yet, ``earlier``, are added to them.
    """
    sources = parse_sources(source_configs)
    if stats is not None:
        sources = stats_override(sources, stats)
    view = RegistryView(local_copy(sources), local_copy(parse_datasets(datasets)))
    return view if earlier is None else continued(view, earlier)


def continued(view: RegistryView, loads: DataFrame) -> RegistryView:
    """The registry after further ``loads`` were committed."""
    return RegistryView(local_copy(stats_override(view.sources, commit_stats(view.sources, loads))), view.datasets)


def stats_override(sources: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace the registry's stored stats with committed ones where present."""
    s = stats.select(F.col("source_id").alias("_s"), F.col("records").alias("_r"),
                     F.col("last_fetch_timestamp").alias("_c"), F.col("disconnections").alias("_d"))
    j = sources.join(s, sources["source_id"] == s["_s"], "left")
    present = F.col("_s").isNotNull()
    return (j.withColumn("records", F.when(present, F.col("_r")).otherwise(F.col("records")))
             .withColumn("last_fetch_timestamp",
                         F.when(present, F.col("_c")).otherwise(F.col("last_fetch_timestamp")))
             .withColumn("disconnections", F.when(present, F.col("_d")).otherwise(F.col("disconnections")))
             .drop("_s", "_r", "_c", "_d"))


def load_specs(source_configs: DataFrame, datasets: DataFrame, key: str, *,
               source_ids: list[str] | None = None, stats: DataFrame | None = None) -> list[TableSpec]:
    """Specs of the sources a run loads: the active ones, or the named ones
    whatever their status."""
    return view_specs(registry_view(source_configs, datasets, stats), key, source_ids=source_ids)


def view_specs(view: RegistryView, key: str, *, source_ids: list[str] | None = None) -> list[TableSpec]:
    """Specs from a parsed registry.  The registry is small; its rows are collected."""
    specs = table_source_specs_parsed(view.sources, view.datasets, key)
    if source_ids is None:
        specs = specs.join(active_table_source_ids(view.sources, view.datasets), "source_id", "left_semi")
    else:
        specs = specs.where(F.col("source_id").isin(*source_ids))
    specs = specs.withColumn("last_fetch_timestamp", F.unix_micros("last_fetch_timestamp"))
    return [TableSpec.from_row(r) for r in specs.orderBy("source_id").collect()]


def job_error(spec: TableSpec, meta_field: str = DEFAULT_META_FIELD) -> str | None:
    """Why a selected source cannot be processed (config problems), or None."""
    if (spec.batch_size or 0) < 1:
        return "batch size missing or below 1"
    if not spec.has_extraction_config:
        return "missing extraction config"
    if spec.is_batch_event:
        try:
            check_batch_keys(spec.extraction_key, spec.dedup_key, meta_field)
        except EnvelopeError:
            return "clashing key"
    return None


def cursor_of(spec: TableSpec, snapshot: bool):
    if snapshot or spec.last_fetch_timestamp is None:
        return None
    return F.timestamp_micros(F.lit(int(spec.last_fetch_timestamp)))


def selected_rows(reader, spec: TableSpec, snapshot: bool = False) -> DataFrame:
    """The rows a load of ``spec`` selects: from the stored cursor on, or all rows."""
    since = None if snapshot else spec.last_fetch_timestamp
    rows = reader.read(spec, since_micros=since)
    if spec.timestamp_column not in rows.columns:
        raise ColumnNotFound(f"cursor column not found: {spec.timestamp_column}")
    return incremental_extract(rows, spec.timestamp_column, cursor_of(spec, snapshot))


# Error conditions and classes of a scan that fails while its rows are being written.
READ_FAILURES = ("FAILED_READ_FILE", "CANNOT_READ_FILE", "FAILED_JDBC", "java.sql.SQL")


def failed_read(out: SourceOutcome, exc: Exception) -> SourceOutcome:
    """``out`` with one failed attempt and the whole message of its error."""
    out.failed_attempts, out.error_message = 1, str(exc)
    out.error_class = exc.exception_class if isinstance(exc, ReadError) else type(exc).__name__
    return out


def publish_source(spec: TableSpec, reader, sink, *, cap: int = -1, now: dt.datetime | None = None,
                   snapshot: bool = False, connector_version: str = CONNECTOR_VERSION,
                   meta_field: str = DEFAULT_META_FIELD, extra_columns: dict | None = None,
                   stable_ids: bool = False, keys: dict[str, str] | None = None) -> SourceOutcome:
    """Load one source: extract, cap, envelope, publish.  Never raises for a
    source problem; the outcome records it.

    A failed read counts as a failed attempt; a failed write is a job error
    and, like any failure before the write completes, leaves the stats alone.
    With ``stable_ids`` every message id is the MD5 of the source id and the
    row's JSON, so a replayed row keeps its id.  ``keys`` names the key column of
    each table; the id is then made of that key and the cursor value.  Stable ids
    are also written as the column ``event_id``.

    The outcome's ``fetch_ms`` is the time until the rows could be read (with a cap,
    they were also counted and ranked), ``process_ms`` that of reading, wrapping and
    writing them, which Spark does in one pass.
    """
    check_cap(cap)
    started = time.monotonic()
    out = SourceOutcome(spec.source_id, spec.dataset_id, spec.table_name, spec.batch_size)
    size, ts = spec.batch_size, spec.timestamp_column
    try:
        # A source that can't be read never gets as far as its configuration.
        sel = selected_rows(reader, spec, snapshot)
        out.job_error = job_error(spec, meta_field)
        if out.job_error:
            return out
        size = int(size)
        published = sel
        if cap != -1:
            out.selected_rows = sel.count()
            keep = pages_published(out.selected_rows, size, cap) * size
            published = first_rows(sel, ts, keep).drop("position")
    except Exception as exc:  # whatever stops a read is this source's failure, not the run's
        return failed_read(out, exc)
    fetched = time.monotonic()
    out.fetch_ms = math.ceil((fetched - started) * 1000)
    message_id = None
    if keys is not None:
        message_id = stable_id(spec.source_id, F.col(keys[spec.table_name]).cast("string"), utc_text(F.col(f"`{ts}`")))
    elif stable_ids:
        message_id = stable_id(spec.source_id, to_json_text(F.struct(*[F.col(f"`{c}`") for c in published.columns])))
    value = table_message(published, dataset_id=spec.dataset_id, source_id=spec.source_id,
                          table_name=spec.table_name, has_extraction_config=spec.has_extraction_config,
                          is_batch_event=spec.is_batch_event, extraction_key=spec.extraction_key,
                          dedup_key=spec.dedup_key, now=now, connector_version=connector_version,
                          meta_field=meta_field, message_id=message_id)
    extras = [F.lit(v).alias(k) for k, v in (extra_columns or {}).items()]
    extras += [] if message_id is None else [message_id.alias("event_id")]
    messages = published.select(F.lit(spec.source_id).alias("source_id"), *extras,
                                F.lit(spec.entry_topic).cast("string").alias("topic"), value.alias("value"),
                                F.unix_micros(F.col(f"`{ts}`").cast("timestamp")).alias("_cursor"))
    seen = Observation(f"publish_{abs(hash((spec.source_id, id(messages))))}")
    messages = messages.observe(seen, F.count(F.lit(1)).alias("rows"), F.max("_cursor").alias("high_water"))
    try:
        sink.write(messages.drop("_cursor"))
    except Exception as exc:  # report the source, keep its stats
        if any(sign in str(exc) for sign in READ_FAILURES):
            return failed_read(out, exc)
        out.job_error, out.error_class = str(exc).strip() or type(exc).__name__, type(exc).__name__
        return out
    written = seen.get
    out.process_ms = math.ceil((time.monotonic() - fetched) * 1000)
    out.published_rows = int(written["rows"])
    out.high_water_micros = written["high_water"]
    if cap == -1:
        out.selected_rows = out.published_rows
    out.pages_total = pages_total(out.selected_rows, size)
    out.pages_published = pages_published(out.selected_rows, size, cap)
    return out


def plan_loads(spark: SparkSession, specs: list[TableSpec], reader, *, cap: int = -1,
               snapshot: bool = False, cursor_micros: int | None = None) -> DataFrame:
    """Row and page counts of the sources a run would load, without loading.

    Sources with a configuration problem or an unreadable table are left
    out.  Counts come from one conditional-aggregate scan per table
    (``cursor_counts``); ``cursor_micros`` replaces every stored cursor.
    """
    check_cap(cap)
    loadable = []
    for spec in specs:
        if job_error(spec):
            continue
        try:
            reader.check(spec)
        except ReadError:
            continue
        loadable.append(spec)
    requests = []
    for spec in loadable:
        cur = cursor_micros if cursor_micros is not None else (None if snapshot else spec.last_fetch_timestamp)
        requests.append((spec.source_id, reader.identity(spec), spec.timestamp_column, cur))
    counts = cursor_counts(spark, requests, reader.read_identity)
    meta = local_frame(spark, [(s.source_id, s.dataset_id, int(s.batch_size)) for s in loadable],
                       T.StructType.fromDDL("source_id string, dataset_id string, batch_size int"))
    n, b = F.col("from_cursor"), F.col("batch_size")
    total = F.ceil(n / b).cast("bigint")
    published = total if cap == -1 else F.least(total, F.floor(F.lit(cap) / b) + 1).cast("bigint")
    # One row per loaded source: bounded by the registry, so broadcast.
    return counts.join(F.broadcast(meta), "source_id").select(
        "source_id", "dataset_id", n.alias("selected_rows"), "batch_size", published.alias("pages_published"),
        total.alias("pages_total"), "at_cursor", "table_max")


def outcomes_frame(spark: SparkSession, outcomes: list[SourceOutcome]) -> DataFrame:
    return local_frame(spark, [astuple(o) for o in outcomes], OUTCOME_SCHEMA)


PROGRESS = "source_id string, published_rows long, high_water_micros long, failed_attempts long"


def save_progress(spark: SparkSession, folder: str, outcome: SourceOutcome) -> None:
    """Add a source's load to the progress in ``folder``, as a part of its own since sources load at once."""
    line = json.dumps({f.split()[0]: getattr(outcome, f.split()[0]) for f in PROGRESS.split(", ")})
    spark.range(1, numPartitions=1).select(F.lit(line).alias("value")).write.text(f"{folder}/load={uuid.uuid4().hex}")


def saved_progress(spark: SparkSession, folder: str) -> DataFrame:
    """All loads in ``folder`` added up, one row per source."""
    loads = rows_if_any(lambda: spark.read.schema(PROGRESS).json(folder), spark, PROGRESS)
    return loads.groupBy("source_id").agg(
        F.sum("published_rows").alias("published_rows"), F.max("high_water_micros").alias("high_water_micros"),
        F.sum("failed_attempts").alias("failed_attempts"))


def commit_stats(sources: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stored stats after a run, one row per source.

    records grow by the rows published, the cursor becomes the greater of the
    old cursor and the greatest cursor value published (kept when nothing was
    published), and disconnections grow by the failed read attempts.  Sources
    outside the run keep their values.  ``sources`` is the parsed registry
    (``parse_sources``).
    """
    old = sources.select(
        "source_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("old_records"),
        F.col("last_fetch_timestamp").alias("old_cursor"),
        F.coalesce("disconnections", F.lit(0)).cast("bigint").alias("old_disconnections"),
        "avg_batch_read_time")
    o = outcomes.select("source_id", "published_rows", F.timestamp_micros("high_water_micros").alias("high_water"),
                        "failed_attempts")
    j = old.join(o, "source_id", "left")
    records = F.col("old_records") + F.coalesce("published_rows", F.lit(0))
    cursor = F.greatest("old_cursor", "high_water")
    disconnections = F.col("old_disconnections") + F.coalesce("failed_attempts", F.lit(0))
    merged = j.select("source_id", records.alias("records"), cursor.alias("last_fetch_timestamp"),
                      disconnections.alias("disconnections"), "avg_batch_read_time")
    # records, cursor (null when there is none) and disconnections always;
    # avg_batch_read_time only where the old stats had it.
    keep_nulls = {**JSON_OPTIONS, "ignoreNullFields": "false"}
    core = [F.col("records"), utc_text(F.col("last_fetch_timestamp")).alias("last_fetch_timestamp"),
            F.col("disconnections")]
    stats_json = F.when(F.col("avg_batch_read_time").isNull(), F.to_json(F.struct(*core), keep_nulls)) \
        .otherwise(F.to_json(F.struct(*core, F.col("avg_batch_read_time")), keep_nulls))
    return merged.select("source_id", "records", "last_fetch_timestamp", "disconnections",
                         stats_json.alias("connector_stats"))


def loads_frame(outcomes: DataFrame) -> DataFrame:
    """Loaded sources with their row and page counts, for page metrics."""
    return outcomes.where(F.col("job_error").isNull() & (F.col("failed_attempts") == 0)).select(
        "source_id", "dataset_id", "selected_rows", "batch_size", "pages_published", "fetch_ms", "process_ms")


def run_metrics(spark: SparkSession, outcomes: DataFrame, view: RegistryView, *,
                now: dt.datetime | None = None, env: str = "local", run_id: int | None = None,
                timings: DataFrame | None = None, details: list[SourceOutcome] | None = None) -> DataFrame:
    """The run's metric events as messages on the metrics topic."""
    loads = loads_frame(outcomes) if details is None else [
        {"source_id": o.source_id, "dataset_id": o.dataset_id, "selected_rows": o.selected_rows,
         "batch_size": o.batch_size, "pages_published": o.pages_published, "fetch_ms": o.fetch_ms,
         "process_ms": o.process_ms} for o in details if o.loaded]
    failed = outcomes.where(F.col("failed_attempts") > 0).select(
        F.lit(run_id).cast("bigint").alias("run_id"), "source_id", F.lit(1).alias("page"),
        F.col("failed_attempts").cast("int").alias("attempt"),
        F.col("error_class").alias("exception_class"), F.col("error_message").alias("message"))
    job = outcomes.where(F.col("job_error").isNotNull()).select(
        "source_id", "dataset_id", F.create_map().cast("map<string,bigint>").alias("metric"),
        F.lit(M.JOB_FAILED).alias("err"), F.col("job_error").alias("errMsg"))
    ids = view.sources.select(F.col("source_id").alias("id"), "dataset_id")
    edata = M.edata_rows(M.fetch_metrics(spark, loads, timings, run_id),
                         M.processing_metrics(spark, loads, timings, run_id),
                         M.attempt_error_metrics(failed, ids), job)
    labels = view.sources.select("source_id", "db_type", "database_name", "table_name", "batch_size")
    versions = view.datasets.select(F.col("dataset_id").alias("id"), "data_version")
    events = M.metric_envelope(edata, labels, versions, env=env, now=now, keep=("dataset_id", "kind"))
    return M.metric_messages(events)


def run_table_connector(spark: SparkSession, source_configs: DataFrame, datasets: DataFrame, reader, sink, *,
                        key: str, cap: int = -1, now: dt.datetime | None = None,
                        source_ids: list[str] | None = None, stats: DataFrame | None = None,
                        snapshot: bool = False, metrics_sink=None, env: str = "local",
                        parallelism: int = 8, extra_columns: dict | None = None,
                        stable_ids: bool = False, progress: str | None = None, keys: dict[str, str] | None = None,
                        view: RegistryView | None = None) -> RunReport:
    """One run of the table connector over the registry.

    Loads every active table source (or the named ones), each by its own
    cursor, page size and envelope shape; a source that fails is reported and
    the others go on.  Returns the outcomes, the merged stats and the metric
    messages; metric messages are also written to ``metrics_sink`` if given.
    Named sources that the registry doesn't have as table sources raise ``LookupError``.

    With a shared folder ``progress``, every source's progress is saved there as
    soon as its messages are written, and the next run goes on from it, also
    after a crash between two sources.  The registry must then stay as it was:
    stats written back to it as well would count twice.  ``view`` may be the registry
    as an earlier run parsed it.
    """
    check_cap(cap)
    spark = source_configs.sparkSession
    view = view or registry_view(source_configs, datasets, stats)
    if progress:
        view = continued(view, saved_progress(spark, progress))
    specs = view_specs(view, key, source_ids=source_ids)
    unknown = set(source_ids or ()) - {spec.source_id for spec in specs}
    if unknown:
        raise LookupError(f"no table source {', '.join(sorted(unknown))}")

    def one(spec: TableSpec) -> SourceOutcome:
        outcome = publish_source(spec, reader, sink, cap=cap, now=now, snapshot=snapshot,
                                 extra_columns=extra_columns, stable_ids=stable_ids, keys=keys)
        if progress:
            save_progress(spark, progress, outcome)
        return outcome

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, specs))
    outcomes = outcomes_frame(spark, results)
    merged = commit_stats(view.sources, outcomes)
    metrics = run_metrics(spark, outcomes, view, now=now, env=env, details=results)
    if metrics_sink is not None:
        metrics_sink.write(metrics.select("topic", "value"))
    return RunReport(outcomes=outcomes, stats=merged, metrics=metrics, details=results)


def registry_with_stats(source_configs: DataFrame, stats: DataFrame) -> DataFrame:
    """The source registry with each source's ``connector_stats`` replaced by
    its committed stats: the table to write back after a run."""
    s = stats.select(F.col("source_id").alias("_committed_id"), F.col("connector_stats").alias("_committed"))
    j = source_configs.join(s, source_configs["id"] == s["_committed_id"], "left")
    return j.withColumn("connector_stats", F.coalesce("_committed", "connector_stats")) \
        .drop("_committed_id", "_committed").select(*source_configs.columns)


def write_stats(stats: DataFrame, path: str) -> None:
    """Write merged stats back as a registry table."""
    stats.write.mode("overwrite").parquet(path)
