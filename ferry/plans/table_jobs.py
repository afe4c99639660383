"""Table-connector jobs over the given tables.

Each job takes the session and the folder holding the tables; keyword
arguments carry the run parameters (source, cap, clock, cursor).  Jobs that
publish write to a fresh folder below the shared work folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.ids import random_id, stable_id, utc_text
from ferry.functions.json import rows_to_json as rows_to_json_op
from ferry.functions.timefmt import DEFAULT_NOW, epoch_micros
from ferry.operators import envelope as E
from ferry.operators import metrics as M
from ferry.operators import paging as P
from ferry.operators.extract import incremental_extract as incremental_extract_op
from ferry.operators.extract import strict_cursor_extract as strict_cursor_extract_op
from ferry.plans import table_ingest as TI
from ferry.plans.inputs import KEY_COLUMNS, credentials_key, registry, table_reader
from ferry.session import fresh_dir
from ferry.sources.tables import read_table
from ferry.streaming.runner import rows_if_any
from ferry.sources.topics import ParquetTopicSink

UTC = dt.timezone.utc
MARCH_1 = dt.datetime(2024, 3, 1, tzinfo=UTC)


# Extraction ----------------------------------------------------------------

def incremental_extract(spark: SparkSession, folder: str, cursor: dt.datetime = MARCH_1,
                        column: str = "booked_at") -> DataFrame:
    """dealer_bookings rows at or after the cursor."""
    return incremental_extract_op(read_table(spark, folder, "dealer_bookings"), column, cursor)


def strict_cursor_extract(spark: SparkSession, folder: str, cursor: dt.datetime = MARCH_1,
                          key: int = 1000) -> DataFrame:
    """staff_records rows strictly after the (time, id) cursor."""
    return strict_cursor_extract_op(read_table(spark, folder, "staff_records"), "time", "id", cursor, key)


def jdbc_table_scan(spark: SparkSession, folder: str, source_id: str = "dealer_bookings_001.1_jdbc",
                    key: str | None = None) -> DataFrame:
    """Every row of the table a source names, read over its connection."""
    sc, ds = registry(spark, folder)
    specs = TI.load_specs(sc, ds, credentials_key(spark, key), source_ids=[source_id])
    if not specs:
        raise LookupError(f"no table source {source_id}")
    return table_reader(spark, folder).read(specs[0])


# Envelopes -------------------------------------------------------------------

def envelope_single(spark: SparkSession, folder: str) -> DataFrame:
    """staff_records rows nested under 'event' with a random message id."""
    return E.envelope_single(read_table(spark, folder, "staff_records"))


def envelope_stamp(spark: SparkSession, folder: str, dataset_id: str = "staff_directory_002",
                   now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """staff_records rows stamped with a dataset id and epoch seconds."""
    return E.envelope_stamp(read_table(spark, folder, "staff_records"), dataset_id, now)


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """dealer_bookings rows as JSON objects without null fields."""
    return rows_to_json_op(read_table(spark, folder, "dealer_bookings"))


def event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A random unique id per staff_records row."""
    return read_table(spark, folder, "staff_records").select(F.col("id").alias("row_id"),
                                                             random_id().alias("event_id"))


def stable_event_ids(spark: SparkSession, folder: str, source_id: str = "dealer_bookings_001.1_jdbc") -> DataFrame:
    """An id per staff_records row that is the same on every replay."""
    t = read_table(spark, folder, "staff_records")
    eid = stable_id(source_id, F.col("id").cast("string"), utc_text(F.col("time")))
    return t.select(F.col("id").alias("row_id"), "time", eid.alias("event_id"))


def table_message_build(spark: SparkSession, folder: str, source_id: str = "dealer_bookings_001.1_jdbc",
                        now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """The complete JSON message of every row of a source's table."""
    sc, ds = registry(spark, folder)
    specs = TI.load_specs(sc, ds, credentials_key(spark, key), source_ids=[source_id])
    if not specs:
        raise LookupError(f"no table source {source_id}")
    spec = specs[0]
    rows = table_reader(spark, folder).read(spec)
    value = E.table_message(rows, dataset_id=spec.dataset_id, source_id=spec.source_id,
                            table_name=spec.table_name, has_extraction_config=spec.has_extraction_config,
                            is_batch_event=spec.is_batch_event, extraction_key=spec.extraction_key,
                            dedup_key=spec.dedup_key, now=now)
    return rows.select(F.lit(E.shape_of(spec.is_batch_event)).alias("shape"), value.alias("value"))


# Paging ----------------------------------------------------------------------

def _staff(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff_records")


def page_assign(spark: SparkSession, folder: str, page_size: int = 1000) -> DataFrame:
    """staff_records in cursor order with position and page."""
    return P.page_assign(_staff(spark, folder), "time", page_size)


def page_counts(spark: SparkSession, folder: str, page_size: int = 1000) -> DataFrame:
    """Rows per page of staff_records."""
    return P.page_counts(_staff(spark, folder), page_size)


def ordered_page(spark: SparkSession, folder: str, page_size: int = 1000, index: int = 2) -> DataFrame:
    """One page of staff_records in cursor order."""
    return P.ordered_page(_staff(spark, folder), "time", page_size, index)


def event_cap(spark: SparkSession, folder: str, page_size: int = 1000, cap: int = 2500) -> DataFrame:
    """The staff_records pages a capped run publishes."""
    return P.event_cap(_staff(spark, folder), "time", page_size, cap)


def cursor_high_water(spark: SparkSession, folder: str, page_size: int = 1000) -> DataFrame:
    """Greatest cursor value per page of staff_records."""
    return P.cursor_high_water(_staff(spark, folder), "time", page_size)


def paged_extract_loop(spark: SparkSession, folder: str, cursor: dt.datetime = MARCH_1,
                       page_size: int = 1000) -> DataFrame:
    """An incremental staff_records extract fetched page by page."""
    selected = incremental_extract_op(_staff(spark, folder), "time", cursor)
    return P.paged_extract_loop(selected, "time", page_size)


# Runs ------------------------------------------------------------------------

def _run(spark, folder, *, key=None, **kwargs):
    """One connector run; afterwards the metric events, the merged stats and
    the updated registry are written concurrently (they are independent, and
    all of them follow the message writes)."""
    sc, ds = registry(spark, folder)
    sink = ParquetTopicSink(fresh_dir(spark, "topics"))
    metrics_sink = ParquetTopicSink(fresh_dir(spark, "metrics"))
    report = TI.run_table_connector(spark, sc, ds, table_reader(spark, folder), sink,
                                    key=credentials_key(spark, key), progress=fresh_dir(spark, "progress"), **kwargs)
    stats_dir = fresh_dir(spark, "stats")

    def write_metrics():
        metrics_sink.write(report.metrics.select("topic", "value"))

    def write_stats():
        TI.write_stats(report.stats, stats_dir)
        # Write the merged stats back: a new version of the source registry.
        committed = spark.read.parquet(stats_dir)
        TI.registry_with_stats(sc, committed).write.parquet(fresh_dir(spark, "registry") + "/source_configs.parquet")

    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(write_metrics), pool.submit(write_stats)]:
            done.result()
    return sink, report, stats_dir


def _published(spark: SparkSession, sink: ParquetTopicSink, columns: list[str]) -> DataFrame:
    return rows_if_any(lambda: sink.read(spark).select(*columns), spark, ", ".join(f"{c} string" for c in columns))


def table_ingest(spark: SparkSession, folder: str, source_id: str = "depot_inventory_003.1_jdbc",
                 cap: int = -1, now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """Load one table source by its cursor and publish its messages."""
    sink, _, _ = _run(spark, folder, key=key, source_ids=[source_id], cap=cap, now=now)
    return _published(spark, sink, ["topic", "value"])


def table_snapshot_ingest(spark: SparkSession, folder: str, source_id: str = "staff_directory_002.1_jdbc",
                          now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """First load of a table source: every row, null cursor values included."""
    sink, _, _ = _run(spark, folder, key=key, source_ids=[source_id], now=now, snapshot=True)
    return _published(spark, sink, ["topic", "value"])


def table_ingest_resume(spark: SparkSession, folder: str, source_id: str = "depot_inventory_003.1_jdbc",
                        first_cap: int = 2500, now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """A capped run, then a run resuming from the cursor the first committed."""
    k = credentials_key(spark, key)
    sc, ds = registry(spark, folder)
    reader = table_reader(spark, folder)
    first = ParquetTopicSink(fresh_dir(spark, "topics"))
    r1 = TI.run_table_connector(spark, sc, ds, reader, first, key=k, source_ids=[source_id], cap=first_cap, now=now)
    committed = fresh_dir(spark, "stats")
    TI.write_stats(r1.stats, committed)
    second = ParquetTopicSink(fresh_dir(spark, "topics"))
    r2 = TI.run_table_connector(spark, sc, ds, reader, second, key=k, source_ids=[source_id], cap=-1, now=now,
                                stats=spark.read.parquet(committed))
    TI.write_stats(r2.stats, fresh_dir(spark, "stats"))
    one = _published(spark, first, ["topic", "value"]).select(F.lit(1).alias("run"), "topic", "value")
    two = _published(spark, second, ["topic", "value"]).select(F.lit(2).alias("run"), "topic", "value")
    return one.unionByName(two)


def multi_source_table_ingest(spark: SparkSession, folder: str, cap: int = -1, now: dt.datetime = DEFAULT_NOW,
                              key: str | None = None) -> DataFrame:
    """The table connector's whole run over every active table source."""
    sink, _, _ = _run(spark, folder, key=key, cap=cap, now=now)
    return _published(spark, sink, ["source_id", "topic", "value"])


def stable_message_ingest(spark: SparkSession, folder: str, cap: int = -1, now: dt.datetime = DEFAULT_NOW,
                          key: str | None = None) -> DataFrame:
    """The whole run with message ids made of the source, the row's key and its cursor value, alike on every replay."""
    sink, _, _ = _run(spark, folder, key=key, cap=cap, now=now, keys=KEY_COLUMNS)
    return _published(spark, sink, ["source_id", "topic", "event_id", "value"])


def ingest_metrics_publish(spark: SparkSession, folder: str, cap: int = -1, now: dt.datetime = DEFAULT_NOW,
                           key: str | None = None) -> DataFrame:
    """The metric events of one run, as published on the metrics topic."""
    sc, ds = registry(spark, folder)
    metrics_sink = ParquetTopicSink(fresh_dir(spark, "metrics"))
    report = TI.run_table_connector(spark, sc, ds, table_reader(spark, folder),
                                    ParquetTopicSink(fresh_dir(spark, "topics")),
                                    key=credentials_key(spark, key), cap=cap, now=now)
    metrics_sink.write(report.metrics)
    return metrics_sink.read(spark).select("dataset_id", "kind", "topic", "value")


def source_stats_commit(spark: SparkSession, folder: str, cap: int = -1, now: dt.datetime = DEFAULT_NOW,
                        key: str | None = None) -> DataFrame:
    """Stored stats of every source after a run, written back as a table."""
    _, _, stats_dir = _run(spark, folder, key=key, cap=cap, now=now)
    return spark.read.parquet(stats_dir)


# Plans and metrics -----------------------------------------------------------

def _loads(spark, folder, key=None, cap=-1, cursor=None):
    """Per-source load counts, computed once: one row per loaded source."""
    sc, ds = registry(spark, folder)
    specs = TI.load_specs(sc, ds, credentials_key(spark, key))
    micros = epoch_micros(cursor) if cursor is not None else None
    plan = TI.plan_loads(spark, specs, table_reader(spark, folder), cap=cap, cursor_micros=micros)
    return spark.createDataFrame(plan.collect(), plan.schema)


def publish_page_plan(spark: SparkSession, folder: str, cap: int = 2500, key: str | None = None) -> DataFrame:
    """Rows and pages each active source would select and publish under a cap."""
    loads = _loads(spark, folder, key, cap)
    pub = F.col("pages_published")
    rows = F.least(F.col("selected_rows"), pub * F.col("batch_size")).cast("bigint")
    return loads.select("source_id", "selected_rows", "batch_size", "pages_total", pub.alias("pages_published"),
                        rows.alias("rows_published"), (pub + 1).alias("fetch_events"),
                        pub.alias("processing_events"))


def cursor_stall_check(spark: SparkSession, folder: str, cursor: dt.datetime = MARCH_1,
                       key: str | None = None) -> DataFrame:
    """Sources whose cap-0 run would publish only rows tied with the cursor.

    Pages follow cursor order, so the first page holds only tied rows exactly
    when at least a page's worth of rows ties with the cursor.
    """
    loads = _loads(spark, folder, key, cap=0, cursor=cursor)
    published = F.least(F.col("selected_rows"), F.col("batch_size").cast("bigint"))
    remaining = F.col("selected_rows") - published
    stalls = (published > 0) & (remaining > 0) & (F.col("at_cursor") >= published)
    return loads.select("source_id", published.alias("published_rows"), remaining.alias("remaining_rows"),
                        stalls.alias("stalls"))


def _first_run_id(spark, folder):
    return read_table(spark, folder, "connector_runs").agg(F.min("run_id")).first()[0]


def fetch_metrics(spark: SparkSession, folder: str, cap: int = -1, key: str | None = None,
                  loads: DataFrame | None = None) -> DataFrame:
    """Fetch metrics of a run, with fetch times from the first recorded run."""
    loads = _loads(spark, folder, key, cap) if loads is None else loads
    return M.fetch_metrics(spark, loads, read_table(spark, folder, "page_timings"), _first_run_id(spark, folder))


def processing_metrics(spark: SparkSession, folder: str, cap: int = -1, key: str | None = None,
                       loads: DataFrame | None = None) -> DataFrame:
    """Processing metrics of a run, with times from the first recorded run."""
    loads = _loads(spark, folder, key, cap) if loads is None else loads
    return M.processing_metrics(spark, loads, read_table(spark, folder, "page_timings"),
                                _first_run_id(spark, folder))


def running_event_count(spark: SparkSession, folder: str, cap: int = -1, key: str | None = None) -> DataFrame:
    """Running total of published rows per source and page."""
    return M.running_event_count(spark, _loads(spark, folder, key, cap))


def attempt_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One error metric per recorded failed fetch attempt."""
    sc, _ = registry(spark, folder)
    return M.attempt_error_metrics(read_table(spark, folder, "fetch_failures"), sc)


def job_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One error metric per active source that cannot be processed."""
    sc, ds = registry(spark, folder)
    return M.job_error_metrics(ds, sc)


def metric_envelope(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW, env: str = "local",
                    key: str | None = None) -> DataFrame:
    """Every fetch, processing, attempt-error and job-error metric as a full metric event."""
    sc, ds = registry(spark, folder)
    loads = _loads(spark, folder, key)
    edata = M.edata_rows(fetch_metrics(spark, folder, loads=loads), processing_metrics(spark, folder, loads=loads),
                         attempt_error_metrics(spark, folder), job_error_metrics(spark, folder))
    return M.metric_envelope(edata, M.source_labels(sc), ds, env=env, now=now)


# Reference SQL (DuckDB, tables as views under their names) -------------------

INCREMENTAL_ROWS_SQL = """
SELECT * FROM dealer_bookings WHERE booked_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""

STRICT_CURSOR_ROWS_SQL = """
SELECT * FROM staff_records
WHERE "time" > TIMESTAMPTZ '2024-03-01 00:00:00+00'
   OR ("time" = TIMESTAMPTZ '2024-03-01 00:00:00+00' AND id > 1000)
"""

STAMPED_ROWS_SQL = """
SELECT *, 'staff_directory_002' AS dataset, 1719792000::BIGINT AS syncts FROM staff_records
"""

STABLE_IDS_SQL = """
SELECT id AS row_id, "time",
       md5('dealer_bookings_001.1_jdbc|' || coalesce(id::VARCHAR, '') || '|' ||
           coalesce(strftime(timezone('UTC', "time"), '%Y-%m-%dT%H:%M:%S.%f'), '')) AS event_id
FROM staff_records
"""

_POSITIONS = """
SELECT *, row_number() OVER (ORDER BY "time" ASC NULLS LAST, id ASC NULLS LAST, first_name ASC NULLS LAST,
                             last_name ASC NULLS LAST, email ASC NULLS LAST, gender ASC NULLS LAST) AS position
FROM staff_records
"""

PAGE_POSITIONS_SQL = f"""
SELECT *, ((position - 1) // 1000 + 1)::INTEGER AS page FROM ({_POSITIONS})
"""

PAGE_SIZES_SQL = f"""
SELECT ((position - 1) // 1000 + 1)::INTEGER AS page, count(*) AS n FROM ({_POSITIONS}) GROUP BY 1
"""

THIRD_PAGE_SQL = f"""
SELECT * FROM ({_POSITIONS}) WHERE position > 2000 AND position <= 3000
"""

CAPPED_PAGES_SQL = f"""
SELECT * EXCLUDE (position), ((position - 1) // 1000 + 1)::INTEGER AS page
FROM ({_POSITIONS}) WHERE position <= 3000
"""

PAGE_HIGH_WATER_SQL = f"""
WITH p AS (SELECT ((position - 1) // 1000 + 1)::INTEGER AS page, max("time") AS high_water
           FROM ({_POSITIONS}) GROUP BY 1)
SELECT page, high_water, max(high_water) OVER (ORDER BY page) AS running_high_water FROM p
"""

PAGED_FETCH_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY "time" ASC NULLS LAST, id ASC NULLS LAST,
             first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
             gender ASC NULLS LAST) AS position
           FROM staff_records WHERE "time" >= TIMESTAMPTZ '2024-03-01 00:00:00+00')
SELECT * EXCLUDE (position), ((position - 1) // 1000 + 1)::INTEGER AS page,
       ((SELECT count(*) FROM s) // 1000 + CASE WHEN (SELECT count(*) FROM s) % 1000 > 0 THEN 1 ELSE 0 END
        + 1)::INTEGER AS fetches
FROM s
"""

ATTEMPT_ERRORS_SQL = """
SELECT f.run_id, f.source_id, s.dataset_id, f.page AS batch_count, f.attempt AS failure_count,
  CASE
    WHEN coalesce(f.message LIKE '%authentication failed%', false) THEN 'Invalid authentication details'
    WHEN f.exception_class LIKE '%javax.crypto%' THEN 'Error while decrypting the authentication details'
    WHEN f.exception_class = 'java.net.UnknownHostException' THEN 'Database Connection failed'
    ELSE 'Error while fetching data from database' END AS err,
  f.message AS "errMsg"
FROM fetch_failures f LEFT JOIN source_configs s ON s.id = f.source_id
"""


# Envelope parts and first loads ---------------------------------------------

def _source(spark, folder, source_id, key):
    sc, ds = registry(spark, folder)
    specs = TI.load_specs(sc, ds, credentials_key(spark, key), source_ids=[source_id])
    if not specs:
        raise LookupError(f"no table source {source_id}")
    return specs[0]


def snapshot_extract(spark: SparkSession, folder: str, source_id: str = "staff_directory_002.1_jdbc",
                     key: str | None = None) -> DataFrame:
    """The rows a first load of a source reads: every row, null cursor values included."""
    spec = _source(spark, folder, source_id, key)
    return TI.selected_rows(table_reader(spark, folder), spec, snapshot=True)


def envelope_batch(spark: SparkSession, folder: str, source_id: str = "dealer_bookings_001.1_jdbc",
                   key: str | None = None) -> DataFrame:
    """Each row of a batch-shape source in a one-element array under the dataset's
    extraction key, with a random id under its dedup key."""
    spec = _source(spark, folder, source_id, key)
    E.check_batch_keys(spec.extraction_key, spec.dedup_key)
    return E.envelope_batch(table_reader(spark, folder).read(spec), spec.extraction_key, spec.dedup_key)


def lineage_meta(spark: SparkSession, folder: str, source_id: str = "dealer_bookings_001.1_jdbc",
                 now: dt.datetime = DEFAULT_NOW, key: str | None = None) -> DataFrame:
    """The lineage block each row of a source's table carries in its message."""
    spec = _source(spark, folder, source_id, key)
    rows = table_reader(spark, folder).read(spec)
    return rows.select(F.lit(spec.source_id).alias("source_id"),
                       E.lineage_meta(spec.source_id, spec.table_name, now).alias("ingest_meta"))


SNAPSHOT_ROWS_SQL = """
SELECT * FROM dealer_bookings
"""
