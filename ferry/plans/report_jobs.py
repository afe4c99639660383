"""Report jobs over run records, source tables and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import reports as RP
from ferry.operators.cursor_counts import cursor_counts
from ferry.operators.registry import is_table_source, parse_sources
from ferry.plans.inputs import SOURCE_TABLES, registry
from ferry.sources.tables import read_table


def error_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Error class of every recorded failed fetch attempt."""
    return RP.error_classify(read_table(spark, folder, "fetch_failures"))


def connector_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts per run and source with the latest error."""
    return RP.connector_failure_report(read_table(spark, folder, "fetch_failures"))


def disconnection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed read attempts per source over all runs."""
    return RP.disconnection_counts(read_table(spark, folder, "fetch_failures"))


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures, timed pages and total times per table-connector run."""
    return RP.ingest_run_summary(read_table(spark, folder, "connector_runs"),
                                 read_table(spark, folder, "fetch_failures"),
                                 read_table(spark, folder, "page_timings"))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """staff_records rows that arrived after rows with a later time."""
    return RP.late_rows(read_table(spark, folder, "staff_records"), "time", "id")


def _table_sources(spark: SparkSession, folder: str, tables=SOURCE_TABLES):
    """Table sources naming one of ``tables``, with cursor as epoch micros.
    The registry is small; its rows are collected."""
    sc, _ = registry(spark, folder)
    parsed = parse_sources(sc.where(is_table_source(F.col("connector_type"))))
    rows = (parsed.where(F.col("table_name").isin(*tables))
            .select("source_id", "table_name", "timestamp_column",
                    F.unix_micros("last_fetch_timestamp").alias("cursor_micros")).collect())
    return rows


def _counts(spark, folder, rows):
    reqs = [(r.source_id, r.table_name, r.timestamp_column, r.cursor_micros) for r in rows]
    counts = cursor_counts(spark, reqs, lambda name: read_table(spark, folder, name))
    meta = spark.createDataFrame([(r.source_id, r.table_name, r.cursor_micros) for r in rows],
                                 "source_id string, table_name string, cursor_micros bigint")
    # One row per table source on both sides: bounded by the registry, so broadcast.
    return meta.join(F.broadcast(counts), "source_id", "left").withColumn("cursor", F.timestamp_micros("cursor_micros"))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each table source's stored cursor lags behind its table."""
    j = _counts(spark, folder, _table_sources(spark, folder))
    lag = F.floor((F.unix_micros("table_max") - F.col("cursor_micros")) / 1_000_000).cast("bigint")
    return j.select("source_id", "table_name", "cursor", "table_max", lag.alias("lag_seconds"),
                    F.col("from_cursor").alias("pending_rows"))


def cursor_resend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows tied with each table source's stored cursor, resent every run."""
    rows = [r for r in _table_sources(spark, folder) if r.cursor_micros is not None]
    j = _counts(spark, folder, rows)
    return j.select("source_id", "table_name", "cursor",
                    F.coalesce("at_cursor", F.lit(0)).cast("bigint").alias("resend_rows"),
                    F.coalesce("from_cursor", F.lit(0)).cast("bigint").alias("selected_rows"))


# Reference SQL (DuckDB, tables as views under their names) -------------------

_LABEL = """CASE
  WHEN coalesce(message LIKE '%authentication failed%', false) THEN 'Invalid authentication details'
  WHEN exception_class LIKE '%javax.crypto%' THEN 'Error while decrypting the authentication details'
  WHEN exception_class = 'java.net.UnknownHostException' THEN 'Database Connection failed'
  ELSE 'Error while fetching data from database' END"""

ERROR_CLASSES_SQL = f"""
SELECT run_id, source_id, page, attempt, {_LABEL} AS label FROM fetch_failures
"""

FAILURE_REPORT_SQL = f"""
WITH f AS (SELECT *, {_LABEL} AS label FROM fetch_failures),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, source_id
                  ORDER BY failed_at DESC, page DESC, attempt DESC, label ASC, message ASC NULLS FIRST) AS rn FROM f)
SELECT run_id, source_id, count(*) AS failed_attempts, min(failed_at) AS first_failed_at,
       max(failed_at) AS last_failed_at, max(CASE WHEN rn = 1 THEN label END) AS last_error,
       max(CASE WHEN rn = 1 THEN message END) AS last_message
FROM ranked GROUP BY run_id, source_id
"""

DISCONNECTIONS_SQL = """
SELECT source_id, count(*) AS failed_attempts, count(DISTINCT run_id) AS runs, max(attempt) AS max_attempt,
       max(failed_at) AS last_failed_at
FROM fetch_failures GROUP BY source_id
"""

RUN_SUMMARY_SQL = """
WITH f AS (SELECT run_id, count(*) AS failed_attempts, count(DISTINCT source_id) AS failed_sources
           FROM fetch_failures GROUP BY run_id),
     t AS (SELECT run_id, count(*) AS timed_pages, count(DISTINCT source_id) AS timed_sources,
                  sum(fetch_ms)::BIGINT AS fetch_ms, sum(process_ms)::BIGINT AS process_ms
           FROM (SELECT DISTINCT ON (run_id, source_id, page) * FROM page_timings) GROUP BY run_id)
SELECT r.run_id, r.env, r.started_at, coalesce(f.failed_attempts, 0) AS failed_attempts,
       coalesce(f.failed_sources, 0) AS failed_sources, coalesce(t.timed_pages, 0) AS timed_pages,
       coalesce(t.timed_sources, 0) AS timed_sources, t.fetch_ms, t.process_ms
FROM connector_runs r LEFT JOIN f USING (run_id) LEFT JOIN t USING (run_id)
"""

_TABLE_SOURCES = """
SELECT id AS source_id, json_extract_string(connector_config, '$.tableName') AS table_name,
       json_extract_string(connector_config, '$.timestampColumn') AS ts_col,
       CASE WHEN json_valid(connector_stats) AND json_type(connector_stats, '$.last_fetch_timestamp') = 'VARCHAR'
            THEN timezone('UTC', strptime(json_extract_string(connector_stats, '$.last_fetch_timestamp'),
                                          '%Y-%m-%dT%H:%M:%S.%f')) END AS cursor
FROM source_configs
WHERE lower(connector_type) = 'jdbc'
  AND json_extract_string(connector_config, '$.tableName') IN ('staff_records', 'dealer_bookings')
"""

_CURSOR_VALUES = """
SELECT 'staff_records' AS table_name, 'time' AS ts_col, "time" AS v FROM staff_records
UNION ALL SELECT 'dealer_bookings', 'booked_at', booked_at FROM dealer_bookings
UNION ALL SELECT 'dealer_bookings', 'updated_at', updated_at FROM dealer_bookings
"""

SOURCE_FRESHNESS_SQL = f"""
SELECT s.source_id, s.table_name, s.cursor, max(v.v) AS table_max,
       floor(date_diff('microsecond', s.cursor, max(v.v)) / 1e6)::BIGINT AS lag_seconds,
       count(*) FILTER (WHERE s.cursor IS NULL OR v.v >= s.cursor) AS pending_rows
FROM ({_TABLE_SOURCES}) s JOIN ({_CURSOR_VALUES}) v USING (table_name, ts_col)
GROUP BY s.source_id, s.table_name, s.cursor
"""

CURSOR_RESEND_SQL = f"""
SELECT s.source_id, s.table_name, s.cursor,
       count(*) FILTER (WHERE v.v = s.cursor) AS resend_rows,
       count(*) FILTER (WHERE v.v >= s.cursor) AS selected_rows
FROM ({_TABLE_SOURCES}) s JOIN ({_CURSOR_VALUES}) v USING (table_name, ts_col)
WHERE s.cursor IS NOT NULL
GROUP BY s.source_id, s.table_name, s.cursor
"""


def daily_failure_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed fetch attempts per UTC day, source and error class."""
    return RP.daily_failure_classes(read_table(spark, folder, "fetch_failures"))


def page_timing_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile page fetch and processing times per source."""
    return RP.page_timing_percentiles(read_table(spark, folder, "page_timings"))


DAILY_FAILURE_CLASSES_SQL = f"""
SELECT CAST(timezone('UTC', failed_at) AS DATE) AS day, source_id, {_LABEL} AS error_class,
       count(*) AS failed_attempts, count(DISTINCT run_id) AS runs
FROM fetch_failures GROUP BY 1, 2, 3
"""
