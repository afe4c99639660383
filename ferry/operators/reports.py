"""Operational reports over run records, source tables and the registry.

All are grouped aggregations with map-side partial aggregation; wide inputs
are reduced before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.errors import error_label

# Rows per block when following file order: running values are computed
# inside blocks of bounded size and carried across blocks by a small table.
FILE_ORDER_BLOCK = 1 << 20


def error_classify(failures: DataFrame) -> DataFrame:
    """Each failed fetch attempt with its error class."""
    return failures.select("run_id", "source_id", "page", "attempt",
                           error_label(F.col("exception_class"), F.col("message")).alias("label"))


def connector_failure_report(failures: DataFrame) -> DataFrame:
    """Failed attempts per (run, source) with the classified error of the latest.

    The latest row is the greatest (failed_at, page, attempt); ties take the
    smallest label.  Picked with one min over a struct whose leading keys are
    negated, so the pick is a partial aggregate rather than a window.
    """
    label = error_label(F.col("exception_class"), F.col("message"))
    pick = F.struct((-F.unix_micros("failed_at")).alias("t"), (-F.col("page")).alias("p"),
                    (-F.col("attempt")).alias("a"), label.alias("label"), F.col("message").alias("message"))
    return failures.groupBy("run_id", "source_id").agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"), F.min(pick).alias("_last")
    ).select("run_id", "source_id", "failed_attempts", "first_failed_at", "last_failed_at",
             F.col("_last.label").alias("last_error"), F.col("_last.message").alias("last_message"))


def disconnection_counts(failures: DataFrame) -> DataFrame:
    """Failed read attempts per source over all runs."""
    return failures.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.countDistinct("run_id").alias("runs"),
        F.max("attempt").alias("max_attempt"), F.max("failed_at").alias("last_failed_at"))


def ingest_run_summary(runs: DataFrame, failures: DataFrame, timings: DataFrame) -> DataFrame:
    """Per run: failed attempts and sources, timed pages and total times."""
    f = failures.groupBy("run_id").agg(F.count(F.lit(1)).alias("failed_attempts"),
                                       F.countDistinct("source_id").alias("failed_sources"))
    # Repeated timing rows are copies of one measurement.
    t = (timings.dropDuplicates(["run_id", "source_id", "page"]).groupBy("run_id")
         .agg(F.count(F.lit(1)).alias("timed_pages"), F.countDistinct("source_id").alias("timed_sources"),
              F.sum("fetch_ms").alias("fetch_ms"), F.sum("process_ms").alias("process_ms")))
    j = runs.join(f, "run_id", "left").join(t, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("run_id", "env", "started_at",
                    F.coalesce("failed_attempts", zero).alias("failed_attempts"),
                    F.coalesce("failed_sources", zero).alias("failed_sources"),
                    F.coalesce("timed_pages", zero).alias("timed_pages"),
                    F.coalesce("timed_sources", zero).alias("timed_sources"),
                    F.col("fetch_ms").cast("bigint").alias("fetch_ms"),
                    F.col("process_ms").cast("bigint").alias("process_ms"))


def late_rows(table: DataFrame, cursor_column: str, key_column: str, block: int = FILE_ORDER_BLOCK) -> DataFrame:
    """Rows inserted after a row of the same file with a later cursor value.

    Insertion order is the row's index in its file.  The running maximum of
    earlier rows is computed inside blocks of ``block`` rows (bounded tasks)
    and combined with the maximum of all earlier blocks of the file, taken
    from a table with one row per block.
    """
    ts = F.col(f"`{cursor_column}`")
    t = table.select(F.col(f"`{key_column}`").alias("_key"), ts.alias("_ts"),
                     F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    t = t.withColumn("_block", F.floor(F.col("_row") / block))
    blocks = t.groupBy("_file", "_block").agg(F.max("_ts").alias("_bmax"))
    prior = blocks.select("_file", "_block", F.max("_bmax").over(
        Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    inside = F.max("_ts").over(Window.partitionBy("_file", "_block").orderBy("_row")
                               .rowsBetween(Window.unboundedPreceding, -1))
    j = t.withColumn("_inside", inside).join(prior, ["_file", "_block"], "left")
    earlier = F.greatest("_inside", "_prior")
    late = j.where(F.col("_ts").isNotNull() & (F.col("_ts") < earlier))
    lag = F.floor((F.unix_micros(earlier) - F.unix_micros("_ts")) / 1_000_000).cast("bigint")
    return late.select(F.col("_key").alias(key_column), F.col("_ts").alias(cursor_column),
                       earlier.alias("max_earlier_time"), lag.alias("lag_seconds"))


def daily_failure_classes(failures: DataFrame) -> DataFrame:
    """Failed attempts per UTC day, source and error class, for alerting on trends."""
    # The UTC calendar day, whatever the session time zone.
    day = F.to_date(F.to_utc_timestamp(F.col("failed_at"), F.current_timezone()))
    label = error_label(F.col("exception_class"), F.col("message"))
    return failures.groupBy(day.alias("day"), "source_id", label.alias("error_class")).agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.countDistinct("run_id").alias("runs"))


def page_timing_percentiles(timings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: timed pages and approximate median and 95th percentile of
    fetch and processing times, over distinct (run, source, page) timings."""
    t = timings.dropDuplicates(["run_id", "source_id", "page"])
    return t.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("timed_pages"),
        F.percentile_approx("fetch_ms", 0.5, accuracy).alias("fetch_ms_p50"),
        F.percentile_approx("fetch_ms", 0.95, accuracy).alias("fetch_ms_p95"),
        F.percentile_approx("process_ms", 0.5, accuracy).alias("process_ms_p50"),
        F.percentile_approx("process_ms", 0.95, accuracy).alias("process_ms_p95"))
