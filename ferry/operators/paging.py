"""Pages of an extract in cursor order.

A load may be split into pages of ``B`` rows in cursor order (timestamp
ascending with nulls last, then tie-breaking columns).  Numbering rows with a
global ``row_number`` window would move every row into one task, so positions
are computed in three distributed steps instead:

1. range-partition the rows on the full sort key, plus a per-row id, and
   sort each partition (Spark samples the key, so a heavily tied timestamp is
   split by the tie-breakers and a large group of exact copies by the id);
2. take each row's ordinal inside its partition and checkpoint the result to
   the shared checkpoint folder, so every later pass sees one order and an
   executor loss does not re-draw the ranges;
3. add the number of rows in all earlier partitions, from a table with one
   row per partition -- its size is bounded by the partition count, so it is
   broadcast.

When only the first ``k`` rows are needed, rows are first counted by the hour of
their cursor, and only those up to the hour that holds row ``k`` are numbered.
Page sizes and counts of an uncapped load follow from the row count alone and
need no sort at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.session import ensure_checkpoint_dir

HOUR_MICROS = 3_600_000_000

_ORDERABLE = (T.NumericType, T.StringType, T.BinaryType, T.BooleanType, T.DateType,
              T.TimestampType, T.TimestampNTZType)


def cursor_order(df: DataFrame, cursor_column: str, tie_breakers: list[str] | None = None) -> list[Column]:
    """Sort order of pages: the cursor column, then the tie-breakers (by default
    every other orderable column in table order), all ascending, nulls last.
    Strings compare by their UTF-8 bytes."""
    if tie_breakers is None:
        tie_breakers = [f.name for f in df.schema.fields
                        if f.name != cursor_column and isinstance(f.dataType, _ORDERABLE)]
    return [F.col(f"`{c}`").asc_nulls_last() for c in [cursor_column, *tie_breakers]]


def check_cap(cap: int) -> None:
    if cap < -1:
        raise ValueError(f"event cap must be -1 (no cap) or at least 0, got {cap}")


def pages_total(rows: int, page_size: int) -> int:
    return -(-rows // page_size)


def pages_published(rows: int, page_size: int, cap: int) -> int:
    """Pages a run publishes: whole pages while the rows published before a
    page are at most the cap; every page when the cap is -1."""
    check_cap(cap)
    total = pages_total(rows, page_size)
    return total if cap == -1 else min(total, cap // page_size + 1)


def assign_positions(df: DataFrame, order: list[Column], partitions: int | None = None,
                     position: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in ``order``; exact repeats take
    consecutive positions."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(f"`{c}`") for c in df.columns]
    # A last tie-breaker that differs between exact copies lets the sampled
    # ranges split even a huge group of identical rows; copies stay adjacent.
    keyed = df.withColumn("_copy", F.monotonically_increasing_id())
    full_order = [*order, F.col("_copy").asc()]
    ranked = (keyed.repartitionByRange(n, *full_order)
              .sortWithinPartitions(*full_order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return ranked.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias(position))


def up_to_hour_of(df: DataFrame, cursor_column: str, k: int) -> DataFrame:
    """The rows of ``df`` up to the end of the hour that holds row ``k`` in cursor order.

    One row per hour reaches the running sum, however many rows the hours hold.
    Rows without a cursor value come last and stay only if row ``k`` is among them.
    """
    cursor = F.col(f"`{cursor_column}`")
    micros = F.unix_micros(cursor)
    hours = df.groupBy((micros - F.pmod(micros, F.lit(HOUR_MICROS))).alias("hour")).agg(F.count("*").alias("n"))
    in_order = Window.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    reached = hours.withColumn("rows", F.sum("n").over(in_order)).where(F.col("rows") >= k)
    last = reached.agg(F.min("hour").alias("hour")).first().hour
    return df if last is None else df.where(cursor < F.timestamp_micros(F.lit(last + HOUR_MICROS)))


def first_rows(df: DataFrame, cursor_column: str, k: int, tie_breakers: list[str] | None = None,
               position: str = "position") -> DataFrame:
    """The first ``k`` rows in cursor order with their positions 1..k."""
    if isinstance(df.schema[cursor_column].dataType, T.TimestampType):
        df = up_to_hour_of(df, cursor_column, k)
    return assign_positions(df, cursor_order(df, cursor_column, tie_breakers), position=position).where(
        F.col(position) <= k)


def page_of(position: Column, page_size: int) -> Column:
    """Page number (from 1) of a 1-based position."""
    return (F.floor((position - 1) / F.lit(page_size)) + 1).cast("int")


def page_assign(df: DataFrame, cursor_column: str, page_size: int,
                tie_breakers: list[str] | None = None) -> DataFrame:
    """All rows with their position in cursor order and page number (from 1)."""
    ranked = assign_positions(df, cursor_order(df, cursor_column, tie_breakers))
    return ranked.withColumn("page", page_of(F.col("position"), page_size))


def page_counts_for(spark: SparkSession, rows: int, page_size: int, pages: int | None = None) -> DataFrame:
    """(page, n) for an extract of ``rows`` rows: every page but the last is full."""
    total = pages_total(rows, page_size) if pages is None else pages
    page = F.col("id").cast("int")
    n = F.least(F.lit(page_size).cast("bigint"), F.lit(rows).cast("bigint") - (F.col("id") - 1) * page_size)
    return spark.range(1, total + 1).select(page.alias("page"), n.alias("n"))


def page_counts(df: DataFrame, page_size: int) -> DataFrame:
    """Rows in each non-empty page; page sizes follow from the row count."""
    return page_counts_for(df.sparkSession, df.count(), page_size)


def ordered_page(df: DataFrame, cursor_column: str, page_size: int, index: int,
                 tie_breakers: list[str] | None = None) -> DataFrame:
    """Rows at positions index*B+1 .. (index+1)*B in cursor order (index from 0)."""
    lo, hi = index * page_size, (index + 1) * page_size
    return first_rows(df, cursor_column, hi, tie_breakers).where(F.col("position") > lo)


def event_cap(df: DataFrame, cursor_column: str, page_size: int, cap: int,
              tie_breakers: list[str] | None = None) -> DataFrame:
    """Rows of the pages a capped run publishes, with their page numbers.

    A cap of -1 keeps every page, a cap of 0 the first page; the output is a
    prefix of the cursor order made of whole pages.
    """
    check_cap(cap)
    if cap == -1:
        ranked = assign_positions(df, cursor_order(df, cursor_column, tie_breakers))
    else:
        ranked = first_rows(df, cursor_column, (cap // page_size + 1) * page_size, tie_breakers)
    return ranked.withColumn("page", page_of(F.col("position"), page_size)).drop("position")


def cursor_high_water(df: DataFrame, cursor_column: str, page_size: int) -> DataFrame:
    """Each page's greatest cursor value and the greatest up to that page.

    Pages follow the cursor order, so non-null cursor values never decrease
    from page to page; the running value of a page is its own high water, or,
    on the trailing pages that hold only null cursor values, the greatest
    value of the whole extract.
    """
    # Ties share one cursor value, so their order doesn't matter and only that column is numbered.
    pages = page_assign(df.select(f"`{cursor_column}`"), cursor_column, page_size, [])
    per_page = pages.groupBy("page").agg(F.max(cursor_column).alias("high_water"))
    overall = df.agg(F.max(cursor_column)).first()[0]
    overall_col = F.lit(overall).cast(df.schema[cursor_column].dataType)
    return per_page.select("page", "high_water",
                           F.coalesce(F.col("high_water"), overall_col).alias("running_high_water"))


def paged_extract_loop(selected: DataFrame, cursor_column: str, page_size: int,
                       tie_breakers: list[str] | None = None) -> DataFrame:
    """Every row of a fixed-cursor extract, as fetched page by page.

    Fetch k reads positions k*B+1 .. (k+1)*B; the loop ends with the first
    empty fetch, so it makes ceil(N/B) + 1 fetches.  One sort numbers every
    row instead of re-running an offset query per page.
    """
    pages = page_assign(selected, cursor_column, page_size, tie_breakers)
    fetches = pages_total(selected.count(), page_size) + 1
    return pages.drop("position").withColumn("fetches", F.lit(fetches).cast("int"))
