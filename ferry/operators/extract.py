"""Selecting the rows a load reads, by a timestamp cursor.

The predicates are plain column comparisons, so Catalyst pushes them into the
Parquet or JDBC scan (``PushedFilters``) and only selected rows leave storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.timefmt import utc_literal


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else utc_literal(value)


def snapshot_extract(rows: DataFrame) -> DataFrame:
    """First load: every row, rows with a null cursor value included."""
    return rows


def incremental_extract(rows: DataFrame, cursor_column: str, cursor: dt.datetime | Column | None) -> DataFrame:
    """Later loads: rows whose cursor column is at or after the stored cursor.

    The cursor is inclusive, so rows tied with it are read again; rows with a
    null cursor value are not read.  Without a cursor this is a snapshot.
    """
    if cursor is None:
        return snapshot_extract(rows)
    return rows.where(F.col(cursor_column) >= _ts(cursor))


def strict_cursor_extract(rows: DataFrame, cursor_column: str, key_column: str,
                          cursor: dt.datetime | Column | None, key) -> DataFrame:
    """Rows strictly after the (timestamp, key) cursor.

    Rows at the cursor timestamp are read only when their key is greater, so a
    resumed load does not resend the rows it already published.  Without a key
    the cursor is inclusive; without a timestamp this is a snapshot.
    """
    if cursor is None or key is None:
        return incremental_extract(rows, cursor_column, cursor)
    ts = F.col(cursor_column)
    c = _ts(cursor)
    return rows.where((ts > c) | ((ts == c) & (F.col(key_column) > F.lit(key))))
