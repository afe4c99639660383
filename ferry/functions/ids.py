"""Message ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_id() -> Column:
    """A random version-4 UUID as lower-case text, new on every run."""
    return F.expr("uuid()")


def stable_id(source_id: str | Column, *parts: Column) -> Column:
    """Lower-case hex MD5 of ``source_id|part|part...``; nulls count as ''.

    The same row gives the same id on every replay, so consumers can drop
    repeated deliveries.  Callers pass parts already formatted as text.
    """
    src = F.lit(source_id) if isinstance(source_id, str) else source_id
    pieces = [src] + [F.coalesce(p, F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *pieces).cast("binary"))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff' in UTC, independent of the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
