"""Clock values stamped on messages and metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def as_utc(now: dt.datetime) -> dt.datetime:
    return now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)


def epoch_seconds(now: dt.datetime | None) -> Column:
    """Whole epoch seconds of ``now``, or of the query's start when None."""
    if now is None:
        return F.unix_seconds(F.current_timestamp())
    return F.lit(int(as_utc(now).timestamp())).cast("bigint")


def epoch_millis(now: dt.datetime | None) -> Column:
    """Epoch milliseconds of ``now``, or of the current batch when None."""
    if now is None:
        return F.unix_millis(F.current_timestamp())
    now = as_utc(now)
    return F.lit(int(now.timestamp()) * 1000 + now.microsecond // 1000).cast("bigint")


def utc_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware (or UTC-naive) datetime."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_micros(value: dt.datetime) -> int:
    value = as_utc(value)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
