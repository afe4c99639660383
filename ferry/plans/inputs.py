"""Inputs shared by the jobs: the registry tables, the source tables and the
credentials key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ferry.sources.jdbc import ParquetTableReader
from ferry.sources.tables import read_table

# Relational tables that table sources may name when tables are served from
# Parquet files.
SOURCE_TABLES = ("staff_records", "dealer_bookings")
# The column that identifies a row of each, and the one that says when it last changed.
KEY_COLUMNS = {"staff_records": "id", "dealer_bookings": "booking_id"}
CHANGE_COLUMNS = {"staff_records": "time", "dealer_bookings": "updated_at"}

KEY_SETTING = "spark.ferry.credentials.key"
KEY_VARIABLE = "FERRY_CREDENTIALS_KEY"


def credentials_key(spark: SparkSession, key: str | None = None) -> str:
    """The AES key for stored credentials: the argument, else the session
    setting ``spark.ferry.credentials.key``, else ``$FERRY_CREDENTIALS_KEY``."""
    found = key or spark.conf.get(KEY_SETTING, None) or os.environ.get(KEY_VARIABLE)
    if not found:
        raise RuntimeError(f"no credentials key: set {KEY_SETTING} or {KEY_VARIABLE}")
    return found


def registry(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(source_configs, datasets)."""
    return read_table(spark, folder, "source_configs"), read_table(spark, folder, "datasets")


def table_reader(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> ParquetTableReader:
    return ParquetTableReader(spark, folder, list(tables))
