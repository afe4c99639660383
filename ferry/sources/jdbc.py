"""Reading a table source.

``JdbcTableReader`` reads over JDBC with the source's decrypted credentials;
the cursor predicate applied afterwards is pushed into the database query,
and ``num_partitions`` splits the read into parallel range queries on the
cursor column.  ``ParquetTableReader`` serves the same role for tables given as
Parquet files, so that loads can be planned and tested without a database.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.timefmt import utc_literal
from ferry.operators.registry import JDBC_DRIVERS
from ferry.sources.tables import read_table


class ReadError(Exception):
    """A table source cannot be read.  ``exception_class`` names the failure
    the way a JDBC client reports it, for error classification."""

    exception_class = "java.sql.SQLException"


class CredentialsError(ReadError):
    exception_class = "javax.crypto.BadPaddingException"


class UnsupportedDatabase(ReadError):
    exception_class = "java.lang.IllegalArgumentException"


class TableNotFound(ReadError):
    exception_class = "java.sql.SQLSyntaxErrorException"


class ColumnNotFound(ReadError):
    exception_class = "java.sql.SQLSyntaxErrorException"


# A table name as it may appear in a query: optionally schema-qualified
# identifiers of letters, digits, '_' and '$'.
_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_$]*(\.[A-Za-z_][A-Za-z0-9_$]*)?$")


def check_table_name(name: str | None) -> str:
    """The table name, or TableNotFound when it could smuggle SQL into a query."""
    if not name or not _TABLE_NAME.match(name):
        raise TableNotFound(f"invalid table name: {name!r}")
    return name


@dataclass(frozen=True)
class TableSpec:
    """What a load of one table source needs; built from the registry."""

    source_id: str
    dataset_id: str | None
    db_type: str | None
    url: str | None
    driver: str | None
    username: str | None
    password: str | None
    database_name: str | None
    table_name: str | None
    batch_size: int | None
    timestamp_column: str | None
    records: int | None = None
    last_fetch_timestamp: object = None
    disconnections: int | None = None
    avg_batch_read_time: int | None = None
    entry_topic: str | None = None
    has_extraction_config: bool = False
    is_batch_event: bool | None = None
    extraction_key: str | None = None
    dedup_key: str | None = None
    data_version: int | None = None

    def __repr__(self) -> str:  # never print credentials
        return f"TableSpec(source_id={self.source_id!r}, table={self.table_name!r})"

    @classmethod
    def from_row(cls, row) -> "TableSpec":
        d = row.asDict()
        return cls(**{k: d.get(k) for k in cls.__dataclass_fields__})

    def check_readable(self) -> None:
        if self.username is None or self.password is None:
            raise CredentialsError("stored credentials do not decrypt")
        if self.db_type not in JDBC_DRIVERS:
            raise UnsupportedDatabase(f"unsupported database type: {self.db_type}")


class ParquetTableReader:
    """Table sources served from Parquet tables in a folder, by table name.

    With ``before``, tables are read as they stood at that instant: rows whose
    column in ``changed`` (by table name) is not earlier are left out, while those
    without such a value always count.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: list[str], changed: dict[str, str] | None = None,
                 before: dt.datetime | None = None):
        self.spark, self.folder, self.tables = spark, folder, list(tables)
        self.changed, self.before = dict(changed or {}), before

    def check(self, spec: TableSpec) -> None:
        spec.check_readable()
        if spec.table_name not in self.tables:
            raise TableNotFound(f"table not found: {spec.table_name}")

    def read(self, spec: TableSpec, since_micros: int | None = None) -> DataFrame:
        self.check(spec)
        return self.read_identity(spec.table_name)

    def identity(self, spec: TableSpec):
        """Sources with equal identities read the same physical table."""
        return spec.table_name

    def read_identity(self, identity) -> DataFrame:
        rows, column = read_table(self.spark, self.folder, identity), self.changed.get(identity)
        if self.before is None or column is None:
            return rows
        return rows.where(F.col(column).isNull() | (F.col(column) < utc_literal(self.before)))


class JdbcTableReader:
    """Table sources read over JDBC.

    ``url_for`` may map a spec to another URL (for example an embedded
    database).  Reads are split into ``num_partitions`` range queries on the
    cursor column (by default the cluster's default parallelism), with bounds
    taken from the rows the load selects, so an incremental load spreads over
    every partition instead of landing in the last one.
    """

    def __init__(self, spark: SparkSession, url_for: Callable[[TableSpec], str] | None = None,
                 num_partitions: int | None = None, fetch_size: int = 10_000, check_driver: bool = True):
        self.spark, self.url_for = spark, url_for
        self.num_partitions, self.fetch_size, self.check_driver = num_partitions, fetch_size, check_driver

    def _options(self, spec: TableSpec) -> dict[str, str]:
        if self.check_driver:
            spec.check_readable()
        url = self.url_for(spec) if self.url_for else spec.url
        opts = {"url": url, "user": spec.username or "", "password": spec.password or "",
                "fetchsize": str(self.fetch_size)}
        if self.url_for is None and spec.driver:
            opts["driver"] = spec.driver
        return opts

    def check(self, spec: TableSpec) -> None:
        if self.check_driver:
            spec.check_readable()

    def identity(self, spec: TableSpec):
        # Every source is its own database connection.
        return spec

    def read_identity(self, identity) -> DataFrame:
        return self.read(identity)

    def read(self, spec: TableSpec, since_micros: int | None = None) -> DataFrame:
        """The source's table; ``since_micros`` is the cursor the load will
        apply, used only to place the partition bounds."""
        check_table_name(spec.table_name)
        opts = self._options(spec)
        parts = self.num_partitions or self.spark.sparkContext.defaultParallelism
        base = self.spark.read.format("jdbc").options(**opts).option("dbtable", spec.table_name)
        try:
            reader = base
            if parts > 1 and spec.timestamp_column:
                col = F.col(spec.timestamp_column)
                probe = base.option("pushDownAggregate", "true").load()
                if since_micros is not None:
                    probe = probe.where(col >= F.timestamp_micros(F.lit(int(since_micros))))
                low, high = probe.agg(F.min(col).cast("string"), F.max(col).cast("string")).first()
                if low is not None and low != high:
                    reader = (base.option("partitionColumn", spec.timestamp_column).option("lowerBound", low)
                              .option("upperBound", high).option("numPartitions", str(parts)))
            return reader.load()
        except Exception as exc:  # the database refused the table or the connection
            failure = ReadError(str(exc) or type(exc).__name__)
            named = re.search(r"(?:[\w$]+\.)+[\w$]*(?:Exception|Error)\b", str(exc))
            failure.exception_class = named[0] if named else ReadError.exception_class
            raise failure from None
