"""Row counts around stored cursors, many sources per table scan.

Several sources often read the same table with different cursors.  Their
counts are computed as conditional aggregates in one scan per (table, cursor
column), with map-side partial aggregation, then unpivoted to one row per
source.  No sort and no join against the table is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_SCHEMA = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("table_max", T.TimestampType()),
    T.StructField("at_cursor", T.LongType()),
    T.StructField("from_cursor", T.LongType()),
    T.StructField("table_rows", T.LongType()),
])


def cursor_counts(spark: SparkSession, requests: list[tuple[str, object, str, int | None]],
                  read) -> DataFrame:
    """Counts for each (source_id, table key, cursor column, cursor micros).

    ``read(table_key)`` returns the table.  Per source: the table's greatest
    non-null cursor value, rows equal to the cursor, rows selected by it
    (column >= cursor, or every row, nulls included, without a cursor) and all
    rows.
    """
    groups: dict[tuple, list] = {}
    for source_id, table_key, column, micros in requests:
        groups.setdefault((table_key, column), []).append((source_id, micros))
    parts = []
    for (table_key, column), members in groups.items():
        table = read(table_key)
        if column not in table.columns:
            continue
        c = F.col(f"`{column}`").cast("timestamp")
        aggs = [F.max(c).alias("table_max"), F.count(F.lit(1)).alias("table_rows")]
        for i, (_, micros) in enumerate(members):
            if micros is None:
                aggs += [F.lit(None).cast("bigint").alias(f"at_{i}"), F.count(F.lit(1)).alias(f"from_{i}")]
            else:
                cur = F.timestamp_micros(F.lit(int(micros)))
                aggs += [F.count_if(c == cur).alias(f"at_{i}"), F.count_if(c >= cur).alias(f"from_{i}")]
        wide = table.agg(*aggs)
        pairs = ", ".join(f"'{i}', at_{i}, from_{i}" for i in range(len(members)))
        long = wide.select("table_max", "table_rows",
                           F.expr(f"stack({len(members)}, {pairs}) as (idx, at_cursor, from_cursor)"))
        ids = spark.createDataFrame([(str(i), sid) for i, (sid, _) in enumerate(members)], "idx string, source_id string")
        # One row per source: bounded by the registry, so broadcast.
        parts.append(long.join(F.broadcast(ids), "idx").select("source_id", "table_max", "at_cursor", "from_cursor", "table_rows"))
    if not parts:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)
