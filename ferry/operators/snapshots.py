"""What changed between two snapshots of a table.

A timestamp cursor never sees a deletion, nor an update that leaves the cursor
column alone.  Comparing whole snapshots by key finds both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import to_json_text

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _whole_row(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def snapshot_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key that only one snapshot has or whose rows differ.

    Gives ``key``, ``change``, ``changed_columns`` (sorted; empty unless it is an
    update) and the rows ``before`` and ``after``, null where there is none.  Both
    snapshots have the same columns and at most one row per key; a null key is a key
    like any other.  Two nulls are equal, and null differs from any value.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"snapshots differ in columns: {sorted(set(old.columns) ^ set(new.columns))}")

    def side(rows: DataFrame, name: str) -> DataFrame:
        key = F.struct(*[F.col(f"`{k}`") for k in keys])
        return rows.select(key.alias(f"{name}_key"), _whole_row(new).alias(name))

    # Compared field by field, so that a null key meets a null key.
    same = [F.col("before_key")[k].eqNullSafe(F.col("after_key")[k]) for k in keys]
    both = side(old, "before").join(side(new, "after"), same, "full_outer")
    before, after = F.col("before"), F.col("after")
    names = sorted(set(new.columns) - set(keys))
    differing = F.filter(F.array(*[F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in names]).cast("array<string>"),
                         lambda name: name.isNotNull())
    change = F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    found = both.select(F.coalesce("after_key", "before_key").alias("key"), change.alias("change"),
                        F.when(before.isNotNull() & after.isNotNull(), differing)
                        .otherwise(F.array().cast("array<string>")).alias("changed_columns"), "before", "after")
    return found.where((F.col("change") != UPDATE) | (F.size("changed_columns") > 0))


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newer snapshot, from the older one and the changes between them."""
    touched = changes.select(*[F.col("key")[k].alias(f"touched_{i}") for i, k in enumerate(keys)])
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"touched_{i}")) for i, k in enumerate(keys)]
    left = old.join(touched, same, "left_anti")
    return left.unionByName(changes.where("after is not null").select("after.*"))


def change_message(changes: DataFrame) -> Column:
    """A change as JSON, its rows in the format of all table messages."""
    return to_json_text(F.struct(*[changes[c] for c in ("key", "change", "changed_columns", "before", "after")]))


def read_changes(messages: DataFrame, key_type: T.StructType) -> DataFrame:
    """Changes from their messages; ``before`` and ``after`` are the JSON text of the rows."""
    schema = f"key {key_type.simpleString()}, change string, changed_columns array<string>, before string, after string"
    return messages.select(F.from_json("value", schema).alias("c")).select("c.key.*", "c.change", "c.changed_columns",
                                                                         "c.before", "c.after")
