"""The fields that JSON events hold, and the JSON Schemas that describe them.

A field is named by its path through nested objects, as a JSON Pointer.  Arrays
are not entered.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.json import ANY_SIZE
from ferry.session import fresh_dir

FIELDS = "dataset_id string, path string, events long, types array<string>, required boolean"


def _entries(text: Column) -> Column:
    """The fields of an object's text as (name, type, text), each name once."""
    raw = F.from_json(text, "map<string,string>", ANY_SIZE)
    # The text of a string comes without its quotes, so 5 and "5" look alike there.
    parsed = F.from_json(text, "map<string,variant>", ANY_SIZE)

    def kind(value: Column, variant: Column) -> Column:
        first = F.substring(value, 1, 1)
        return (F.when(value.isNull(), "null").when(F.schema_of_variant(variant) == "STRING", "string")
                .when(first == "{", "object").when(first == "[", "array").when(first.isin("t", "f"), "boolean")
                .when(value.rlike("[.eE]"), "number").otherwise("integer"))

    fields = F.zip_with(F.map_entries(raw), F.map_values(parsed), lambda e, v: F.struct(
        e["key"].alias("name"), kind(e["value"], v).alias("type"), e["value"].alias("text")))
    names = F.map_keys(raw)
    repeated = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(repeated, F.filter(fields, lambda f, i: F.array_position(names, f["name"]) == i + 1)).otherwise(fields)


def _pointer(parent: Column, name: Column) -> Column:
    return F.concat(parent, F.lit("/"), F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))


def event_fields(events: DataFrame) -> DataFrame:
    """Every field that the events (``dataset_id``, ``event``) of a dataset hold, with the columns of ``FIELDS``.

    ``types`` are the sorted JSON types of its values; a number without fraction or
    exponent is an integer.  ``required`` says that every object that could hold the
    field does.  Of a name repeated within an object the first counts.

    Each level of nesting is one pass over the objects found on the level above,
    which are kept in the shared work folder.
    """
    spark, root = events.sparkSession, fresh_dir(events.sparkSession, "fields")
    objects, level = events.select("dataset_id", F.lit("").alias("parent"), F.col("event").alias("text")), 0
    roots = events.groupBy("dataset_id").agg(F.count("*").alias("objects")).withColumn("parent", F.lit(""))
    while True:
        found = objects.select("dataset_id", "parent", F.explode(_entries(F.col("text"))).alias("field"))
        path = f"{root}/level={level}"
        found.select("dataset_id", "parent", _pointer(F.col("parent"), F.col("field.name")).alias("path"), "field.type",
                     F.when(F.col("field.type") == "object", F.col("field.text")).alias("text")).write.parquet(path)
        written = spark.read.parquet(path).where("type = 'object'")
        if written.isEmpty():
            break
        objects, level = written.select("dataset_id", F.col("path").alias("parent"), "text"), level + 1
    counts = (spark.read.parquet(root).groupBy("dataset_id", "parent", "path", "type").agg(F.count("*").alias("n"))
              .groupBy("dataset_id", "parent", "path").agg(
                  F.sum("n").alias("events"), F.sort_array(F.collect_set("type")).alias("types"),
                  F.sum(F.when(F.col("type") == "object", F.col("n"))).alias("objects")))
    parents = roots.unionByName(counts.where("objects > 0").select("dataset_id", "objects", F.col("path").alias("parent")))
    return counts.drop("objects").join(parents, ["dataset_id", "parent"]).select(
        "dataset_id", "path", "events", "types", (F.col("events") == F.col("objects")).alias("required"))


def declared_paths(schema: str | None) -> list[str]:
    """The paths that a JSON Schema declares through nested ``properties``; none if it isn't valid JSON."""
    def refuse(constant: str):
        raise ValueError(f"not JSON: {constant}")

    try:
        left = [("", json.loads(schema or "", parse_constant=refuse))]
    except (ValueError, RecursionError):
        return []
    paths = []
    while left:
        parent, node = left.pop()
        properties = node.get("properties") if isinstance(node, dict) else None
        for name, inner in properties.items() if isinstance(properties, dict) else ():
            paths.append(f"{parent}/{name.replace('~', '~0').replace('/', '~1')}")
            left.append((paths[-1], inner))
    return paths


def schema_document(fields: list[tuple[str, list[str], bool]]) -> str:
    """The JSON Schema of objects with these fields: (path, types, required)."""
    root = {"type": "object"}
    nodes = {"": root}
    for path, types, required in sorted(fields, key=lambda f: (f[0].count("/"), f[0])):
        above, _, name = path.rpartition("/")
        name, parent = name.replace("~1", "/").replace("~0", "~"), nodes[above]
        # An integer is a number too.
        kinds = [t for t in types if t != "integer" or "number" not in types]
        nodes[path] = parent.setdefault("properties", {})[name] = {"type": kinds[0] if len(kinds) == 1 else kinds}
        if required:
            parent.setdefault("required", []).append(name)
    return json.dumps({"$schema": "https://json-schema.org/draft/2020-12/schema", **root}, ensure_ascii=False)


def schema_documents(fields: DataFrame) -> DataFrame:
    """One JSON Schema per dataset, as ``dataset_id`` and ``document``, from the result of ``event_fields``."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        document = schema_document([(r.path, list(r.types), bool(r.required)) for r in rows.itertuples()])
        return pd.DataFrame({"dataset_id": rows["dataset_id"].iloc[:1], "document": [document]})

    return fields.groupBy("dataset_id").applyInPandas(build, "dataset_id string, document string")
