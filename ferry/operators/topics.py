"""Operators over topic messages: classify, wrap, parse and profile payloads.

They work the same on a batch read of a message log and on a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.json import (ANY_SIZE, ARRAY, NOT_A_JSON, OBJECT, is_one_json_value, payload_label, single_value,
                                  typed_field)
from ferry.functions.timefmt import epoch_millis
from ferry.operators.envelope import payload_wrap

MAX_EVENT_BYTES = 1_048_576
BOOKING_FIELDS = ("id", "vehicleCode", "date", "dealer", "metrics")


def payload_bytes(value: Column) -> Column:
    """UTF-8 length of a payload, 0 for null."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")


def payload_classify(messages: DataFrame) -> DataFrame:
    return messages.select("topic", "partition", "offset", payload_label(F.col("value")).alias("label"))


def payload_wrap_rows(messages: DataFrame, dataset_id: str, now: dt.datetime | None) -> DataFrame:
    wrapped = payload_wrap(F.col("value"), dataset_id, epoch_millis(now))
    return messages.select("topic", "partition", "offset", wrapped.alias("wrapped"))


def json_to_rows(messages: DataFrame) -> DataFrame:
    """Typed booking records from object and array payloads.

    An object payload gives one row with a null element index; an array gives
    one row per element that is an object.  Fields that are absent, null or of
    another JSON type are null.

    Payloads too deep or long for a VARIANT are read field by field, skipping all
    others.  Only an array that also holds other elements than objects gives no rows
    if it is nested more than 1,000 deep.
    """
    staged = messages.select("topic", "partition", "offset", "value", single_value(F.col("value")).alias("_v"),
                             F.substring(F.regexp_replace(F.col("value"), r"^[ \t\n\r]+", ""), 1, 1).alias("_first"))
    v, first = F.col("_v"), F.col("_first")
    as_array = F.try_variant_get(v, "$", "array<variant>")
    record = f"struct<{', '.join(f'{name} variant' for name in BOOKING_FIELDS)}>"
    def items_of(parsed: Column) -> Column:
        return F.transform(parsed, lambda x, i: F.struct(F.when(first == "[", i).alias("i"), F.to_variant_object(x).alias("e")))

    # Reading records skips other fields however deep they are, but fails if an element is no object.
    texts = F.from_json("value", "array<string>", ANY_SIZE)
    objects_only = F.transform(texts, lambda x: F.when(F.ltrim(x).startswith("{"), F.from_json(x, record, ANY_SIZE)))
    by_field = F.coalesce(items_of(F.from_json("value", f"array<{record}>", ANY_SIZE)), items_of(objects_only))
    # Payloads that are not one JSON value give a null item list, which
    # explodes to nothing.  (A filter here would be pushed below any
    # repartition of the input and parse every payload twice.)
    items = (F.when(v.isNotNull() & (first == "{"), F.array(F.struct(F.lit(None).cast("int").alias("i"), v.alias("e"))))
              .when(v.isNotNull() & (first == "["),
                    F.transform(as_array, lambda x, i: F.struct(i.alias("i"), x.alias("e"))))
              .when(v.isNull() & first.isin("{", "[") & is_one_json_value(F.col("value")), by_field))
    exploded = staged.select("topic", "partition", "offset", F.explode(items).alias("item"))
    e = F.col("item.e")
    objects = exploded.where(F.schema_of_variant(e).startswith("OBJECT"))
    dealer = typed_field(e, "$.dealer", "object")
    metrics = typed_field(e, "$.metrics", "object")
    return objects.select(
        "topic", "partition", "offset", F.col("item.i").alias("element"),
        typed_field(e, "$.id", "string").alias("id"),
        typed_field(e, "$.vehicleCode", "string").alias("vehicle_code"),
        typed_field(e, "$.date", "string").alias("date"),
        typed_field(dealer, "$.dealerCode", "string").alias("dealer_code"),
        typed_field(dealer, "$.locationId", "string").alias("location_id"),
        typed_field(dealer, "$.email", "string").alias("email"),
        typed_field(dealer, "$.phone", "string").alias("phone"),
        typed_field(metrics, "$.bookingsTaken", "bigint").alias("bookings_taken"),
        typed_field(metrics, "$.deliveriesPromised", "bigint").alias("deliveries_promised"),
        typed_field(metrics, "$.deliveriesDone", "bigint").alias("deliveries_done"),
    )


def malformed_payload_report(messages: DataFrame) -> DataFrame:
    """Per topic: payload shapes, and how many are not JSON, null or blank."""
    label = payload_label(F.col("value"))
    v = F.col("value")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(label == OBJECT).alias("objects"),
        F.count_if(label == ARRAY).alias("arrays"),
        F.count_if(label == NOT_A_JSON).alias("not_json"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(v.isNotNull() & v.rlike(r"^\s*$")).alias("blank_values"),
    )


def topic_partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: offsets seen, redeliveries and where to resume."""
    g = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("last_timestamp"))
    return g.select("topic", "partition", "messages", "distinct_offsets",
                    (F.col("messages") - F.col("distinct_offsets")).alias("redelivered"),
                    "min_offset", "max_offset", (F.col("max_offset") + 1).alias("next_offset"), "last_timestamp")


def approx_distinct_keys(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic (relative
    standard deviation ``rsd``), with the exact message count."""
    return messages.groupBy("topic").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"),
        F.count(F.lit(1)).alias("messages"))


def failed_topic(env: str) -> str:
    return f"{env}.failed"


def oversize_messages(messages: DataFrame, max_bytes: int = MAX_EVENT_BYTES, env: str = "local") -> DataFrame:
    """Messages whose value is longer than ``max_bytes`` in UTF-8."""
    size = F.octet_length("value").cast("bigint")
    return messages.where(size > max_bytes).select(
        "topic", "partition", "offset", size.alias("bytes"), F.lit(failed_topic(env)).alias("failed_topic"))
