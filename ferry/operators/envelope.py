"""Message envelopes.

Table rows travel as JSON objects with the row nested under ``event`` (single
shape) or inside a one-element array under the dataset's extraction key
(batch shape), plus a message id, the dataset id, the ingestion time and a
lineage block.  Topic payloads are spliced into the envelope as raw text, so
their bytes are never re-serialized.  Every envelope is built in a single
projection: source columns stay nested and can never replace an envelope field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.ids import random_id
from ferry.functions.json import ARRAY, json_string_body, payload_label, to_json_text
from ferry.functions.timefmt import epoch_millis, epoch_seconds
from ferry.operators.registry import DEFAULT_META_FIELD

CONNECTOR_VERSION = "1.0.0"


class EnvelopeError(ValueError):
    """A dataset's configuration cannot produce an envelope."""


def _row(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def envelope_single(df: DataFrame) -> DataFrame:
    """Nest each row under ``event`` and add a random message ``id``."""
    return df.select(_row(df).alias("event"), random_id().alias("id"))


def envelope_batch(df: DataFrame, extraction_key: str, dedup_key: str) -> DataFrame:
    """Put each row in a one-element array named ``extraction_key`` and add a
    random id named ``dedup_key``."""
    return df.select(F.array(_row(df)).alias(extraction_key), random_id().alias(dedup_key))


def envelope_stamp(df: DataFrame, dataset_id: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the dataset id and the ingestion time in whole epoch seconds."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns],
                     F.lit(dataset_id).alias("dataset"), epoch_seconds(now).alias("syncts"))


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def lineage_meta(source_id: str, table_name: str, now: dt.datetime | None = None,
                 connector_version: str = CONNECTOR_VERSION, connector_type: str = "jdbc") -> Column:
    """Lineage of a table row: origin, connector version and a trace id."""
    ms = epoch_millis(now)
    meta = F.struct(F.lit(source_id).alias("id"), F.lit(connector_type).alias("connector_type"),
                    F.lit(connector_version).alias("version"), F.lit(table_name).alias("entry_source"))
    return F.struct(
        _empty_map().alias("timespans"),
        _empty_map().alias("error"),
        F.struct(meta.alias("meta"), random_id().alias("trace_id")).alias("source"),
        ms.alias("processingStartTime"),
        ms.alias("syncts"),
        _empty_map().alias("flags"),
    )


def check_batch_keys(extraction_key: str | None, dedup_key: str | None,
                     meta_field: str = DEFAULT_META_FIELD) -> None:
    """Raise EnvelopeError when batch envelope keys are missing or clash."""
    fixed = {"dataset", "syncts", meta_field.lower()}
    ek, dk = (extraction_key or ""), (dedup_key or "")
    if ek.lower() in fixed or dk.lower() in fixed or ek.lower() == dk.lower():
        raise EnvelopeError("clashing key")
    if not ek or not dk:
        raise EnvelopeError("missing key")


def table_message(df: DataFrame, *, dataset_id: str, source_id: str, table_name: str,
                  has_extraction_config: bool, is_batch_event: bool | None,
                  extraction_key: str | None = None, dedup_key: str | None = None,
                  now: dt.datetime | None = None, connector_version: str = CONNECTOR_VERSION,
                  meta_field: str = DEFAULT_META_FIELD, message_id: Column | None = None,
                  syncts_unit: str = "seconds") -> Column:
    """The JSON message of each row of ``df`` in its dataset's shape.

    ``message_id`` replaces the random id, for example with a stable id so
    that consumers can drop replays.  ``syncts`` is in epoch seconds unless
    ``syncts_unit`` is 'millis'.
    """
    if not has_extraction_config:
        raise EnvelopeError("missing extraction config")
    mid = random_id() if message_id is None else message_id
    row = _row(df)
    if is_batch_event:
        check_batch_keys(extraction_key, dedup_key, meta_field)
        body = [F.array(row).alias(extraction_key), mid.alias(dedup_key)]
    else:
        body = [row.alias("event"), mid.alias("id")]
    if syncts_unit not in ("seconds", "millis"):
        raise ValueError(f"syncts unit must be 'seconds' or 'millis', got {syncts_unit!r}")
    syncts = epoch_seconds(now) if syncts_unit == "seconds" else epoch_millis(now)
    envelope = F.struct(*body, F.lit(dataset_id).alias("dataset"), syncts.alias("syncts"),
                        lineage_meta(source_id, table_name, now, connector_version).alias(meta_field))
    return to_json_text(envelope)


def shape_of(is_batch_event: bool | None) -> str:
    return "batch" if is_batch_event else "single"


def wrap_head(dataset_id: Column) -> Column:
    """The envelope text before the ingestion time: '{"dataset":"<id>","syncts":'."""
    return F.concat(F.lit('{"dataset":"'), json_string_body(dataset_id), F.lit('","syncts":'))


def payload_wrap(payload: Column, dataset_id: str | Column, syncts_ms: Column,
                 label: Column | None = None, head: Column | None = None) -> Column:
    """Splice a raw payload into its dataset envelope.

    Arrays go under ``events`` and anything else under ``event``, byte for
    byte, malformed text included; a null payload is written as ``null``.
    ``head`` may carry a precomputed ``wrap_head`` of the dataset id.
    """
    if head is None:
        ds = F.lit(dataset_id) if isinstance(dataset_id, str) else dataset_id
        head = wrap_head(ds)
    label = payload_label(payload) if label is None else label
    key = F.when(label == ARRAY, F.lit(',"events":')).otherwise(F.lit(',"event":'))
    return F.concat(head, syncts_ms.cast("string"), key, F.coalesce(payload, F.lit("null")), F.lit("}"))
