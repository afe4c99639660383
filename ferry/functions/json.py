"""JSON column functions.

Messages leave ferry as JSON text.  Rows are serialized with ``to_json``;
payloads are classified and parsed through the VARIANT type, whose parser is
strict about JSON syntax.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Row values in messages: UTC instants with microseconds and a 'Z' suffix,
# wall-clock timestamps with microseconds, null fields left out.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

ARRAY = "ARRAY"
OBJECT = "OBJECT"
NOT_A_JSON = "NOT_A_JSON"

# Appended after a payload before parsing.  A payload is exactly one JSON value
# when '[' + payload + ',"<end marker>"]' parses and the marker is element 1:
# the parser must then have consumed the whole payload as a single element.
_END_MARKER = "\\u0000ferry-end-of-payload"
_END_MARKER_TEXT = "\u0000ferry-end-of-payload"


def _allow_duplicate_keys() -> None:
    # RFC 8259 permits repeated names; the VARIANT parser rejects them unless
    # told otherwise.  The setting is read when the plan is analysed.
    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def to_json_text(col: Column) -> Column:
    """Serialize a struct column to JSON text with ferry's value formats."""
    return F.to_json(col, JSON_OPTIONS)


def rows_to_json(df: DataFrame) -> DataFrame:
    """One JSON object per row; null columns are left out."""
    return df.select(to_json_text(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("value"))


def json_string_body(col: Column) -> Column:
    """The text of a JSON string literal for ``col``, without the quotes."""
    quoted = F.to_json(F.array(col))  # ["..."]
    return F.substring(quoted, F.lit(3), F.length(quoted) - F.lit(4))


def single_value(col: Column) -> Column:
    """The payload as a VARIANT when it is exactly one valid JSON value, else null."""
    _allow_duplicate_keys()
    wrapped = F.concat(F.lit("["), col, F.lit(f',"{_END_MARKER}"]'))
    parsed = F.try_parse_json(wrapped)
    whole = F.try_variant_get(parsed, "$[1]", "string") == F.lit(_END_MARKER_TEXT)
    return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))


# Strict syntax, and no limit on the size of numbers, texts or nesting.
ANY_SIZE = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNestingDepth": "2147483647",
           "maxNumLen": "2147483647", "maxStringLen": "2147483647", "mode": "PERMISSIVE"}


def is_one_json_value(col: Column) -> Column:
    """Whether a text is exactly one valid JSON value, whatever its size.

    The text is put before a closing field, once as a value and once as the only
    element of an array.  The parser skips it without building it, and finds the
    field both times only if the text is one whole value.
    """
    def closed(before: str, after: str) -> Column:
        text = F.concat(F.lit('{"p":' + before), col, F.lit(after + ',"END":1}'))
        return F.coalesce(F.from_json(text, "END int", ANY_SIZE)["END"] == 1, F.lit(False))

    return closed("", "") & closed("[", "]")


def payload_label(col: Column) -> Column:
    """'ARRAY', 'OBJECT' or 'NOT_A_JSON' for a text payload.

    Only one complete JSON array or object, with JSON white space around it,
    is labelled as such; null, blank text, scalars, truncated text and text
    followed by anything else are NOT_A_JSON.
    """
    first = F.substring(F.regexp_replace(col, r"^[ \t\n\r]+", ""), 1, 1)
    valid = is_one_json_value(col)
    return (F.when(valid & (first == "["), F.lit(ARRAY))
             .when(valid & (first == "{"), F.lit(OBJECT))
             .otherwise(F.lit(NOT_A_JSON)))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def typed_field(v: Column, path: str, kind: str) -> Column:
    """Field ``path`` of VARIANT ``v`` when it has JSON type ``kind``, else null.

    kind is 'string', 'boolean', 'bigint', 'int' or 'object'.  Values of another
    JSON type give null rather than being converted.
    """
    field = F.try_variant_get(v, path, "variant")
    t = variant_type(field)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(field, "$", "string"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(field, "$", "boolean"))
    if kind in ("bigint", "int"):
        integral = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        return F.when(integral, F.try_variant_get(field, "$", kind))
    if kind == "object":
        return F.when(t.startswith("OBJECT"), field)
    raise ValueError(f"unknown JSON kind {kind!r}")


def parse_object(col: Column) -> Column:
    """The VARIANT of a JSON object text, null for anything else."""
    v = single_value(col)
    return F.when(variant_type(v).startswith("OBJECT"), v)
