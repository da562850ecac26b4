"""Change-envelope parsing.

A change message's value is JSON ``{"payload": {"before", "after", "source",
"op", ...}}``. We parse it once with ``from_json`` and a declared schema per
table, which takes every value as text.

Validity: a non-null value is valid when it is one JSON document with a ``payload``
object whose ``op`` is one of r, c, u, d. Otherwise it is a reject with reason
``bad_json`` (not JSON, or more than one document) or ``bad_envelope``. A null value is a
tombstone and neither valid nor rejected. A row image that isn't an object reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.functions.coerce import coerce_double, coerce_integer
from scoreline.specs import CHANGE_TOPIC_PREFIX, TableSpec

VALID_OPS = ("r", "c", "u", "d")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Where the source's log has the event; its other fields aren't needed.
SOURCE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("ts_ms", "change_lsn", "commit_lsn", "event_serial_no")]
)


def envelope_schema(spec: TableSpec) -> T.StructType:
    wire = spec.wire_schema()
    payload = T.StructType(
        [
            T.StructField("before", wire),
            T.StructField("after", wire),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("op", T.StringType()),
        ]
    )
    return T.StructType([T.StructField("payload", payload)])


def table_of_topic(topic: Column) -> Column:
    """The table a change topic carries: its last dot-separated segment."""
    return F.substring_index(topic, ".", -1)


def change_topic(spec: TableSpec, prefix: str = CHANGE_TOPIC_PREFIX) -> str:
    return prefix + spec.name


def decode(messages: DataFrame) -> DataFrame:
    """Binary key and value as UTF-8 text."""
    return messages.withColumn("key_text", F.col("key").cast("string")).withColumn(
        "value_text", F.col("value").cast("string")
    )


def parse_envelopes(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's decoded messages; adds ``env`` and ``reject_reason``.

    ``reject_reason`` is null for valid events and for tombstones.
    """
    # Spark's parser ignores what follows a document. Inside an array, a document is followed by
    # the second element only if nothing else stands behind it.
    listed = F.concat(F.lit("["), F.col("value_text"), F.lit(",null]"))
    parsed = messages.withColumn("_documents", F.from_json(listed, T.ArrayType(envelope_schema(spec)), STRICT_JSON))
    fits = F.coalesce(F.size("_documents") == 2, F.lit(False))
    # Documents of another shape don't fit the schema; whether text is JSON at all is asked for these only.
    is_json = F.coalesce(F.size(F.try_variant_get(F.try_parse_json(listed), "$", "array<variant>")) == 2, F.lit(False))
    env = F.when(fits, F.get("_documents", F.lit(0)))
    payload_ok = F.coalesce(env.getField("payload").getField("op").isin(*VALID_OPS), F.lit(False))
    reason = (
        F.when(F.col("value").isNull() | payload_ok, F.lit(None).cast("string"))
        .when(fits | is_json, F.lit("bad_envelope"))
        .otherwise(F.lit("bad_json"))
    )
    return parsed.select(*messages.columns, env.alias("env"), reason.alias("reject_reason"))


def epoch_millis_to_timestamp(col: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp, milliseconds kept."""
    return F.timestamp_millis(col)


def typed_value(image: Column, spec: TableSpec, name: str) -> Column:
    """One value of a wire row image in its column's type; numbers may come as text, times as epoch milliseconds."""
    value, kind = image.getField(name), spec.schema[name].dataType
    if name in spec.epoch_millis_columns:
        return epoch_millis_to_timestamp(coerce_integer(value))
    if isinstance(kind, T.LongType):
        return coerce_integer(value)
    return coerce_double(value) if isinstance(kind, T.DoubleType) else value


def typed_image(image: Column, spec: TableSpec) -> Column:
    """A whole wire row image with each value in its column's type."""
    return F.when(image.isNotNull(), F.struct(*[typed_value(image, spec, name).alias(name) for name in spec.columns]))
