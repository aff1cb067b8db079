"""Decoding of raw message-log records into typed telemetry rows.

A record's value is well formed when it is valid UTF-8 holding exactly one
strict JSON object: double-quoted names and strings, no ``NaN``, nothing after
the object.  Spark's JSON-to-VARIANT parser is strict about the grammar but stops
after the first value, so the text is parsed as the first element of an array whose
second is a seal made from the text: whatever follows the object keeps the seal from
its place, even text that closes the array itself.

Typed fields follow the declared schema (:mod:`citystream.schemas`): a field of
the wrong JSON type reads as null.  The VARIANT keeps the JSON number kinds apart
(``1`` is BIGINT, ``1.0`` a DECIMAL, ``1e2`` a DOUBLE), which is what tells a JSON
integer from other numbers.

Everything is a column expression, so decoding works the same on a batch table
and on a streaming source with the message-log columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions.columns import parse_event_time
from citystream.schemas import Feed

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPES = _INT_TYPES + ("DOUBLE", "FLOAT")

# The whole payload in an array with its seal (see the module docstring).
_WRAPPED, _SEAL = "__payload", "__seal"


def payload_text() -> Column:
    """The value as text, each invalid UTF-8 byte replaced by U+FFFD; null stays null."""
    return F.call_function("make_valid_utf8", F.col("value").cast("string"))


def typed_field(obj: Column, path: str, kind: str) -> Column:
    """One field of a payload object with its declared JSON type, else null."""
    raw = F.call_function("variant_get", obj, F.lit(f"$.{path}"))
    json_type = F.call_function("schema_of_variant", raw)
    if kind == "string":
        ok = json_type == F.lit("STRING")
        target = "string"
    elif kind == "number":
        ok = json_type.isin(*_NUMBER_TYPES) | json_type.startswith("DECIMAL")
        target = "double"
    elif kind == "int":
        ok = json_type.isin(*_INT_TYPES)
        target = "int"
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return F.when(ok, F.call_function("try_variant_get", obj, F.lit(f"$.{path}"), F.lit(target)))


def payload_object(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``__obj``: the payload object as a VARIANT, null when malformed.

    Two projections: the first parses the wrapped text once, the second checks
    that the seal follows the object.  The optimizer does not merge them, as that
    would repeat the parse.
    """
    text = F.col("value").cast("string")
    text_ok = (
        F.col("value").isNotNull()
        & F.coalesce(F.call_function("is_valid_utf8", F.col("value")), F.lit(False))
        & text.rlike(r"^[ \t\r\n]*\{")
    )
    seal = F.hex(F.xxhash64("value"))
    parsed = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    staged = raw.select(*keep, F.when(text_ok, parsed).alias(_WRAPPED), seal.alias(_SEAL))
    second = F.call_function("try_variant_get", F.col(_WRAPPED), F.lit("$[1]"), F.lit("string"))
    obj = F.when(second == F.col(_SEAL), F.call_function("variant_get", F.col(_WRAPPED), F.lit("$[0]")))
    return staged.select(*keep, obj.alias("__obj"))


def parse_records(raw: DataFrame, feed: Feed, extra: tuple[tuple[str, str, str], ...] = ()) -> DataFrame:
    """Every raw record with ``well_formed`` and the typed payload fields.

    Fields are null on malformed records.  ``extra`` adds more fields as
    ``(column, json_field, kind)``.  Output columns: topic, key, value, partition,
    offset, arrival_time, well_formed, the feed's fields, extras, event_text,
    event_time.  Malformed records keep their original bytes in ``value``.

    The payload is parsed once per record.  The typed fields are built as one
    struct in a code-generated projection and unpacked by an ``inline`` of a
    one-element array: the optimizer cannot push a filter on a decoded field
    below that generator, so a later ``where`` never inlines (and repeats) the
    JSON parse.
    """
    base = ["topic", "key", "value", "partition", "offset", "arrival_time"]
    staged = payload_object(raw.withColumnRenamed("timestamp", "arrival_time"), base)
    obj = F.col("__obj")
    decoded = F.struct(
        obj.isNotNull().alias("well_formed"),
        *[typed_field(obj, name, kind).alias(name) for name, kind in feed.fields],
        *[typed_field(obj, path, kind).alias(name) for name, path, kind in extra],
        typed_field(obj, "timestamp", "string").alias("event_text"),
    )
    unpacked = staged.select(*base, decoded.alias("__decoded")).select(*base, F.inline(F.array("__decoded")))
    return unpacked.withColumn("event_time", parse_event_time("event_text"))


def decode_feed(raw: DataFrame, feed: Feed, extra: tuple[tuple[str, str, str], ...] = ()) -> DataFrame:
    """The well-formed records of one feed as typed rows.

    Columns: partition, offset, arrival_time, the feed's fields, any extras,
    event_text, event_time.  Copies are not removed here (see
    :func:`distinct_records`), so the function also serves streams.
    """
    cols = ["partition", "offset", "arrival_time", *feed.columns, *[e[0] for e in extra], "event_text", "event_time"]
    return parse_records(raw, feed, extra).where("well_formed").select(*cols)


def distinct_records(df: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per record key.

    Copies of a record are byte-identical, and every column here is computed
    from the record alone, so rows sharing the record key are whole-row equal and
    a whole-row ``distinct`` is the same as keeping one row per key.  It runs as a
    hash aggregate with no buffers: map-side partial aggregation drops local
    copies, and the exchange hashes rows that are unique per record, so it
    spreads evenly however skewed the payload keys are.  Apply it after
    narrowing the columns so that only the needed fields cross the shuffle.
    ``keys`` must be among the columns.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.distinct()
