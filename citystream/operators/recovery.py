"""Mending dead letters.

Two faults are common enough to mend: a payload printed with single quotes and
``None`` instead of JSON, and a bus position whose latitude and longitude were
exchanged.  Whatever fails another rule afterwards is not mended at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.operators.quality import INVALID_JSON, LIMITS, Limits, air_failure_reason
from citystream.sources.decode import payload_object, typed_field

LETTER_COLUMNS = ["original_topic", "partition", "offset", "error_reason"]


def recover_dead_letters(letters: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Each dead letter with ``recovered``, ``repair`` (what was mended) and ``repaired_payload``.

    Input: :func:`citystream.operators.quality.dead_letters`.  Both last columns are
    null for a letter that stays dead.  Its key, value and arrival_time are kept.
    """
    keep = [*LETTER_COLUMNS, "key", "arrival_time", F.col("value").alias("original")]
    broken = F.col("error_reason") == INVALID_JSON
    text = F.col("value").cast("string")
    requoted = F.replace(F.replace(text, F.lit("'"), F.lit('"')), F.lit("None"), F.lit("null"))
    readable = F.coalesce(F.call_function("is_valid_utf8", F.col("value")), F.lit(False))
    mended = F.when(~broken, text).when(readable, requoted)
    parsed = payload_object(letters.select(*keep, mended.cast("binary").alias("value")), [*LETTER_COLUMNS, "key", "arrival_time", "original", "value"])

    fields = {c: typed_field(F.col("__obj"), c, "number") for c in ("aqi", "pm25", "lat", "lon")}
    rows = parsed.withColumns(fields)
    bus = F.col("original_topic") == "bus_gps"

    def inside(lat: str, lon: str):
        return bus & F.coalesce(F.col(lat).between(*limits.lat) & F.col(lon).between(*limits.lon), F.lit(False))

    exchanged = ~inside("lat", "lon") & inside("lon", "lat")
    passes = F.when(bus, inside("lat", "lon") | exchanged).otherwise(air_failure_reason(limits).isNull())
    recovered = F.col("__obj").isNotNull() & passes
    # a map keeps every other field as it is, nested ones too
    members = F.call_function("variant_get", F.col("__obj"), F.lit("$"), F.lit("map<string,variant>"))
    other = F.transform_keys(members, lambda k, _: F.when(k == "lat", F.lit("lon")).when(k == "lon", F.lit("lat")).otherwise(k))
    payload = F.when(exchanged, F.to_json(other)).otherwise(F.col("value").cast("string"))
    repair = F.concat_ws("+", F.when(broken, F.lit("QUOTES")), F.when(exchanged, F.lit("COORDINATES")))
    return rows.select(
        *LETTER_COLUMNS, "key", "arrival_time", F.col("original").alias("value"), recovered.alias("recovered"), F.when(recovered, repair).alias("repair"), F.when(recovered, payload).alias("repaired_payload")
    )
