"""Validation, dead letters and de-duplication.

Validation applies to air quality and bus GPS.  Every failing record is routed
with the first reason that applies: malformed payload, then a missing metric or
an out-of-range AQI (air), or impossible coordinates (bus).  The passing records
form the valid streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.sources.decode import payload_text

INVALID_JSON = "INVALID_JSON_FORMAT"
NULL_METRIC = "NULL_METRIC_VALUE"
OUT_OF_RANGE_AQI = "OUT_OF_RANGE_AQI"
IMPOSSIBLE_GEO = "IMPOSSIBLE_GEO_COORDINATES"

# Service-area box (degrees, inclusive) and the physical AQI range (inclusive).
LAT_RANGE = (18.0, 19.0)
LON_RANGE = (73.0, 74.0)
AQI_RANGE = (0.0, 500.0)


@dataclass(frozen=True)
class Limits:
    """What validation lets through: AQI values and positions within these bounds, themselves included."""

    aqi: tuple[float, float] = AQI_RANGE
    lat: tuple[float, float] = LAT_RANGE
    lon: tuple[float, float] = LON_RANGE


LIMITS = Limits()


def missing_metric() -> Column:
    """AQI or PM2.5 absent, null or non-numeric (PM10 and NO2 are not checked)."""
    return F.col("aqi").isNull() | F.col("pm25").isNull()


def aqi_outside(lo: float = AQI_RANGE[0], hi: float = AQI_RANGE[1]) -> Column:
    return (F.col("aqi") < F.lit(lo)) | (F.col("aqi") > F.lit(hi))


def outside_service_area(lat: tuple[float, float] = LAT_RANGE, lon: tuple[float, float] = LON_RANGE) -> Column:
    """Outside the inclusive box; a missing coordinate counts as 0 and so fails."""
    la = F.coalesce(F.col("lat"), F.lit(0.0))
    lo = F.coalesce(F.col("lon"), F.lit(0.0))
    return ~(la.between(lat[0], lat[1]) & lo.between(lon[0], lon[1]))


def air_failure_reason(limits: Limits = LIMITS) -> Column:
    """First failing rule of a decoded air reading, or null when it passes."""
    return F.when(missing_metric(), F.lit(NULL_METRIC)).when(aqi_outside(*limits.aqi), F.lit(OUT_OF_RANGE_AQI))


def bus_failure_reason(limits: Limits = LIMITS) -> Column:
    """The failing rule of a decoded bus report, or null when it passes."""
    return F.when(outside_service_area(limits.lat, limits.lon), F.lit(IMPOSSIBLE_GEO))


def invalid_json_records(parsed: DataFrame) -> DataFrame:
    """Records whose payload is not one well-formed JSON object.

    Input: :func:`citystream.sources.decode.parse_records` output of any feeds.
    """
    return parsed.where(~F.col("well_formed")).select(
        "topic",
        "partition",
        "offset",
        "arrival_time",
        F.lit(INVALID_JSON).alias("error_reason"),
        payload_text().alias("raw_payload"),
    )


def null_metric_records(air: DataFrame) -> DataFrame:
    return air.where(missing_metric()).select(
        "partition", "offset", "sensor_id", "zone", "aqi", "pm25", "event_time", F.lit(NULL_METRIC).alias("error_reason")
    )


def aqi_out_of_range(air: DataFrame) -> DataFrame:
    return air.where(~missing_metric() & aqi_outside()).select(
        "partition", "offset", "sensor_id", "zone", "aqi", "event_time", F.lit(OUT_OF_RANGE_AQI).alias("error_reason")
    )


def geofence_violations(bus: DataFrame) -> DataFrame:
    return bus.where(outside_service_area()).select(
        "partition", "offset", "bus_id", "route_id", "lat", "lon", "event_time", F.lit(IMPOSSIBLE_GEO).alias("error_reason")
    )


def valid_air_quality(air: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Air readings with both metrics present and AQI in range."""
    return air.where(~missing_metric() & ~aqi_outside(*limits.aqi))


def valid_bus_gps(bus: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Bus positions inside the service area."""
    return bus.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~outside_service_area(limits.lat, limits.lon))


def sensor_faults(air: DataFrame) -> DataFrame:
    """Readings without an AQI value; the readings themselves flow on unchanged."""
    all_null = F.col("pm25").isNull() & F.col("pm10").isNull() & F.col("no2").isNull() & F.col("aqi").isNull()
    return air.where(F.col("aqi").isNull()).select(
        "partition", "offset", "sensor_id", "zone", "event_time", all_null.alias("all_null")
    )


def dead_letters(parsed: DataFrame, clock: Column | None = None, limits: Limits = LIMITS) -> DataFrame:
    """Dead-letter envelopes for parsed air and bus records that fail validation.

    Input: :func:`citystream.sources.decode.parse_records` rows of the air and bus
    feeds (they may be unioned; the topic selects the rules).  Output: failed_at,
    original_topic, partition, offset, error_reason, raw_payload, plus the
    record's key, value and arrival_time for reporting and repair.
    """
    air_topic = F.col("topic") == F.lit("air_quality")
    bus_topic = F.col("topic") == F.lit("bus_gps")
    reason = (
        F.when(~F.col("well_formed"), F.lit(INVALID_JSON))
        .when(air_topic, air_failure_reason(limits))
        .when(bus_topic, bus_failure_reason(limits))
    )
    return (
        parsed.withColumn("error_reason", reason)
        .where(F.col("error_reason").isNotNull())
        .select(
            (clock if clock is not None else F.current_timestamp()).alias("failed_at"),
            F.col("topic").alias("original_topic"),
            "partition",
            "offset",
            "error_reason",
            payload_text().alias("raw_payload"),
            "key",
            "value",
            "arrival_time",
        )
    )


def passing_records(parsed: DataFrame) -> DataFrame:
    """The complement of :func:`dead_letters`: well-formed records that pass."""
    air_topic = F.col("topic") == F.lit("air_quality")
    bus_topic = F.col("topic") == F.lit("bus_gps")
    fails = (air_topic & (missing_metric() | aqi_outside())) | (bus_topic & outside_service_area())
    return parsed.where(F.col("well_formed") & ~F.coalesce(fails, F.lit(False)))


def dlq_daily_summary(letters: DataFrame) -> DataFrame:
    """Dead letters per source topic, arrival day and reason, with distinct record keys."""
    return letters.groupBy(
        "original_topic", F.to_date("arrival_time").alias("arrival_date"), "error_reason"
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("distinct_keys"))


def first_delivery(df: DataFrame, entity: str, when: str = "event_time") -> DataFrame:
    """One row per reading (entity, event time): its earliest delivery.

    The earliest is the smallest (arrival_time, partition, offset).  Records
    without an entity or a time cannot be matched to a reading and are all kept,
    one row per record.  A single aggregate does both: keyed rows group by
    reading, unkeyed rows by their record key, so exact copies collapse too.
    Partial aggregation runs before the shuffle, and readings are small groups.
    """
    keyed = F.col(entity).isNotNull() & F.col(when).isNotNull()
    cols = df.columns
    rest = [c for c in cols if c not in ("arrival_time", "partition", "offset")]
    winner = F.min(F.struct("arrival_time", "partition", "offset", *rest)).alias("__w")
    grouped = df.groupBy(
        F.when(keyed, F.col(entity)).alias("__e"),
        F.when(keyed, F.col(when)).alias("__t"),
        F.when(~keyed, F.col("partition")).alias("__p"),
        F.when(~keyed, F.col("offset")).alias("__o"),
    ).agg(winner)
    return grouped.select(*[F.col(f"__w.{c}").alias(c) for c in cols])
