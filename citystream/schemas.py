"""Declared payload schemas of the four telemetry feeds.

Each payload field is declared with the JSON type it must have.  A value of any
other JSON type reads as null; nothing is inferred from the data.

Kinds:

* ``string``: a JSON string, kept exactly as sent (no trimming or case change).
* ``number``: any JSON number, as DOUBLE.
* ``int``: a JSON integer (no fraction or exponent) that fits in INT.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """One telemetry feed: its topic, table, entity field and payload fields."""

    name: str
    table: str
    entity: str
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]


BUS_GPS = Feed(
    name="bus_gps",
    table="bus_gps_raw",
    entity="bus_id",
    fields=(
        ("bus_id", "string"),
        ("route_id", "string"),
        ("lat", "number"),
        ("lon", "number"),
        ("speed_kmh", "int"),
        ("occupancy_pct", "int"),
    ),
)

TRAFFIC_SIGNALS = Feed(
    name="traffic_signals",
    table="traffic_signals_raw",
    entity="junction_id",
    fields=(
        ("junction_id", "string"),
        ("zone", "string"),
        ("vehicle_count", "int"),
        ("avg_wait_sec", "int"),
        ("signal_phase", "string"),
    ),
)

AIR_QUALITY = Feed(
    name="air_quality",
    table="air_quality_raw",
    entity="sensor_id",
    fields=(
        ("sensor_id", "string"),
        ("zone", "string"),
        ("pm25", "number"),
        ("pm10", "number"),
        ("no2", "number"),
        ("aqi", "number"),
    ),
)

SMART_METERS = Feed(
    name="smart_meters",
    table="smart_meters_raw",
    entity="meter_id",
    fields=(
        ("meter_id", "string"),
        ("ward_id", "string"),
        ("kwh_reading", "number"),
        ("voltage", "number"),
        ("power_factor", "number"),
    ),
)

# Captures of their own, not part of the live subscription: signal phases every few
# seconds, and a denser network of air sensors.
SIGNAL_PHASES = Feed("signal_phases", "signal_phases_raw", "junction_id", (("junction_id", "string"), ("signal_phase", "string")))
AIR_NETWORK = Feed("air_network", "air_network_raw", "sensor_id", AIR_QUALITY.fields)

FEEDS = {feed.name: feed for feed in (BUS_GPS, TRAFFIC_SIGNALS, AIR_QUALITY, SMART_METERS)}

ZONE_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("population", T.IntegerType()),
        T.StructField("number_schools", T.IntegerType()),
    ]
)

ROUTE_SCHEDULE_COLUMNS = ["route_id", "route_name", "scheduled_arrival_time", "terminal", "updated_at"]
ROUTE_SCHEDULE_SCHEMA = "route_id string, route_name string, scheduled_arrival_time string, terminal string, updated_at timestamp"
