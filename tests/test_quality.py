"""Validation boundaries, dead letters and de-duplication laws."""

from __future__ import annotations

from citystream.operators import quality
from citystream.schemas import AIR_QUALITY, BUS_GPS
from citystream.sources.decode import decode_feed, parse_records
from tests.conftest import raw_rows


def test_aqi_range_and_null_metrics(spark):
    payloads = [{"sensor_id": "S", "aqi": a, "pm25": 1.0} for a in (-1, 0, 500, 501, 500.5)]
    payloads.append({"sensor_id": "S", "aqi": 600, "pm25": None})
    air = decode_feed(raw_rows(spark, "air_quality", payloads), AIR_QUALITY)
    bad = {r["aqi"] for r in quality.aqi_out_of_range(air).collect()}
    assert bad == {-1.0, 501.0, 500.5}
    nulls = quality.null_metric_records(air).collect()
    assert [r["aqi"] for r in nulls] == [600.0]
    assert quality.valid_air_quality(air).count() == 2


def test_geofence_bounds(spark):
    payloads = [
        {"bus_id": "B", "lat": 18, "lon": 73},
        {"bus_id": "B", "lat": 19, "lon": 74},
        {"bus_id": "B", "lat": 19.000001, "lon": 74},
        {"bus_id": "B", "lon": 73.5},
    ]
    bus = decode_feed(raw_rows(spark, "bus_gps", payloads), BUS_GPS)
    assert quality.geofence_violations(bus).count() == 2
    assert quality.valid_bus_gps(bus).count() == 2


def test_dead_letter_first_reason(spark):
    # Made-up records: one truncated payload, one null metric with a bad AQI.
    payloads = [b'{"aqi":3', {"sensor_id": "S", "aqi": 900}, {"sensor_id": "S", "aqi": 50, "pm25": 3.0}]
    parsed = parse_records(raw_rows(spark, "air_quality", payloads), AIR_QUALITY).select(
        "topic", "key", "value", "partition", "offset", "arrival_time", "well_formed", "aqi", "pm25", "event_time"
    )
    from pyspark.sql import functions as F

    parsed = parsed.withColumn("lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double"))
    letters = {r["offset"]: r for r in quality.dead_letters(parsed).collect()}
    assert letters[1000]["error_reason"] == "INVALID_JSON_FORMAT" and letters[1000]["raw_payload"] == '{"aqi":3'
    assert letters[1001]["error_reason"] == "NULL_METRIC_VALUE"
    assert 1002 not in letters
    assert quality.passing_records(parsed).count() == 1


def test_first_delivery_laws(spark):
    payloads = [
        (0.0, {"meter_id": "M", "kwh_reading": 1.0, "timestamp": "2026-03-02T00:00:00Z"}),
        (5.0, {"meter_id": "M", "kwh_reading": 1.0, "timestamp": "2026-03-02T00:00:00Z"}),
        (6.0, {"meter_id": "M", "kwh_reading": 1.0, "timestamp": "2026-03-02T00:00:30Z"}),
        (7.0, {"kwh_reading": 2.0, "timestamp": "2026-03-02T00:00:00Z"}),
    ]
    from citystream.schemas import SMART_METERS

    raw = raw_rows(spark, "smart_meters", payloads)
    raw = raw.unionByName(raw.where("offset = 1003"))
    rows = quality.first_delivery(decode_feed(raw, SMART_METERS), "meter_id").collect()
    assert sorted(r["offset"] for r in rows) == [1000, 1002, 1003]
