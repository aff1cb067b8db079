"""Window aggregates, advisories, congestion text and ingest rates."""

from __future__ import annotations

from citystream.operators import windows
from citystream.schemas import AIR_QUALITY, BUS_GPS, SMART_METERS
from citystream.sources.decode import decode_feed
from tests.conftest import iso, raw_rows


def test_ward_energy_windows(spark):
    payloads = [
        (60, {"meter_id": "M1", "ward_id": "WARD-1", "kwh_reading": 1.5, "voltage": 230, "power_factor": 0.9, "timestamp": iso(60)}),
        (899, {"meter_id": "M2", "ward_id": "WARD-1", "kwh_reading": 2.5, "voltage": 235, "power_factor": 0.8, "timestamp": iso(899.999)}),
        (900, {"meter_id": "M1", "ward_id": "WARD-1", "kwh_reading": 4, "voltage": 220, "power_factor": 0.95, "timestamp": iso(900)}),
    ]
    meters = decode_feed(raw_rows(spark, "smart_meters", payloads), SMART_METERS)
    rows = {r["window_start"]: r for r in windows.ward_energy_summary(meters).collect()}
    first = rows["2026-03-02 00:00:00"]
    assert (first["total_kwh_consumed"], round(first["avg_power_factor"], 6), first["peak_voltage"]) == (4.0, 0.85, 235.0)
    assert first["window_end"] == "2026-03-02 00:15:00" and first["date"] == "2026-03-02"
    second = rows["2026-03-02 00:15:00"]
    assert (second["total_kwh_consumed"], second["avg_power_factor"], second["peak_voltage"]) == (4.0, 0.95, 220.0)


def test_health_advisories(spark):
    payloads = [
        (120, {"sensor_id": "S", "zone": "ZONE-1", "aqi": 140, "pm25": 1.0, "timestamp": iso(120)}),
        (420, {"sensor_id": "S", "zone": "ZONE-1", "aqi": 260, "pm25": 1.0, "timestamp": iso(420)}),
        (480, {"sensor_id": "S", "zone": "ZONE-1", "aqi": None, "pm25": 1.0, "timestamp": iso(480)}),
    ]
    air = decode_feed(raw_rows(spark, "air_quality", payloads), AIR_QUALITY)
    zones = spark.createDataFrame([("ZONE-1", "North", 1000, 3), ("ZONE-1", "North", 1000, 3)], "zone_id string, zone_name string, population int, number_schools int")
    out = {r["alert_time"]: r for r in windows.health_advisories(windows.zone_rolling_aqi(air), zones).collect()}
    assert set(out) == {"2026-03-02 00:10:00", "2026-03-02 00:15:00"}
    assert out["2026-03-02 00:10:00"]["rolling_avg_aqi"] == 200.0
    assert out["2026-03-02 00:10:00"]["health_advisory_text"].startswith("WARNING")
    assert out["2026-03-02 00:15:00"]["health_advisory_text"].startswith("CRITICAL")


def test_congestion_reason_rounds_half_even(spark):
    payloads = [
        (s, {"bus_id": "B", "lat": 18.499, "lon": 73.857, "speed_kmh": v, "timestamp": iso(s)})
        for s, v in [(1, 2), (2, 2), (3, 2), (4, 3)]
    ]
    bus = decode_feed(raw_rows(spark, "bus_gps", payloads), BUS_GPS)
    out = windows.congestion_overrides(windows.cell_avg_speed(bus)).collect()
    assert len(out) == 1
    assert out[0]["zone_id"] == "ZONE-18.5-73.86"
    assert out[0]["reason"] == "Congestion detected (Avg speed: 2.2 km/h)"
    slow = [(s, {"bus_id": "B", "lat": 18.5, "lon": 73.8, "speed_kmh": 10, "timestamp": iso(s)}) for s in (1, 2)]
    assert windows.congestion_overrides(windows.cell_avg_speed(decode_feed(raw_rows(spark, "bus_gps", slow), BUS_GPS))).count() == 0


def test_ingest_throughput_running_total(spark):
    from datetime import timedelta

    from tests.conftest import T0

    times = [0.5, 1.0, 4.9, 5.0, 12.0, 3600 * 2 + 1]
    df = spark.createDataFrame([(T0 + timedelta(seconds=t),) for t in times], "arrival_time timestamp")
    out = windows.ingest_throughput(df).orderBy("interval_start").collect()
    assert [r["records"] for r in out] == [3, 1, 1, 1]
    assert [r["cumulative_records"] for r in out] == [3, 4, 5, 6]
    assert out[0]["rate_per_sec"] == 0.6
    assert abs(out[-1]["mean_rate_per_sec"] - 6 / 7205.0) < 1e-12
