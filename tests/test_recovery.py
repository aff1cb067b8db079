"""Dead letters and schedule versions against plain versions of the rules."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from citystream.plans import batch
from citystream.schemas import AIR_QUALITY, BUS_GPS
from tests.conftest import raw_rows


def number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def one_object(text: str):
    def refuse(_):
        raise ValueError("not strict JSON")

    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def plainly_mended(topic: str, value: bytes | None, reason: str) -> tuple:
    """(repair, payload) by going through the record in Python; (None, None) when it can't be mended."""
    try:
        text = (value or b"").decode()
    except UnicodeDecodeError:
        return None, None
    repair = []
    if reason == "INVALID_JSON_FORMAT":
        text = text.replace("'", '"').replace("None", "null")
        repair.append("QUOTES")
    payload = one_object(text)
    if payload is None:
        return None, None
    if topic == "air_quality":
        aqi, pm25 = payload.get("aqi"), payload.get("pm25")
        return ("+".join(repair), payload) if number(aqi) and number(pm25) and 0 <= aqi <= 500 else (None, None)

    def inside(lat, lon) -> bool:
        return number(lat) and number(lon) and 18 <= lat <= 19 and 73 <= lon <= 74

    lat, lon = payload.get("lat"), payload.get("lon")
    if not inside(lat, lon):
        if not inside(lon, lat):
            return None, None
        repair.append("COORDINATES")
        payload |= {"lat": lon, "lon": lat}
    return "+".join(repair), payload


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovery_equals_a_plain_version(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    values = {}
    for feed in (AIR_QUALITY, BUS_GPS):
        for r in spark.read.parquet(f"{data_dir}/{feed.table}.parquet").select("topic", "partition", "offset", "value").collect():
            values[r.topic, r.partition, r.offset] = r.value
    letters = {tuple(r)[1:5] for r in batch.dead_letter_router(spark, data_dir).collect()}
    rows = batch.dead_letter_recovery(spark, data_dir).collect()
    assert {tuple(r)[:4] for r in rows} == letters and len(rows) == len(letters)
    for r in rows:
        value = values[r.original_topic, r.partition, r.offset]
        repair, payload = plainly_mended(r.original_topic, None if value is None else bytes(value), r.error_reason)
        assert (r.recovered, r.repair) == (repair is not None, repair), value
        assert (r.repaired_payload and json.loads(r.repaired_payload)) == payload
    assert scale == "odd" or {r.repair for r in rows} >= {None, "QUOTES", "COORDINATES"}


def test_made_up_letters_that_need_both_repairs(spark, tmp_path):
    # made-up payloads: printed dicts, exchanged coordinates, nested fields, text that only looks like a repair
    bus = [
        b"{'bus_id': 'B', 'lat': 73.5, 'lon': 18.5, 'driver': None, 'diag': {'codes': [1, 2.50]}}",
        b'{"bus_id": "it\'s", "lat": 73.5, "lon": 18.5, "big": 12345678901234567890, "lat2": null}',
        b"{'bus_id': 'B', 'lat': 73.5}", b"{'bus_id': \"B's\", 'lat': 18.5, 'lon': 73.5}", b"['lat', 'lon']", b"", None, b"\xff{'lat': 18.5, 'lon': 73.5}",
    ]
    air = [b"{'aqi': 40, 'pm25': 3.5}", b"{'aqi': 501, 'pm25': 3.5}", b"{'aqi': 40, 'pm25': None}", b'{"aqi": -1, "pm25": 2}']
    for feed, own in ((BUS_GPS, bus), (AIR_QUALITY, air)):
        raw_rows(spark, feed.name, own).write.parquet(str(tmp_path / f"{feed.table}.parquet"))
    got = {(r.original_topic, r.offset - 1000): (r.repair, r.repaired_payload and json.loads(r.repaired_payload)) for r in batch.dead_letter_recovery(spark, str(tmp_path)).collect()}
    reasons = {(r.original_topic, r.offset - 1000): r.error_reason for r in batch.dead_letter_router(spark, str(tmp_path)).collect()}
    assert got == {(t, i): plainly_mended(t, own[i], reasons[t, i]) for t, own in (("bus_gps", bus), ("air_quality", air)) for i in range(len(own))}
    assert [got["bus_gps", i][0] for i in range(3)] == ["QUOTES+COORDINATES", "COORDINATES", None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schedule_in_force_equals_a_plain_version(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    versions = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/route_schedule.parquet").collect():
        entry = (r.route_name, r.scheduled_arrival_time, r.terminal)
        versions[r.route_id].append((r.updated_at, tuple((v is not None, v or "") for v in entry), entry))
    expected = {}
    for r in batch.bus_gps_decoded(spark, data_dir).collect():
        past = [v for v in versions[r.route_id] if r.route_id is not None and v[0] <= r.arrival_time]
        if past:
            at, _, entry = max(past, key=lambda v: v[:2])
            expected[r.partition, r.offset] = (r.bus_id, r.route_id, r.arrival_time, *entry, at)
    rows = batch.live_schedule_enrichment(spark, data_dir).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pollutant_correlation_equals_numpy(spark, data_root, scale):
    import numpy as np

    from citystream.plans.feeds import distinct_decoded
    from citystream.schemas import AIR_NETWORK

    def correlation(a, b) -> float | None:
        return float(np.corrcoef(a, b)[0, 1]) if len({*a}) > 1 and len({*b}) > 1 else None

    zones = defaultdict(list)
    for r in distinct_decoded(spark, f"{data_root}/{scale}", AIR_NETWORK).collect():
        if None not in (r.sensor_id, r.zone, r.pm25, r.pm10, r.no2, r.aqi, r.event_time) and 0 <= r.aqi <= 500:
            zones[r.zone, r.event_time.date()].append(r)
    rows = {(r.zone, r.day): r for r in batch.zone_pollutant_correlation(spark, f"{data_root}/{scale}").collect()}
    assert rows.keys() == zones.keys()
    for key, own in zones.items():
        hours, sensors = defaultdict(list), defaultdict(list)
        for r in own:
            hours[r.event_time.hour].append(r.pm25)
            sensors[r.sensor_id].append(r)
        fits = {s: correlation([r.pm25 for r in x], [np.mean(hours[r.event_time.hour]) for r in x]) for s, x in sensors.items()}
        assert (rows[key].readings, rows[key].sensors) == (len(own), len(sensors))
        assert rows[key].disagreeing_sensors == sorted(s for s, c in fits.items() if c is not None and c < 0.5)
        for a, b in (("pm25", "pm10"), ("pm25", "no2"), ("pm10", "no2")):
            assert rows[key][f"corr_{a}_{b}"] == pytest.approx(correlation([r[a] for r in own], [r[b] for r in own]), abs=1e-9)
