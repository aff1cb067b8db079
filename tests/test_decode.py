"""Decoding: strict JSON objects, declared field types and event-time parsing."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from citystream.schemas import AIR_QUALITY, BUS_GPS, FEEDS
from citystream.sources.decode import decode_feed, parse_records
from citystream.sources.raw import read_feed
from tests.conftest import raw_rows

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def python_decode(value: bytes | None, feed):
    """A plain-Python reading of one record by the same rules, for comparison."""
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for name, kind in (*feed.fields, ("timestamp", "string")):
        x = doc.get(name)
        if kind == "string":
            out[name] = x if isinstance(x, str) else None
        elif kind == "number":
            out[name] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
        else:
            ok = isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31
            out[name] = x if ok else None
    return out


def python_time(text):
    if not isinstance(text, str) or not _ISO.fullmatch(text):
        return None
    if not (text.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", text)):
        text += "Z"
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


# Made-up payloads for the test: malformed text, wrong JSON types and odd times.
ODD_PAYLOADS = [
    b'{"sensor_id": "AQI-1", "zone": "ZONE-1", "pm25": 10.5, "aqi": 301, "timestamp": "2026-03-02T00:00:01Z"}',
    b'{"sensor_id": "AQI-1", "aqi": 301.5, "timestamp": "2026-03-02T00:00:01.123456+00:00"}',
    b'{"sensor_id": "AQI-1", "aqi": "n/a", "pm25": null, "timestamp": "2026-03-02T00:00:01"}',
    b'{"sensor_id": 7, "zone": ["ZONE-1"], "aqi": true, "timestamp": 1700000000}',
    b'{"aqi": 5, "timestamp": "02/03/2026 08:15"}',
    b'{"aqi": 5, "timestamp": "2026-02-30T00:00:00"}',
    b'{"aqi": 5, "timestamp": "2026-03-02T05:30:00+05:30"}',
    b'{"aqi": 5} trailing',
    b'{"aqi": 5}{"aqi": 6}',
    b"{'aqi': 5}",
    b'[{"aqi": 5}]',
    b"42",
    b'"text"',
    b"null",
    b"",
    None,
    b'\xff\xfe{"sensor_id": "AQI-9\xc3(',
    b'{"aqi": NaN}',
    b'{"aqi": 1, "aqi": 2}',
    b'  {"aqi": 7, "diag": "' + b"x" * 3000 + b'"}  ',
]


def test_odd_payloads_match_python_reading(spark):
    raw = raw_rows(spark, "air_quality", ODD_PAYLOADS)
    got = {r["offset"]: r for r in parse_records(raw, AIR_QUALITY).collect()}
    for i, value in enumerate(ODD_PAYLOADS):
        row = got[1000 + i]
        expected = python_decode(value, AIR_QUALITY)
        assert row["well_formed"] == (expected is not None), value
        if expected is None:
            continue
        for name, _ in AIR_QUALITY.fields:
            assert row[name] == expected[name], (value, name)
        assert row["event_text"] == expected["timestamp"]
        assert row["event_time"] == python_time(expected["timestamp"]), value


def test_fraction_and_string_aqi(spark):
    raw = raw_rows(spark, "air_quality", ODD_PAYLOADS[:3])
    rows = {r["offset"]: r for r in decode_feed(raw, AIR_QUALITY).collect()}
    assert rows[1000]["aqi"] == 301.0
    assert rows[1001]["aqi"] == 301.5
    assert rows[1002]["aqi"] is None


def test_integer_fields_reject_fractions(spark):
    payloads = [
        {"bus_id": "BUS-1", "speed_kmh": 12, "occupancy_pct": 40.0, "lat": 18, "lon": "73.8"},
    ]
    row = decode_feed(raw_rows(spark, "bus_gps", payloads), BUS_GPS).first()
    assert row["speed_kmh"] == 12
    assert row["occupancy_pct"] is None
    assert row["lat"] == 18.0
    assert row["lon"] is None


@pytest.mark.parametrize("feed_name", sorted(FEEDS))
def test_odd_tables_match_python_reading(spark, data_root, feed_name):
    feed = FEEDS[feed_name]
    folder = f"{data_root}/odd"
    got = {(r["partition"], r["offset"]): r for r in parse_records(read_feed(spark, folder, feed), feed).collect()}
    for rec in pq.read_table(f"{folder}/{feed.table}.parquet").to_pylist():
        row = got[(rec["partition"], rec["offset"])]
        expected = python_decode(rec["value"], feed)
        assert row["well_formed"] == (expected is not None)
        if expected is not None:
            for name, _ in feed.fields:
                assert row[name] == expected[name]
            assert row["event_time"] == python_time(expected["timestamp"])
