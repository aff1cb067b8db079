"""Answers must not depend on tuning knobs: scan chunk lengths and proximity cells."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citystream.operators import detect
from citystream.schemas import BUS_GPS, TRAFFIC_SIGNALS
from citystream.sources.decode import decode_feed
from tests.conftest import iso, raw_rows

readings = st.lists(
    st.tuples(st.sampled_from(["J1", "J2"]), st.integers(0, 3000), st.sampled_from([None, 100, 180, 181, 250])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(readings)
def test_streaks_do_not_depend_on_chunk_length(spark, rows):
    payloads = []
    for junction, second, wait in rows:
        payload = {"junction_id": junction, "timestamp": iso(second)}
        if wait is not None:
            payload["avg_wait_sec"] = wait
        payloads.append((float(second), payload))
    signals = decode_feed(raw_rows(spark, "traffic_signals", payloads), TRAFFIC_SIGNALS)
    results = [
        sorted((r["offset"], r["streak"]) for r in detect.wait_streaks(signals, chunk_seconds=c).collect())
        for c in (1, 37, 3600)
    ]
    assert results[0] == results[1] == results[2]


reports = st.lists(
    st.tuples(st.integers(0, 600), st.sampled_from(["A", "B", "C", "D"]), st.floats(0, 0.004), st.floats(0, 0.004)),
    min_size=2,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(reports)
def test_partners_do_not_depend_on_cells(spark, rows):
    payloads = [
        (float(s), {"bus_id": b, "route_id": "R", "lat": 18.5 + dl, "lon": 73.8 + dn, "timestamp": iso(s)})
        for s, b, dl, dn in rows
    ]
    bus = decode_feed(raw_rows(spark, "bus_gps", payloads), BUS_GPS)
    results = [
        sorted((r["offset"], r["partner_bus_id"]) for r in detect.nearby_bus_matches(bus, cell_deg=c, bucket_s=b).collect())
        for c, b in ((0.0005, 10), (0.01, 120), (1.0, 3600))
    ]
    assert results[0] == results[1] == results[2]
