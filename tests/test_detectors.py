"""Gridlock streaks, nearby buses and bus bunching: hand-worked cases and brute force."""

from __future__ import annotations

import math
import random
from datetime import timedelta

from pyspark.sql import functions as F

from citystream.functions.columns import haversine_m
from citystream.operators import detect
from citystream.operators.sequence import run_scan
from citystream.schemas import BUS_GPS, TRAFFIC_SIGNALS
from citystream.sources.decode import decode_feed
from tests.conftest import T0, iso, raw_rows


def signals(spark, waits):
    payloads = []
    for i, w in enumerate(waits):
        p = {"junction_id": "JCT-1", "zone": "ZONE-1", "signal_phase": "RED", "timestamp": iso(i * 30)}
        if w is not None:
            p["avg_wait_sec"] = w
        payloads.append((i * 30.0, p))
    return decode_feed(raw_rows(spark, "traffic_signals", payloads), TRAFFIC_SIGNALS)


def test_gridlock_example(spark):
    waits = [181, 181, 181, 200, 180, 181, None, 181, 181, 181]
    streaks = detect.wait_streaks(signals(spark, waits), chunk_seconds=60)
    ordered = [r["streak"] for r in streaks.orderBy("event_time").collect()]
    assert ordered == [1, 2, 3, 4, 0, 1, 0, 1, 2, 3]
    incidents = detect.gridlock_incidents(streaks).collect()
    counts = sorted(int(r["details"].split(" for ")[1].split()[0]) for r in incidents)
    assert counts == [3, 3, 4]
    assert all(r["incident_type"] == "TRAFFIC_GRIDLOCK" and r["entity_id"] == "JCT-1" for r in incidents)


def test_run_scan_matches_sequential_walk(spark):
    rng = random.Random(3)
    rows = []
    for key in ["a", "b", "c"]:
        t = 0
        for i in range(400):
            t += rng.choice([1, 5, 30, 200])
            rows.append((key, t, i, rng.random() < 0.3))
    df = spark.createDataFrame(rows, "k string, t long, seq int, brk boolean").withColumn(
        "chunk", F.floor(F.col("t") / 97)
    )
    got = {
        (r["k"], r["seq"]): (r["run_pos"], r["run_start"])
        for r in run_scan(df, ["k"], "chunk", ["t", "seq"], F.col("brk"), "t").collect()
    }
    for key in ["a", "b", "c"]:
        pos, start = 0, None
        for k, t, seq, brk in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            if brk:
                pos, start = 0, None
            else:
                pos += 1
                start = t if pos == 1 else start
            assert got[(k, seq)] == (pos, start)


def bus_reports(spark, reports):
    """reports: (seconds, bus, lat, lon) on route RTE-1."""
    payloads = [
        (s, {"bus_id": b, "route_id": "RTE-1", "lat": la, "lon": lo, "timestamp": iso(s)}) for s, b, la, lo in reports
    ]
    return decode_feed(raw_rows(spark, "bus_gps", payloads), BUS_GPS)


def test_haversine_boundary(spark):
    base = 18.5
    rows = spark.createDataFrame(
        [(base, 73.8, base + 0.0017, 73.8), (base, 73.8, base + 0.0018, 73.8)], "a double, b double, c double, d double"
    )
    d = [r[0] for r in rows.select(haversine_m("a", "b", "c", "d")).collect()]
    assert round(d[0], 2) == 189.03
    assert round(d[1], 2) == 200.15


def test_bunching_alternating_pair(spark):
    reports = [(s, "A" if (s // 60) % 2 == 0 else "B", 18.5 + (0.001 if (s // 60) % 2 else 0.0), 73.8) for s in range(0, 421, 60)]
    bus = bus_reports(spark, reports)
    out = detect.bus_bunching_incidents(detect.nearby_bus_matches(bus)).orderBy("event_time").collect()
    assert [(r["timestamp"], r["details"]) for r in out] == [
        (iso(360), "Buses A and B bunched under 200m for > 5 min."),
        (iso(420), "Buses B and A bunched under 200m for > 5 min."),
    ]
    assert all(r["entity_id"] == "RTE-1" and r["zone"] == "TRANSIT_NET" for r in out)


def test_bunching_cleared_by_isolated_bus(spark):
    reports = [(s, "A" if (s // 60) % 2 == 0 else "B", 18.5 + (0.001 if (s // 60) % 2 else 0.0), 73.8) for s in range(0, 421, 60)]
    reports.append((200, "C", 18.6, 73.8))
    out = detect.bus_bunching_incidents(detect.nearby_bus_matches(bus_reports(spark, reports))).collect()
    assert out == []


def test_freshness_limit_is_exclusive(spark):
    reports = [(s, "A" if (s // 120) % 2 == 0 else "B", 18.5, 73.8) for s in range(0, 481, 120)]
    matches = detect.nearby_bus_matches(bus_reports(spark, reports)).collect()
    assert all(r["partner_bus_id"] is None for r in matches)


def test_only_latest_position_counts(spark):
    reports = [(0, "B", 18.5, 73.8), (10, "B", 18.6, 73.8), (20, "A", 18.5, 73.8)]
    matches = {r["bus_id"]: r for r in detect.nearby_bus_matches(bus_reports(spark, reports)).collect() if r["bus_id"] == "A"}
    assert matches["A"]["partner_bus_id"] is None


def test_partner_is_first_seen_not_nearest(spark):
    reports = [(0, "B", 18.5 + 150 / 111195.0, 73.8), (5, "C", 18.5 + 10 / 111195.0, 73.8), (10, "A", 18.5, 73.8)]
    rows = detect.nearby_bus_matches(bus_reports(spark, reports)).collect()
    a = [r for r in rows if r["bus_id"] == "A"][0]
    assert a["partner_bus_id"] == "B"
    assert abs(a["distance_m"] - 150) < 0.5


def brute_matches(reports):
    fleet, order, out = {}, [], {}
    for s, b, la, lo in sorted(reports, key=lambda r: r[0]):
        if b not in fleet:
            order.append(b)
        fleet[b] = (la, lo, s)
        partner = None
        for o in order:
            if o == b:
                continue
            la2, lo2, s2 = fleet[o]
            if s - s2 < 120:
                p1, p2 = math.radians(la), math.radians(la2)
                a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo) / 2) ** 2
                if 2 * 6371000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) <= 200:
                    partner = o
                    break
        out[(s, b)] = partner
    return out


def test_nearby_matches_random_fleet(spark):
    rng = random.Random(11)
    reports, t = [], 0.0
    for _ in range(600):
        t += rng.choice([0.5, 3.0, 20.0])
        reports.append((round(t, 3), f"BUS-{rng.randint(1, 12)}", 18.5 + rng.random() * 0.004, 73.8 + rng.random() * 0.004))
    got = {(r["event_time"], r["bus_id"]): r["partner_bus_id"] for r in detect.nearby_bus_matches(bus_reports(spark, reports), cell_deg=0.001, bucket_s=30).collect()}
    expected = brute_matches(reports)
    for (s, b), partner in expected.items():
        key = ((T0 + timedelta(seconds=s)).replace(tzinfo=None), b)
        assert got[key] == partner


def test_freshness_boundary_with_fractional_microseconds(spark):
    base = 1_000_000.123457  # seconds after T0, with a fractional part
    reports = [(base, "B", 18.5, 73.8), (base + 120.0, "A", 18.5, 73.8), (base + 120.0 + 119.999999, "B", 18.5, 73.8)]
    rows = {r["bus_id"]: r["partner_bus_id"] for r in detect.nearby_bus_matches(bus_reports(spark, reports)).collect()}
    assert rows["A"] is None
    assert rows["B"] == "A"


def test_positions_at_and_beyond_the_pole_stay_in_few_cells(spark):
    lats = spark.createDataFrame([(x, 73.8) for x in (18.5, 89.897, 89.9, 89.9999, -90.0, 900.0)], "lat double, lon double")
    copies = [r[0] for r in lats.select(F.size(detect.reached_lon_cells(200.0, 0.01))).collect()]
    assert copies[0] <= 2 and max(copies) < 400 and copies[3:] == [1, 1, 1]


def test_partners_across_the_pole_and_the_polar_edge(spark):
    reports = [(0, "A", 89.9995, 10.0), (10, "B", 89.9995, -170.0), (20, "C", 89.8995, 50.0), (30, "D", 89.9005, 50.0), (40, "E", 89.8996, 50.0)]
    got = {r["bus_id"]: r["partner_bus_id"] for r in detect.nearby_bus_matches(bus_reports(spark, reports)).collect()}
    assert got == {"A": None, "B": "A", "C": None, "D": "C", "E": "C"}
