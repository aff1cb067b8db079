"""Trips, headways and phase durations against a plain walk over the same reports."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from citystream.plans import batch
from citystream.plans.feeds import distinct_decoded
from citystream.schemas import SIGNAL_PHASES


def _trips(reports) -> list[list]:
    by_bus = defaultdict(list)
    for r in reports:
        if None not in (r.route_id, r.bus_id, r.event_time):
            by_bus[r.route_id, r.bus_id].append(r)
    trips = []
    for rows in by_bus.values():
        rows.sort(key=lambda r: r.event_time)
        for i, r in enumerate(rows):
            if i and (r.event_time - rows[i - 1].event_time).total_seconds() < 120:
                trips[-1].append(r)
            else:
                trips.append([r])
    return trips


def _metres(a, b) -> float:
    la, lb = math.radians(a.lat), math.radians(b.lat)
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def trips(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    first = {(r.partition, r.offset) for r in batch.dedup_bus_reports(spark, data_dir).collect()}
    return data_dir, _trips([r for r in batch.valid_bus_gps(spark, data_dir).collect() if (r.partition, r.offset) in first])


def test_bus_trips(spark, trips):
    data_dir, walked = trips
    expected = {}
    for t in walked:
        idle = sum((b.event_time - a.event_time).total_seconds() for a, b in pairwise(t) if not (a.speed_kmh or 0) > 0)
        expected[t[0].route_id, t[0].bus_id, t[0].event_time] = (t[-1].event_time, len(t), sum(_metres(*p) for p in pairwise(t)), idle)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in batch.bus_trips(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (end, reports, metres, idle) in expected.items():
        assert found[key][:2] == (end, reports)
        assert found[key][2:] == pytest.approx((metres, idle), rel=1e-6, abs=1e-3)


def test_route_headway_gaps(spark, trips):
    data_dir, walked = trips

    def cell(r):
        return round(r.lat, 2), round(r.lon, 2)

    passages = defaultdict(list)
    for t in walked:
        for i, r in enumerate(t):
            if i == 0 or cell(r) != cell(t[i - 1]):
                passages[r.route_id, cell(r)].append((r.event_time, r.bus_id))
    gaps = defaultdict(list)
    for (route, _), own in passages.items():
        for (at, bus), (later, other) in pairwise(sorted(own)):
            if bus != other:
                gaps[route, later.replace(minute=0, second=0, microsecond=0)].append((later - at).total_seconds())
    found = {(r.route_id, r.hour): r for r in batch.route_headway_gaps(spark, data_dir).collect()}
    assert found.keys() == gaps.keys()
    for key, own in gaps.items():
        mean = sum(own) / len(own)
        spread = math.sqrt(sum((g - mean) ** 2 for g in own) / len(own))
        assert tuple(found[key])[2:] == pytest.approx((len(own), min(own), mean, max(own), spread), abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_junction_phase_durations(spark, data_root, scale):
    rows = distinct_decoded(spark, f"{data_root}/{scale}", SIGNAL_PHASES).collect()
    readings = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.arrival_time, r.partition, r.offset)):
        if None not in (r.junction_id, r.signal_phase, r.event_time):
            readings[r.junction_id].setdefault(r.event_time, r.signal_phase.strip(" ").upper())
    lengths = defaultdict(list)
    for junction, own in readings.items():
        times = sorted(own)
        changes = [t for before, t in pairwise(times) if own[t] != own[before]]
        for start, end in pairwise(changes):
            lengths[junction, own[start]].append((end - start).total_seconds())
    found = {tuple(r)[:2]: tuple(r)[2:] for r in batch.junction_phase_durations(spark, f"{data_root}/{scale}").collect()}
    assert found.keys() == lengths.keys()
    for key, own in lengths.items():
        assert found[key] == pytest.approx((len(own), min(own), sum(own) / len(own), max(own)), abs=1e-6)


def test_arrival_forecast(spark, trips):
    data_dir, walked = trips
    split, expected, learnt = datetime(2026, 3, 2, 18), {}, []
    for t in walked:
        for i, r in enumerate(t):
            here = round(r.lat, 2), round(r.lon, 2)
            arrival = next((n.event_time for n in t[i + 1 :] if (round(n.lat, 2), round(n.lon, 2)) != here), None)
            if arrival and arrival < split:
                learnt.append((arrival - r.event_time).total_seconds())
            if arrival and r.event_time >= split:
                expected[r.partition, r.offset] = (arrival - r.event_time).total_seconds()
    rows = batch.bus_eta_forecast(spark, data_dir).collect()
    assert {(r.partition, r.offset): r.actual_seconds for r in rows} == pytest.approx(expected)
    if len(rows) > 1000:
        usual = sorted(learnt)[len(learnt) // 2]
        assert sum(abs(r.predicted_seconds - r.actual_seconds) for r in rows) < 0.45 * sum(abs(usual - s) for s in expected.values())
