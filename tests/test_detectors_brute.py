"""Detectors over the odd tables (nulls, copies, repeated keys) against a sequential walk."""

from __future__ import annotations

import collections
import json
import math
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

from citystream.plans import batch

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _time(text):
    if not isinstance(text, str) or not _ISO.fullmatch(text):
        return None
    if not (text.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", text)):
        text += "Z"
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _records(folder, table):
    out = {}
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        key = (r["partition"], r["offset"])
        if key in out or r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(doc, dict):
            out[key] = doc
    return out


def _s(x):
    return x if isinstance(x, str) else None


def _n(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def test_streaks_match_walk(spark, data_root):
    folder = f"{data_root}/odd"
    rows = []
    for (p, o), d in _records(folder, "traffic_signals_raw").items():
        t = _time(_s(d.get("timestamp")))
        w = d.get("avg_wait_sec")
        w = w if isinstance(w, int) and not isinstance(w, bool) else None
        if t is not None:
            rows.append((_s(d.get("junction_id")), t, p, o, w))
    rows.sort(key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2], r[3]))
    expected, current = {}, {}
    for j, t, p, o, w in rows:
        current[j] = current.get(j, 0) + 1 if (w is not None and w > 180) else 0
        expected[(p, o)] = current[j]
    got = {(r["partition"], r["offset"]): r["streak"] for r in batch.wait_streaks(spark, folder).collect()}
    assert got == expected


def test_bunching_matches_walk(spark, data_root):
    folder = f"{data_root}/odd"
    rows = []
    for (p, o), d in _records(folder, "bus_gps_raw").items():
        t = _time(_s(d.get("timestamp")))
        if t is not None:
            rows.append((_s(d.get("route_id")), t, p, o, _s(d.get("bus_id")), _n(d.get("lat")), _n(d.get("lon")), _s(d.get("timestamp"))))
    rows.sort(key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2], r[3]))
    fleets, orders, timers = {}, {}, {}
    expected = collections.Counter()
    for route, t, p, o, bus, lat, lon, text in rows:
        fleet, order = fleets.setdefault(route, {}), orders.setdefault(route, [])
        if bus not in fleet:
            order.append(bus)
        fleet[bus] = (lat, lon, t)
        partner, found = None, False
        if lat is not None and lon is not None:
            for other in order:
                la, lo, ts = fleet[other]
                if other == bus or la is None or lo is None or (t - ts).total_seconds() >= 120:
                    continue
                p1, p2 = math.radians(lat), math.radians(la)
                a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo - lon) / 2) ** 2
                if 2 * 6371000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) <= 200:
                    partner, found = other, True
                    break
        if not found:
            timers.pop(route, None)
        elif route not in timers:
            timers[route] = t
        elif (t - timers[route]).total_seconds() >= 300:
            expected[(text, route, f"Buses {bus} and {partner} bunched under 200m for > 5 min.")] += 1
    got = collections.Counter(
        (r["timestamp"], r["entity_id"], r["details"]) for r in batch.bus_bunching_incidents(spark, folder).collect()
    )
    assert got == expected
