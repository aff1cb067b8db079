"""Stateful streaming forms of the gridlock and bus-bunching detectors.

Each key (junction or route) keeps its state in Spark's state store: the streak,
or the fleet's latest positions, first-seen ranks and the bunching timer.  Rows
are buffered in state and processed once the event-time watermark has passed
them, in (event_time, partition, offset) order, so a replay gives the same
incidents as the batch forms in :mod:`citystream.operators.detect`.  An event-time
timeout on the oldest buffered row flushes a key that receives no more data.

Per-key Python here is the stateful step only; decoding, filtering and the
output projection stay in Spark expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from citystream.functions.columns import EARTH_RADIUS_M
from citystream.session import ship_library

GRIDLOCK_OUT = (
    "partition int, offset long, junction_id string, zone string, event_time timestamp, "
    "event_text string, streak int"
)
GRIDLOCK_STATE = "streak int, pending string"

BUNCHING_OUT = (
    "partition int, offset long, route_id string, bus_id string, event_time timestamp, "
    "event_text string, partner_bus_id string"
)
BUNCHING_STATE = "fleet string, next_rank long, timer_us long, pending string"


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000)


def _ordered(pending: list) -> list:
    return sorted(pending, key=lambda r: (r[0], r[1], r[2]))


def _settled(pending: list, state: GroupState) -> tuple[list, list]:
    """Buffered rows the watermark has passed, in order, and those that still wait.

    Copies of a record (same partition and offset) have its event time, so they meet
    it in this buffer or come after the watermark, behind which Spark drops them.
    """
    rows = _ordered([*{(r[1], r[2]): r for r in pending}.values()])
    limit = state.getCurrentWatermarkMs() * 1000
    return [r for r in rows if r[0] <= limit], [r for r in rows if r[0] > limit]


def _set_timeout(state: GroupState, rest: list) -> None:
    if rest:
        state.setTimeoutTimestamp(rest[0][0] // 1000 + 1)


def _gridlock_step(wait_s: int):
    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (junction_id,) = key
        streak, pending = (state.get[0], json.loads(state.get[1])) if state.exists else (0, [])
        for pdf in pdfs:
            for r in pdf.itertuples(index=False):
                wait = None if pd.isna(r.avg_wait_sec) else int(r.avg_wait_sec)
                pending.append([_micros(r.event_time), int(r.partition), int(r.offset), wait, r.zone, r.event_text])
        ready, rest = _settled(pending, state)
        out = []
        for micros, part, off, wait, zone, text in ready:
            streak = streak + 1 if (wait is not None and wait > wait_s) else 0
            out.append((part, off, junction_id, zone, pd.Timestamp(micros, unit="us"), text, streak))
        state.update((streak, json.dumps(rest)))
        _set_timeout(state, rest)
        if out:
            yield pd.DataFrame(out, columns=["partition", "offset", "junction_id", "zone", "event_time", "event_text", "streak"])

    return step


def wait_streaks_stream(signals: DataFrame, delay: str = "15 seconds", wait_s: int = 180) -> DataFrame:
    """Streak per junction reading on a stream of decoded signal records.

    Readings need an event time; replayed copies (same partition and offset) count
    once.  Readings more than ``delay`` behind the newest one are not seen.
    """
    ship_library(signals.sparkSession)
    rows = (
        signals.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .select("partition", "offset", "junction_id", "zone", "event_time", "event_text", "avg_wait_sec")
    )
    return rows.groupBy("junction_id").applyInPandasWithState(
        _gridlock_step(wait_s), GRIDLOCK_OUT, GRIDLOCK_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def _haversine(lat1, lon1, lat2, lon2) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _bunching_step(radius_m: float, fresh_s: float, hold_s: float):
    fresh_us, hold_us = int(fresh_s * 1e6), int(hold_s * 1e6)

    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (route_id,) = key
        if state.exists:
            fleet_json, next_rank, timer, pending_json = state.get
            fleet, pending = json.loads(fleet_json), json.loads(pending_json)
        else:
            fleet, next_rank, timer, pending = {}, 0, None, []
        for pdf in pdfs:
            for r in pdf.itertuples(index=False):
                lat = None if pd.isna(r.lat) else float(r.lat)
                lon = None if pd.isna(r.lon) else float(r.lon)
                pending.append([_micros(r.event_time), int(r.partition), int(r.offset), r.bus_id, lat, lon, r.event_text])
        ready, rest = _settled(pending, state)
        out = []
        for micros, part, off, bus, lat, lon, text in ready:
            # The fleet maps each bus (JSON-encoded, so a null id is a key too) to
            # its latest position, time and first-seen rank on the route.
            me = json.dumps(bus)
            if me not in fleet:
                fleet[me] = [None, None, None, next_rank]
                next_rank += 1
            fleet[me][:3] = [lat, lon, micros]
            found, partner = False, None
            if lat is not None and lon is not None:
                for other, (la, lo, t, _) in sorted(fleet.items(), key=lambda kv: kv[1][3]):
                    if other == me or la is None or lo is None:
                        continue
                    if micros - t < fresh_us and _haversine(lat, lon, la, lo) <= radius_m:
                        found, partner = True, json.loads(other)
                        break
            if not found:
                timer = None
            elif timer is None:
                timer = micros
            elif micros - timer >= hold_us:
                out.append((part, off, route_id, bus, pd.Timestamp(micros, unit="us"), text, partner))
        if ready:
            # Positions older than the freshness limit can never match again; the
            # bus keeps its first-seen rank, which decides a partner's name.
            latest = ready[-1][0]
            for info in fleet.values():
                if info[2] is not None and latest - info[2] >= fresh_us:
                    info[0] = info[1] = None
        state.update((json.dumps(fleet), next_rank, timer, json.dumps(rest)))
        _set_timeout(state, rest)
        if out:
            yield pd.DataFrame(
                out, columns=["partition", "offset", "route_id", "bus_id", "event_time", "event_text", "partner_bus_id"]
            )

    return step


def bunching_stream(
    bus: DataFrame, delay: str = "5 seconds", radius_m: float = 200.0, fresh_s: float = 120.0, hold_s: float = 300.0
) -> DataFrame:
    """Bunching incidents per route on a stream of decoded bus records.

    Reports need an event time; replayed copies count once.  Reports more than
    ``delay`` behind the newest one are not seen.
    """
    ship_library(bus.sparkSession)
    rows = (
        bus.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .select("partition", "offset", "route_id", "bus_id", "lat", "lon", "event_time", "event_text")
    )
    return rows.groupBy("route_id").applyInPandasWithState(
        _bunching_step(radius_m, fresh_s, hold_s), BUNCHING_OUT, BUNCHING_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
