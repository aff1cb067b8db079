"""Stateful detectors in batch form: gridlock streaks and bus bunching.

Both walk a key's events in event-time order, ties broken by (partition,
offset), so a replay gives the same answer as the live run.  The batch forms are
built from windows, aggregates and joins (see :mod:`citystream.operators.sequence`);
:mod:`citystream.streaming.detectors` holds the stateful streaming forms, which
follow the same rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.columns import EARTH_RADIUS_M, decimal_text, epoch_seconds, haversine_m
from citystream.operators.sequence import null_safe_key, run_scan, time_chunk

INCIDENT_COLUMNS = ["timestamp", "incident_type", "entity_id", "zone", "details"]

# Incident texts, as format strings.
AQI_EMERGENCY_TEXT = "Hazardous air quality detected: AQI "
GRIDLOCK_FORMAT = "Gridlock detected: Wait time > 180s for %d consecutive cycles"
BUNCHING_FORMAT = "Buses %s and %s bunched under 200m for > 5 min."

ORDER = ["event_time", "partition", "offset"]
#: Beyond this latitude a short distance spans very many longitude cells; faulty units also report values over 90.
POLAR_LAT = 89.9


def wait_streaks(signals: DataFrame, wait_s: int = 180, chunk_seconds: int = 300) -> DataFrame:
    """Per junction, the number of consecutive readings with a wait above ``wait_s``.

    Input: decoded signal records; replayed copies (same partition and offset)
    may be present and count once.  Readings without an event time are left out.
    A wait of exactly ``wait_s``, or a missing wait, resets the streak to 0; cycles
    are readings, however far apart.

    Copies share junction and event time, so they are dropped inside the hash
    partitioning the scan needs anyway: one exchange serves both.
    """
    rows = signals.where(F.col("event_time").isNotNull()).select(
        "partition", "offset", "junction_id", "zone", "event_time", "event_text", "avg_wait_sec"
    )
    rows = rows.withColumn("__jk", null_safe_key("junction_id")).withColumn(
        "__chunk", time_chunk("event_time", chunk_seconds)
    )
    rows = rows.repartition("__jk", "__chunk").distinct()
    high = F.coalesce(F.col("avg_wait_sec") > F.lit(wait_s), F.lit(False))
    scanned = run_scan(rows, ["__jk"], "__chunk", ORDER, ~high, "event_time")
    return scanned.select(
        "partition",
        "offset",
        "junction_id",
        "zone",
        "event_time",
        "avg_wait_sec",
        F.col("run_pos").alias("streak"),
        "event_text",
        F.col("run_start").alias("run_started"),
    )


def gridlock_episodes(streaks: DataFrame, cycles: int = 3) -> DataFrame:
    """Maximal runs of long waits per junction that reached gridlock.

    Input: :func:`wait_streaks` rows (with ``run_started``, the event time of the
    run's first long wait).  One row per junction and run whose streak reached
    ``cycles``: when it started and ended, how many readings it lasted, and the
    longest wait in it.  A plain aggregate over (junction, run start).
    """
    runs = streaks.where(F.col("streak") > 0).groupBy("junction_id", "run_started").agg(
        F.max("event_time").alias("episode_end"),
        F.max("streak").alias("readings"),
        F.max("avg_wait_sec").alias("peak_wait_sec"),
        F.first("zone", ignorenulls=True).alias("zone"),
    )
    return runs.where(F.col("readings") >= cycles).select(
        "junction_id",
        "zone",
        F.col("run_started").alias("episode_start"),
        "episode_end",
        F.col("readings").cast("int"),
        F.col("peak_wait_sec").cast("int"),
    )


def gridlock_incidents(streaks: DataFrame, cycles: int = 3, with_time: bool = False) -> DataFrame:
    """``TRAFFIC_GRIDLOCK`` on every reading whose streak is at least ``cycles``.

    Emitting does not reset the streak: a run of five gives counts 3, 4 and 5.
    ``with_time`` keeps the reading's parsed ``event_time`` as a sixth column.
    """
    return streaks.where(F.col("streak") >= cycles).select(
        F.col("event_text").alias("timestamp"),
        F.lit("TRAFFIC_GRIDLOCK").alias("incident_type"),
        F.col("junction_id").alias("entity_id"),
        F.col("zone"),
        F.format_string(GRIDLOCK_FORMAT, F.col("streak")).alias("details"),
        *(["event_time"] if with_time else []),
    )


def aqi_emergency_incidents(air: DataFrame, limit: float = 300, with_time: bool = False) -> DataFrame:
    """``AQI_EMERGENCY`` for every reading whose AQI exceeds ``limit``.

    The AQI is written without a decimal part when whole (301) and in shortest
    form otherwise (301.5).
    """
    return air.where(F.col("aqi") > F.lit(limit)).select(
        F.col("event_text").alias("timestamp"),
        F.lit("AQI_EMERGENCY").alias("incident_type"),
        F.col("sensor_id").alias("entity_id"),
        F.col("zone"),
        F.concat(F.lit(AQI_EMERGENCY_TEXT), decimal_text("aqi")).alias("details"),
        *(["event_time"] if with_time else []),
    )


def latest_bus_positions(bus: DataFrame) -> DataFrame:
    """Latest position and time of every bus on every route.

    One row per (route_id, bus_id): the report with the greatest (event_time,
    partition, offset), its coordinates kept even when null, and ``first_seen``, the
    bus's first event time on the route.  A plain aggregate, so partial
    aggregation keeps the shuffle small however hot a route is; copies of a record
    cannot change a maximum or a minimum, so no de-duplication is needed.
    """
    rows = bus.where(F.col("event_time").isNotNull())
    latest = F.max_by(
        F.struct("lat", "lon", "event_time", "partition", "offset"), F.struct(*ORDER)
    )
    return (
        rows.groupBy("route_id", "bus_id")
        .agg(latest.alias("__l"), F.min("event_time").alias("first_seen"))
        .select(
            "route_id",
            "bus_id",
            "__l.lat",
            "__l.lon",
            "__l.event_time",
            "first_seen",
            "__l.partition",
            "__l.offset",
        )
    )


def _lat_reach_deg(radius_m: float) -> float:
    return math.degrees(radius_m / EARTH_RADIUS_M) * 1.000001 + 1e-9


def _lon_cell_count(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def lon_cell(cell_deg: float) -> Column:
    """The longitude cell of (lat, lon); latitudes beyond ``POLAR_LAT`` share one cell."""
    n_cells = _lon_cell_count(cell_deg)
    cell = F.pmod(F.floor((F.col("lon") + F.lit(180.0)) / F.lit(cell_deg)).cast("long"), F.lit(n_cells))
    return F.when(F.abs("lat") > F.lit(POLAR_LAT), F.lit(n_cells).cast("long")).otherwise(cell)


def reached_lon_cells(radius_m: float, cell_deg: float) -> Column:
    """All cells of :func:`lon_cell` that hold positions within ``radius_m`` of (lat, lon)."""
    n_cells, dlat, lat = _lon_cell_count(cell_deg), _lat_reach_deg(radius_m), F.abs("lat")
    cos_edge = F.cos(F.radians(F.least(lat + F.lit(dlat), F.lit(90.0))))
    ratio = F.lit(math.sin(radius_m / (2 * EARTH_RADIUS_M))) / cos_edge
    dlon = F.when(cos_edge <= F.lit(1e-12), F.lit(360.0)).otherwise(
        F.degrees(F.lit(2.0) * F.asin(F.least(ratio, F.lit(1.0)))) * F.lit(1.000001) + F.lit(1e-9)
    )
    lo, hi = (F.floor((F.col("lon") + F.lit(180.0) + d) / F.lit(cell_deg)).cast("long") for d in (-dlon, dlon))
    around = F.transform(F.sequence(lo, F.least(hi, lo + F.lit(n_cells - 1))), lambda c: F.pmod(c, F.lit(n_cells)))
    polar = F.array(F.lit(n_cells).cast("long"))
    return (
        F.when(lat - F.lit(dlat) > F.lit(POLAR_LAT), polar)
        .when(lat + F.lit(dlat) >= F.lit(POLAR_LAT), F.concat(around, polar))
        .otherwise(around)
    )


def nearby_bus_matches(
    bus: DataFrame,
    radius_m: float = 200.0,
    fresh_s: float = 120.0,
    cell_deg: float = 0.01,
    bucket_s: int = 120,
) -> DataFrame:
    """For each report, the first other bus on the route that is fresh and near.

    Input: decoded bus records; replayed copies may be present and count once
    (they share route and bus, so they are dropped inside the partitioning the
    per-bus window needs).  Per route, reports are ordered by
    (event_time, partition, offset).  At report r, another bus's state is its
    latest report at or before r; it qualifies when it is less than ``fresh_s``
    old and within ``radius_m`` metres.  The partner is the qualifying bus first
    seen on the route (not the nearest).

    Plan: each state is valid from its report until the bus's next report
    (``lead``), and can only serve reports in the next ``fresh_s`` seconds and
    ``radius_m`` metres.  States are copied into every (time bucket, lat cell, lon
    cell) that region touches and joined to reports on route and cell, so the
    candidate pairs are local in time and space: a busy route never produces
    all pairs of its reports.  The cell sizes only change speed, never the answer.
    """
    rows = bus.where(F.col("event_time").isNotNull()).select(
        "partition", "offset", "route_id", "bus_id", "lat", "lon", "event_time", "event_text"
    )
    rows = rows.withColumn("__rk", null_safe_key("route_id")).withColumn("__bk", null_safe_key("bus_id"))
    rows = rows.repartition("__rk", "__bk").distinct()
    rows = (
        rows.withColumn("__key", F.struct(*ORDER))
        .withColumn("__t", epoch_seconds("event_time"))
        .withColumn("__us", F.unix_micros("event_time"))
    )

    per_bus = Window.partitionBy("__rk", "__bk").orderBy(*ORDER)
    per_bus_all = Window.partitionBy("__rk", "__bk")
    states = (
        rows.withColumn("__next_t", F.lead("__t").over(per_bus))
        .withColumn("__next_key", F.lead("__key").over(per_bus))
        .withColumn("__first_key", F.min("__key").over(per_bus_all))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
    dlat = _lat_reach_deg(radius_m)
    last_t = F.least(F.col("__t") + F.lit(float(fresh_s)), F.coalesce(F.col("__next_t"), F.lit(float("inf"))))
    replicas = (
        states.select(
            "__rk",
            "__bk",
            F.col("bus_id").alias("__s_bus"),
            F.col("lat").alias("__s_lat"),
            F.col("lon").alias("__s_lon"),
            F.col("__us").alias("__s_us"),
            F.col("__key").alias("__s_key"),
            "__next_key",
            "__first_key",
            F.sequence(
                F.floor(F.col("__t") / F.lit(float(bucket_s))).cast("long"),
                F.floor(last_t / F.lit(float(bucket_s))).cast("long"),
            ).alias("__tbs"),
            F.sequence(
                F.floor((F.col("lat") - F.lit(dlat)) / F.lit(cell_deg)).cast("long"),
                F.floor((F.col("lat") + F.lit(dlat)) / F.lit(cell_deg)).cast("long"),
            ).alias("__cis"),
            reached_lon_cells(radius_m, cell_deg).alias("__cjs"),
        )
        .select("*", F.explode("__tbs").alias("__tb"))
        .select("*", F.explode("__cis").alias("__ci"))
        .select("*", F.explode("__cjs").alias("__cj"))
        .drop("__tbs", "__cis", "__cjs")
        .withColumnRenamed("__rk", "__s_rk")
        .withColumnRenamed("__bk", "__s_bk")
    )
    has_pos = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    reports = rows.select(
        "*",
        F.when(has_pos, F.floor(F.col("__t") / F.lit(float(bucket_s))).cast("long")).alias("__tb_r"),
        F.when(has_pos, F.floor(F.col("lat") / F.lit(cell_deg)).cast("long")).alias("__ci_r"),
        F.when(has_pos, lon_cell(cell_deg)).alias("__cj_r"),
    )
    dist = haversine_m("lat", "lon", "__s_lat", "__s_lon")
    cond = (
        (F.col("__rk") == F.col("__s_rk"))
        & (F.col("__tb_r") == F.col("__tb"))
        & (F.col("__ci_r") == F.col("__ci"))
        & (F.col("__cj_r") == F.col("__cj"))
        & (F.col("__bk") != F.col("__s_bk"))
        & (F.col("__s_key") < F.col("__key"))
        & (F.col("__next_key").isNull() | (F.col("__key") < F.col("__next_key")))
        # Freshness in whole microseconds: exactly ``fresh_s`` old is stale.
        & ((F.col("__us") - F.col("__s_us")) < F.lit(int(round(fresh_s * 1_000_000))))
        & (dist <= F.lit(float(radius_m)))
    )
    joined = reports.join(replicas, cond, "left").withColumn("__dist", dist)
    best = F.min_by(F.struct(F.col("__s_bus").alias("bus"), F.col("__dist").alias("d")), F.col("__first_key"))
    matched = joined.groupBy(
        "__rk", "__tb_r", "__ci_r", "__cj_r", "partition", "offset"
    ).agg(
        F.first("route_id").alias("route_id"),
        F.first("bus_id").alias("bus_id"),
        F.first("event_time").alias("event_time"),
        F.first("event_text").alias("event_text"),
        F.max(F.col("__first_key").isNotNull()).alias("__has"),
        best.alias("__p"),
    )
    return matched.select(
        "partition",
        "offset",
        "route_id",
        "bus_id",
        "event_time",
        F.when(F.col("__has"), F.col("__p.bus")).alias("partner_bus_id"),
        F.when(F.col("__has"), F.col("__p.d")).alias("distance_m"),
        "event_text",
        F.col("__has").alias("matched"),
    )


def bus_bunching_incidents(matches: DataFrame, hold_s: float = 300.0, chunk_seconds: int = 60) -> DataFrame:
    """``BUS_BUNCHING`` once a route's reports have kept finding a partner for ``hold_s``.

    One timer per route: a report without partner clears it, the first report
    with a partner starts it at its event time, and every later matched report at
    least ``hold_s`` after the start emits (the timer keeps running).  The timer is
    the start of the current run of matched reports, found with
    :func:`citystream.operators.sequence.run_scan`.
    """
    rows = matches.withColumn("__rk", null_safe_key("route_id")).withColumn(
        "__chunk", time_chunk("event_time", chunk_seconds)
    )
    scanned = run_scan(rows, ["__rk"], "__chunk", ORDER, ~F.col("matched"), "event_time")
    held = F.unix_micros("event_time") - F.unix_micros("run_start") >= F.lit(int(round(hold_s * 1_000_000)))
    return scanned.where(F.col("matched") & held).select(
        F.col("event_text").alias("timestamp"),
        F.lit("BUS_BUNCHING").alias("incident_type"),
        F.col("route_id").alias("entity_id"),
        F.lit("TRANSIT_NET").alias("zone"),
        F.format_string(BUNCHING_FORMAT, "bus_id", "partner_bus_id").alias("details"),
        "event_time",
        "bus_id",
        "partner_bus_id",
    )
