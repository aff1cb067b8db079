"""Trips of buses, cut from their position reports, and what follows from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions.columns import grid_cell, haversine_m
from citystream.operators.sequence import last_before, time_chunk

BUS = ["route_id", "bus_id"]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def trip_reports(bus: DataFrame, gap_s: float = 120.0) -> DataFrame:
    """Reports with the start of their trip and ``previous``, the report before on the same trip.

    A trip is a run of reports of one bus on one route, each less than ``gap_s``
    seconds after the one before.  Input: clean reports, one per bus and event time.
    Reports without a bus, a route or a time belong to no trip.
    """
    known = bus.where("route_id IS NOT NULL AND bus_id IS NOT NULL AND event_time IS NOT NULL")
    rows = known.select("partition", "offset", *BUS, "event_time", "lat", "lon", "speed_kmh").withColumn("__chunk", time_chunk("event_time", 3600))
    scan = (BUS, "__chunk", ["event_time"])
    rows = last_before(rows, *scan, F.struct("event_time", "lat", "lon", "speed_kmh"), "previous")
    goes_on = seconds_between("previous.event_time", "event_time") < F.lit(gap_s)
    rows = rows.withColumn("previous", F.when(goes_on, F.col("previous")))
    start = F.when(F.col("previous").isNull(), F.col("event_time"))
    rows = last_before(rows, *scan, start, "trip_start")
    return rows.withColumn("trip_start", F.coalesce(start, "trip_start")).drop("__chunk")


def bus_trips(reports: DataFrame) -> DataFrame:
    """One row per trip of :func:`trip_reports`: start, end, reports, metres driven, seconds standing.

    A bus stands from a report without a positive speed to its next report.
    """
    step = haversine_m("previous.lat", "previous.lon", "lat", "lon")
    stood = F.col("previous").isNotNull() & ~F.coalesce(F.col("previous.speed_kmh") > 0, F.lit(False))
    return reports.groupBy(*BUS, "trip_start").agg(
        F.max("event_time").alias("trip_end"),
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_m"),
        F.sum(F.when(stood, seconds_between("previous.event_time", "event_time")).otherwise(0.0)).alias("idle_seconds"),
    )


def route_headway_gaps(reports: DataFrame) -> DataFrame:
    """Per route and hour, the seconds between different buses that enter the same grid cell in turn.

    A bus passes a cell once for each run of reports in it.  The hour is that of the
    later bus; directions are not told apart.
    """
    cell, before = grid_cell("lat", "lon"), grid_cell("previous.lat", "previous.lon")
    passages = reports.where(F.col("previous").isNull() | (cell != before)).select(
        *BUS, cell.alias("cell"), "event_time", time_chunk("event_time", 3600).alias("__chunk")
    )
    order = ["event_time", "bus_id"]
    follows = last_before(passages, ["route_id", "cell"], "__chunk", order, F.struct(*order), "ahead")
    gap = seconds_between("ahead.event_time", "event_time")
    return follows.where("ahead.bus_id != bus_id").groupBy("route_id", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min(gap).alias("min_gap_seconds"),
        F.avg(gap).alias("avg_gap_seconds"),
        F.max(gap).alias("max_gap_seconds"),
        F.stddev_pop(gap).alias("stddev_gap_seconds"),
    )


def next_cell_arrivals(reports: DataFrame) -> DataFrame:
    """Reports of :func:`trip_reports` plus ``arrival``: when their trip next reports from another grid cell, if it does.

    Looking back in time, the nearest later entry into a cell is the last one before
    a report, so this is :func:`last_before` with its order turned round.
    """
    enters = grid_cell("lat", "lon") != grid_cell("previous.lat", "previous.lon")
    backward = reports.withColumn("__back", -F.unix_micros("event_time")).withColumn("__chunk", -time_chunk("event_time", 3600))
    entry = F.when(enters, F.struct("trip_start", "event_time"))
    found = last_before(backward, BUS, "__chunk", ["__back"], entry, "__entry")
    arrival = F.when(F.col("__entry.trip_start") == F.col("trip_start"), F.col("__entry.event_time"))
    return found.withColumn("arrival", arrival).drop("__back", "__chunk", "__entry")
