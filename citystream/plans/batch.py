"""Batch jobs over a folder of captured feeds: one function per job.

Every job takes ``(spark, data_dir)`` and returns a DataFrame over the whole
tables; nothing is collected.  Streaming entry points in
:mod:`citystream.streaming.jobs` run the same operators on live feeds, and their
final output over a complete capture equals these batch results.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.operators import alerts, detect, enrich, models, monitoring, quality, recovery, reports, trips, windows
from citystream.operators.archive import read_partitioned, write_partitioned
from citystream.operators.dashboard import load_dashboard
from citystream.operators.dashboard import zone_dashboard as dashboard_rows
from citystream.operators.history import merge_readings
from citystream.plans.feeds import (
    AIR_QUALITY,
    BUS_GPS,
    SMART_METERS,
    TRAFFIC_SIGNALS,
    decoded,
    distinct_decoded,
    parsed,
    parsed_all,
    records_all,
    subscription,
)
from citystream.schemas import AIR_NETWORK, SIGNAL_PHASES
from citystream.session import configure, materialize, scratch_path
from citystream.sources.decode import distinct_records
from citystream.sources.raw import read_route_schedule, read_zone_profile

BUS_COLUMNS = ["arrival_time", "bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct", "event_text", "event_time"]
SIGNAL_COLUMNS = ["arrival_time", "junction_id", "zone", "vehicle_count", "avg_wait_sec", "signal_phase", "event_text", "event_time"]
AIR_COLUMNS = ["arrival_time", "sensor_id", "zone", "pm25", "pm10", "no2", "aqi", "event_text", "event_time"]
METER_COLUMNS = ["arrival_time", "meter_id", "ward_id", "kwh_reading", "voltage", "power_factor", "event_text", "event_time"]

# aqi read only when it is a JSON integer, for the rolling AQI averages.
AQI_INTEGER = (("aqi_integer", "aqi", "int"),)


# ---------------------------------------------------------------- decoding


def bus_gps_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bus reports, one per captured record."""
    return distinct_decoded(spark, data_dir, BUS_GPS, BUS_COLUMNS)


def traffic_signals_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed traffic-signal readings, one per captured record."""
    return distinct_decoded(spark, data_dir, TRAFFIC_SIGNALS, SIGNAL_COLUMNS)


def air_quality_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed air-quality readings, one per captured record."""
    return distinct_decoded(spark, data_dir, AIR_QUALITY, AIR_COLUMNS)


def smart_meters_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed smart-meter readings, one per captured record."""
    return distinct_decoded(spark, data_dir, SMART_METERS, METER_COLUMNS)


def topic_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four feeds as one subscription, each record tagged with feed, entity and well-formedness."""
    rows = parsed_all(spark, data_dir).select(
        "topic", "partition", "offset", "arrival_time", "well_formed", "entity_id"
    )
    return distinct_records(rows, ("topic", "partition", "offset"))


def current_route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule entry in force per route, with the number of versions seen."""
    configure(spark)
    return enrich.current_route_schedule(read_route_schedule(spark, data_dir))


# ---------------------------------------------------------------- validation


def invalid_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of any feed whose payload is not one well-formed JSON object."""
    rows = parsed_all(spark, data_dir).where(~F.col("well_formed"))
    return distinct_records(quality.invalid_json_records(rows), ("topic", "partition", "offset"))


def null_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air readings missing AQI or PM2.5, which cannot be checked against the range."""
    return distinct_records(quality.null_metric_records(decoded(spark, data_dir, AIR_QUALITY)))


def aqi_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air readings whose AQI lies outside the physical range 0-500."""
    return distinct_records(quality.aqi_out_of_range(decoded(spark, data_dir, AIR_QUALITY)))


def geofence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus positions outside the service area (a missing coordinate fails)."""
    return distinct_records(quality.geofence_violations(decoded(spark, data_dir, BUS_GPS)))


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air readings without an AQI value, naming the sensor; the readings still flow on."""
    return distinct_records(quality.sensor_faults(decoded(spark, data_dir, AIR_QUALITY)))


def valid_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air readings that pass validation, for consumers that need clean data."""
    rows = quality.valid_air_quality(decoded(spark, data_dir, AIR_QUALITY))
    return distinct_records(rows.select("partition", "offset", *AIR_COLUMNS))


def valid_bus_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus positions inside the service area, for consumers that need clean data."""
    rows = quality.valid_bus_gps(decoded(spark, data_dir, BUS_GPS))
    return distinct_records(rows.select("partition", "offset", *BUS_COLUMNS))


def _dead_letter_input(spark: SparkSession, data_dir: str) -> DataFrame:
    air = parsed(spark, data_dir, AIR_QUALITY).select(
        "topic", "key", "value", "partition", "offset", "arrival_time", "well_formed", "aqi", "pm25",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
    )
    bus = parsed(spark, data_dir, BUS_GPS).select(
        "topic", "key", "value", "partition", "offset", "arrival_time", "well_formed",
        F.lit(None).cast("double").alias("aqi"), F.lit(None).cast("double").alias("pm25"), "lat", "lon",
    )
    return air.unionByName(bus)


def _dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    letters = quality.dead_letters(_dead_letter_input(spark, data_dir))
    return distinct_records(letters, ("original_topic", "partition", "offset"))


def dead_letter_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failing air or bus record with its first failure reason."""
    return _dead_letters(spark, data_dir).select(
        "failed_at", "original_topic", "partition", "offset", "error_reason", "raw_payload"
    )


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dead letter, mended where it can be: what goes back to its feed and what stays in quarantine."""
    return recovery.recover_dead_letters(_dead_letters(spark, data_dir)).drop("key", "value", "arrival_time")


def dlq_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per source feed, arrival day and reason, with distinct record keys."""
    return quality.dlq_daily_summary(_dead_letters(spark, data_dir))


def dedup_bus_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus reports counted once per (bus, event time): the first delivery wins."""
    rows = decoded(spark, data_dir, BUS_GPS).select("partition", "offset", *BUS_COLUMNS)
    return quality.first_delivery(rows, "bus_id")


def dedup_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings counted once per (meter, event time): the first delivery wins."""
    rows = decoded(spark, data_dir, SMART_METERS).select("partition", "offset", *METER_COLUMNS)
    return quality.first_delivery(rows, "meter_id")


def durable_air_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air readings counted once per (sensor, event time), faults kept and flagged."""
    cols = ["partition", "offset", "arrival_time", "sensor_id", "zone", "pm25", "pm10", "no2", "aqi", "event_time"]
    rows = quality.first_delivery(decoded(spark, data_dir, AIR_QUALITY).select(*cols), "sensor_id")
    return rows.withColumn("is_fault", F.col("aqi").isNull())


# ---------------------------------------------------------------- alerts and feeds


def aqi_emergency_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI_EMERGENCY incidents for readings whose AQI exceeds 300."""
    air = decoded(spark, data_dir, AIR_QUALITY).where(F.col("aqi") > 300)
    air = distinct_records(air.select("partition", "offset", "event_text", "sensor_id", "zone", "aqi"))
    return detect.aqi_emergency_incidents(air)


def severe_smog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smog alerts with nested pollutant readings for AQI above 300."""
    air = decoded(spark, data_dir, AIR_QUALITY).where(F.col("aqi") > 300)
    air = distinct_records(air.select("partition", "offset", "sensor_id", "zone", "aqi", "pm25", "pm10", "event_time"))
    return alerts.severe_smog_alerts(air)


def pm25_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health-advisory alerts for readings whose PM2.5 exceeds 150."""
    air = decoded(spark, data_dir, AIR_QUALITY).where(F.col("pm25") > 150.0)
    air = distinct_records(air.select("partition", "offset", "sensor_id", "pm25", "event_time"))
    return alerts.pm25_alerts(air)


def force_green_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """FORCE_GREEN orders for red signals whose average wait exceeds 90 s."""
    sig = distinct_decoded(spark, data_dir, TRAFFIC_SIGNALS, ["junction_id", "zone", "avg_wait_sec", "signal_phase", "event_time"])
    return alerts.force_green_actions(sig)


def priority_signal_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-priority rule: red signals waiting over 75 s."""
    sig = distinct_decoded(spark, data_dir, TRAFFIC_SIGNALS, ["junction_id", "zone", "avg_wait_sec", "signal_phase", "event_time"])
    return alerts.priority_force_green(sig)


def bus_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard status (moving or idle, occupancy text) for every bus report."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["bus_id", "route_id", "lat", "lon", "speed_kmh", "occupancy_pct"])
    return alerts.bus_status_feed(bus)


def bus_position_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard position updates carrying each report's own time."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["bus_id", "lat", "lon", "speed_kmh", "event_text"])
    return alerts.bus_position_feed(bus)


# ---------------------------------------------------------------- lookups


def enriched_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus reports joined to their route's current schedule entry."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["bus_id", "route_id", "lat", "lon", "speed_kmh", "event_text"])
    sched = enrich.current_route_schedule(read_route_schedule(spark, data_dir))
    return enrich.enriched_gps(bus, sched)


def live_schedule_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus reports with the schedule version that was in force when they arrived."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["bus_id", "route_id", "arrival_time"])
    return enrich.with_schedule_in_force(bus, read_route_schedule(spark, data_dir))


def unmapped_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus reports whose route has no schedule entry, the enrichment's fallback."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["bus_id", "route_id", "event_time"])
    sched = enrich.current_route_schedule(read_route_schedule(spark, data_dir))
    return enrich.unmapped_routes(bus, sched)


def aqi_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air readings with their zone's profile; unknown zones are dropped."""
    air = distinct_decoded(spark, data_dir, AIR_QUALITY, ["sensor_id", "zone", "aqi", "pm25", "event_time"])
    return enrich.aqi_with_zone(air, read_zone_profile(spark, data_dir))


# ---------------------------------------------------------------- windows


def ward_energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per ward and 15-minute window: total kWh, mean power factor, peak voltage."""
    meters = distinct_decoded(spark, data_dir, SMART_METERS, ["ward_id", "kwh_reading", "voltage", "power_factor", "event_time"])
    return windows.ward_energy_summary(meters)


def _table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where a job keeps the table it makes from ``data_dir``, under the shared checkpoint folder."""
    source = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
    return scratch_path(spark, f"{table}/{source}")


def ward_energy_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ward energy history as Parquet partitioned by date and ward.

    Written under the session's shared checkpoint folder, in a folder named for
    the input location; each run replaces the (date, ward_id) partitions it
    writes, so reruns over the same input leave the same dataset.
    """
    summary = ward_energy_summary(spark, data_dir)
    path = _table_path(spark, data_dir, "ward_energy_archive")
    write_partitioned(summary, path, ["date", "ward_id"])
    return read_partitioned(spark, path, summary.schema)


def zone_rolling_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AQI per zone over 10-minute windows sliding every 5 minutes."""
    air = distinct_decoded(spark, data_dir, AIR_QUALITY, ["zone", "event_time"], extra=AQI_INTEGER)
    return windows.zone_rolling_aqi(air, aqi="aqi_integer")


def health_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and critical advisories for zones whose rolling mean AQI exceeds 150."""
    rolling = zone_rolling_aqi(spark, data_dir)
    return windows.health_advisories(rolling, read_zone_profile(spark, data_dir))


def smog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive critical AQI windows per zone, with start, end and peak."""
    return windows.smog_episodes(zone_rolling_aqi(spark, data_dir))


def cell_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bus speed per grid cell and minute of event time."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["lat", "lon", "speed_kmh", "event_time"])
    return windows.cell_avg_speed(bus)


def congestion_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green-phase extensions for grid cells whose mean bus speed falls below 10 km/h."""
    return windows.congestion_overrides(cell_avg_speed(spark, data_dir))


def arrival_time_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion overrides on 60-second windows of arrival time."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["lat", "lon", "speed_kmh", "arrival_time"])
    return windows.congestion_overrides(windows.cell_avg_speed(bus, time_col="arrival_time"))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received per 5-second arrival interval, with running total and mean rate."""
    records = records_all(spark, data_dir)
    return windows.ingest_throughput(distinct_records(records, ("topic", "partition", "offset")))


# ---------------------------------------------------------------- detectors


def _signals_for_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies are dropped inside the streak scan's own partitioning.
    return decoded(spark, data_dir, TRAFFIC_SIGNALS).select(
        "partition", "offset", "junction_id", "zone", "avg_wait_sec", "event_text", "event_time"
    )


def wait_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per junction reading, the number of consecutive waits above 180 s."""
    return detect.wait_streaks(_signals_for_streaks(spark, data_dir)).drop("event_text", "run_started")


def gridlock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of long waits per junction that reached gridlock, with start, end and peak."""
    return detect.gridlock_episodes(detect.wait_streaks(_signals_for_streaks(spark, data_dir)))


def gridlock_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRAFFIC_GRIDLOCK incidents on every reading that extends a run of three long waits."""
    return detect.gridlock_incidents(detect.wait_streaks(_signals_for_streaks(spark, data_dir)))


def latest_bus_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest position and time of every bus on every route."""
    bus = decoded(spark, data_dir, BUS_GPS).select("partition", "offset", "route_id", "bus_id", "lat", "lon", "event_time")
    return detect.latest_bus_positions(bus)


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies are dropped inside the proximity join's per-bus partitioning.
    bus = decoded(spark, data_dir, BUS_GPS).select(
        "partition", "offset", "route_id", "bus_id", "lat", "lon", "event_text", "event_time"
    )
    return detect.nearby_bus_matches(bus)


def _bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    # The matches feed both the per-chunk scan and its carry table; writing them
    # once keeps the proximity join from running twice.
    return detect.bus_bunching_incidents(materialize(_matches(spark, data_dir)))


def nearby_bus_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bus report, the first other bus on the route that is fresh and within 200 m."""
    return _matches(spark, data_dir).select(
        "partition", "offset", "route_id", "bus_id", "event_time", "partner_bus_id", "distance_m"
    )


def bus_bunching_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUS_BUNCHING incidents once a route keeps finding a nearby bus for five minutes."""
    return _bunching(spark, data_dir).select(*detect.INCIDENT_COLUMNS)


def incident_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI emergencies, gridlock and bus bunching as one incident feed (union all)."""
    return incident_feed(spark, data_dir).select(*detect.INCIDENT_COLUMNS)


def incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident feed with the event time of the record behind each incident."""
    air = decoded(spark, data_dir, AIR_QUALITY).where(F.col("aqi") > 300)
    air = distinct_records(air.select("partition", "offset", "event_text", "sensor_id", "zone", "aqi", "event_time"))
    aqi = detect.aqi_emergency_incidents(air, with_time=True)
    grid = detect.gridlock_incidents(detect.wait_streaks(_signals_for_streaks(spark, data_dir)), with_time=True)
    bunch = _bunching(spark, data_dir).select(*detect.INCIDENT_COLUMNS, "event_time")
    return aqi.unionByName(grid).unionByName(bunch)


# ---------------------------------------------------------------- multi-output processors


def sla_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smog alerts, signal overrides and bus status from one subscription to three feeds.

    The three feeds are read as one union and branched by topic; malformed
    records are skipped.  One row per emitted message: its output feed, entity and
    the source record's event time.
    """
    feeds = subscription(spark, data_dir, ["air_quality", "traffic_signals", "bus_gps"])
    air, sig, bus = feeds["air_quality"], feeds["traffic_signals"], feeds["bus_gps"]
    smog = distinct_records(air.where(F.col("aqi") > 300).select("partition", "offset", "sensor_id", "event_time")).select(
        F.lit("alerts.incidents").alias("output_topic"), F.col("sensor_id").alias("entity_id"), "event_time"
    )
    green = distinct_records(
        sig.where((F.col("avg_wait_sec") > 90) & (F.col("signal_phase") == "RED")).select(
            "partition", "offset", "junction_id", "event_time"
        )
    ).select(F.lit("traffic_signals.control").alias("output_topic"), F.col("junction_id").alias("entity_id"), "event_time")
    status = distinct_records(bus.select("partition", "offset", "bus_id", "event_time")).select(
        F.lit("dashboard.bus-locations").alias("output_topic"), F.col("bus_id").alias("entity_id"), "event_time"
    )
    return smog.unionByName(green).unionByName(status)


def adaptive_signal_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 alerts, bus positions and congestion overrides from the bus and air feeds."""
    feeds = subscription(spark, data_dir, ["bus_gps", "air_quality"])
    air, bus = feeds["air_quality"], feeds["bus_gps"]
    pm = distinct_records(air.where(F.col("pm25") > 150.0).select("partition", "offset", "sensor_id", "event_time")).select(
        F.lit("alerts.incidents").alias("output_topic"), F.col("sensor_id").alias("entity_id"), "event_time"
    )
    narrow = distinct_records(bus.select("partition", "offset", "bus_id", "lat", "lon", "speed_kmh", "event_time"))
    pos = narrow.select(F.lit("dashboard.bus-locations").alias("output_topic"), F.col("bus_id").alias("entity_id"), "event_time")
    overrides = windows.congestion_overrides(windows.cell_avg_speed(narrow)).select(
        F.lit("traffic.signals.control").alias("output_topic"),
        F.col("zone_id").alias("entity_id"),
        F.col("window_end").alias("event_time"),
    )
    return pm.unionByName(pos).unionByName(overrides)



# ---------------------------------------------------------------- monitoring


def _entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_all(spark, data_dir).select(
        "topic", "partition", "offset", "arrival_time", "well_formed", "event_time", "entity_id"
    )
    return distinct_records(rows, ("topic", "partition", "offset"))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records of any feed that arrived over ten minutes after their event time."""
    rows = parsed_all(spark, data_dir).where("well_formed").where(F.col("event_time").isNotNull())
    rows = monitoring.late_records(rows)
    return distinct_records(rows, ("topic", "partition", "offset"))


def ingest_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and arrival hour: records, malformed records, missing times and arrival lag."""
    return monitoring.ingest_lag_stats(_entity_records(spark, data_dir))


def late_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings a 10-minute watermark would drop, with the watermark they met."""
    meters = distinct_decoded(spark, data_dir, SMART_METERS, ["arrival_time", "meter_id", "ward_id", "event_time"])
    return monitoring.late_window_records(meters)


def ward_energy_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readings that came after their window closed changed in the stored ward energy history.

    The history is stored without them first, in a folder of its own for each run
    under the shared checkpoint folder, and they are merged in afterwards.
    """
    columns = ["arrival_time", "meter_id", "ward_id", "kwh_reading", "voltage", "power_factor", "event_time"]
    meters = distinct_decoded(spark, data_dir, SMART_METERS, columns)
    late = monitoring.late_window_records(meters).select("partition", "offset", F.lit(True).alias("late"))
    marked = materialize(meters.join(late, ["partition", "offset"], "left"))
    path = scratch_path(spark, f"ward_energy_history-{uuid4()}")
    merge_readings(marked.where("late IS NULL"), path, batch=0)
    changed = merge_readings(marked.where("late"), path, batch=1)
    return changed.select("window_start", "window_end", "ward_id", "date", "late_readings", "stored_kwh", "total_kwh_consumed", "avg_power_factor", "peak_voltage")


# ---------------------------------------------------------------- reports


def _valid_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_decoded(spark, data_dir, AIR_QUALITY, ["sensor_id", "zone", "aqi", "pm25", "event_time"]).transform(
        quality.valid_air_quality
    )


def zone_aqi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile AQI per zone and hour."""
    return reports.zone_aqi_percentiles(_valid_air(spark, data_dir))


def zone_daily_aqi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily air-quality statistics per zone from validated readings."""
    return reports.zone_daily_aqi_stats(_valid_air(spark, data_dir))


def junction_wait_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th-percentile wait per junction and day."""
    sig = distinct_decoded(spark, data_dir, TRAFFIC_SIGNALS, ["junction_id", "avg_wait_sec", "event_time"])
    return reports.junction_wait_percentiles(sig)


def junction_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles, mean wait and red-phase share per junction and hour."""
    sig = distinct_decoded(
        spark, data_dir, TRAFFIC_SIGNALS, ["junction_id", "vehicle_count", "avg_wait_sec", "signal_phase", "event_time"]
    )
    return reports.junction_hourly_load(sig)


def ward_distinct_meters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct meters per ward and day."""
    meters = decoded(spark, data_dir, SMART_METERS).select("ward_id", "meter_id", "event_time", "partition", "offset")
    return reports.ward_distinct_meters(distinct_records(meters))


def route_distinct_buses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buses per route and hour."""
    bus = distinct_decoded(spark, data_dir, BUS_GPS, ["route_id", "bus_id", "event_time"])
    return reports.route_distinct_buses(bus)


def ward_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy use per ward from de-duplicated readings."""
    return reports.ward_daily_energy(dedup_meter_readings(spark, data_dir))


def voltage_surge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and hour, de-duplicated readings above 240 V and the meters affected."""
    return reports.voltage_surges(dedup_meter_readings(spark, data_dir))


def meter_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption per meter from de-duplicated readings, for billing and review."""
    return reports.meter_daily_consumption(dedup_meter_readings(spark, data_dir))


def ward_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-energy 15-minute windows per ward and day."""
    return reports.ward_peak_windows(ward_energy_summary(spark, data_dir))


def sensor_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, faults and out-of-range values per air sensor and hour."""
    air = distinct_decoded(spark, data_dir, AIR_QUALITY, ["sensor_id", "aqi", "pm25", "event_time"])
    return reports.sensor_hourly_health(air)


def route_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated reports: first deliveries that lie inside the service area."""
    clean = quality.valid_bus_gps(dedup_bus_reports(spark, data_dir))
    return reports.route_hourly_occupancy(clean)


def _trip_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_reports(quality.valid_bus_gps(dedup_bus_reports(spark, data_dir)))


def bus_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every bus with duration, distance and idle time, for fleet and timetable planning."""
    return trips.bus_trips(_trip_reports(spark, data_dir))


def bus_eta_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds until each bus reaches its next grid cell, for passenger arrival times."""
    return models.bus_eta_forecast(_trip_reports(spark, data_dir))


def route_headway_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive buses at the same place, per route and hour, to find service gaps."""
    return trips.route_headway_gaps(_trip_reports(spark, data_dir))


def junction_phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each signal phase lasts between changes at each junction."""
    return reports.junction_phase_durations(decoded(spark, data_dir, SIGNAL_PHASES))


def zone_pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pollutants move together per zone and day, and which sensors of the dense network disagree."""
    air = distinct_decoded(spark, data_dir, AIR_NETWORK, ["sensor_id", "zone", "pm25", "pm10", "no2", "aqi", "event_time"])
    return reports.zone_pollutant_correlation(quality.valid_air_quality(air))


def zone_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour, zone and type for the operations dashboard."""
    return reports.zone_incident_counts(incident_feed(spark, data_dir))


def zone_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air quality, traffic, incidents and residents per zone and hour."""
    air = distinct_decoded(spark, data_dir, AIR_QUALITY, ["zone", "aqi", "pm25", "event_time"])
    signals = distinct_decoded(spark, data_dir, TRAFFIC_SIGNALS, ["zone", "vehicle_count", "avg_wait_sec", "event_time"])
    gridlocks = detect.gridlock_incidents(detect.wait_streaks(_signals_for_streaks(spark, data_dir)), with_time=True)
    return dashboard_rows(air, signals, gridlocks, read_zone_profile(spark, data_dir))


def zone_dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table after loading the days in ``data_dir``, kept like the ward energy archive."""
    return load_dashboard(zone_dashboard(spark, data_dir), _table_path(spark, data_dir, "zone_dashboard"))


def junction_gridlock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten junctions with the most gridlock incidents per day."""
    return reports.junction_gridlock_ranking(wait_streaks(spark, data_dir))


def route_bunching_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bunching per route and day: incidents, bus pairs, first and last."""
    return reports.route_bunching_summary(_bunching(spark, data_dir))


# ---------------------------------------------------------------- live revisions and models


def ward_energy_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of ward window totals as readings arrive (one per minute of arrival)."""
    meters = distinct_decoded(
        spark, data_dir, SMART_METERS, ["arrival_time", "ward_id", "kwh_reading", "voltage", "power_factor", "event_time"]
    )
    return windows.ward_energy_revisions(meters)


def zone_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour mean AQI per zone, forecast from the previous three hours."""
    return models.zone_aqi_forecast(_valid_air(spark, data_dir))


def gridlock_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk that each junction reading is followed by gridlock within three readings."""
    return models.gridlock_risk(detect.wait_streaks(_signals_for_streaks(spark, data_dir)))


def meter_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters grouped by the daily shape of their consumption (k-means)."""
    return models.meter_load_clusters(dedup_meter_readings(spark, data_dir))
