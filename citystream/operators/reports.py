"""Hourly and daily summaries, rankings and approximate statistics.

These are grouped aggregates over decoded, validated or de-duplicated rows.
Every aggregate here is partial-aggregated before its shuffle; the approximate
ones (``percentile_approx``, ``approx_count_distinct``) keep fixed-size sketches
per group, so a hot zone, route or ward costs no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.operators.quality import aqi_outside, missing_metric
from citystream.operators.sequence import last_before, time_chunk

# Relative standard deviation of the distinct-count sketches, and the accuracy
# of the percentile sketches (1 / relative rank error).
DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def hour_of(ts: str = "event_time") -> Column:
    return F.date_trunc("hour", F.col(ts))


def day_of(ts: str = "event_time") -> Column:
    return F.to_date(F.col(ts))


def zone_aqi_percentiles(valid_air: DataFrame) -> DataFrame:
    rows = valid_air.where(F.col("event_time").isNotNull())
    return rows.groupBy("zone", hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("aqi", 0.5, PERCENTILE_ACCURACY).alias("p50_aqi"),
        F.percentile_approx("aqi", 0.95, PERCENTILE_ACCURACY).alias("p95_aqi"),
    )


def junction_wait_percentiles(signals: DataFrame) -> DataFrame:
    rows = signals.where(F.col("event_time").isNotNull() & F.col("avg_wait_sec").isNotNull())
    return rows.groupBy("junction_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("avg_wait_sec", 0.9, PERCENTILE_ACCURACY).cast("int").alias("p90_wait_sec"),
    )


def ward_distinct_meters(meters: DataFrame) -> DataFrame:
    rows = meters.where(F.col("event_time").isNotNull() & F.col("meter_id").isNotNull())
    return rows.groupBy("ward_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("meter_id", DISTINCT_RSD).alias("meters_estimate"),
    )


def route_distinct_buses(bus: DataFrame) -> DataFrame:
    rows = bus.where(F.col("event_time").isNotNull() & F.col("bus_id").isNotNull())
    return rows.groupBy("route_id", hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("bus_id", DISTINCT_RSD).alias("buses_estimate"),
    )


def ward_daily_energy(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("event_time").isNotNull())
    return rows.groupBy("ward_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("meter_id").alias("meters"),
        F.sum("kwh_reading").alias("total_kwh"),
        F.max("voltage").alias("peak_voltage"),
        F.avg("power_factor").alias("avg_power_factor"),
    )


def meter_daily_consumption(readings: DataFrame) -> DataFrame:
    rows = readings.where(F.col("event_time").isNotNull() & F.col("meter_id").isNotNull())
    return rows.groupBy("meter_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("kwh_reading").alias("total_kwh"),
        F.max("kwh_reading").alias("max_kwh"),
        F.count_distinct("ward_id").alias("wards"),
    )


def ward_peak_windows(summary: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` windows per ward and date by energy, ties by earlier start."""
    rows = summary.where(F.col("ward_id").isNotNull() & F.col("total_kwh_consumed").isNotNull())
    w = Window.partitionBy("ward_id", "date").orderBy(F.col("total_kwh_consumed").desc(), F.col("window_start").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("ward_id", "date", F.col("rank").cast("int"), "window_start", "total_kwh_consumed")
    )


def zone_daily_aqi_stats(valid_air: DataFrame) -> DataFrame:
    rows = valid_air.where(F.col("event_time").isNotNull())
    return rows.groupBy("zone", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.avg("aqi").alias("avg_aqi"),
        F.count(F.when(F.col("aqi") > 300, 1)).alias("over_300"),
        F.avg("pm25").alias("avg_pm25"),
    )


def sensor_hourly_health(air: DataFrame) -> DataFrame:
    rows = air.where(F.col("event_time").isNotNull())
    faults = F.count(F.when(missing_metric(), 1))
    return rows.groupBy("sensor_id", hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        faults.alias("faults"),
        F.count(F.when(~missing_metric() & aqi_outside(), 1)).alias("out_of_range"),
        (faults / F.count(F.lit(1))).alias("fault_share"),
    )


def route_hourly_occupancy(bus: DataFrame) -> DataFrame:
    rows = bus.where(F.col("event_time").isNotNull())
    return rows.groupBy("route_id", hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("bus_id").alias("buses"),
        F.avg("occupancy_pct").alias("avg_occupancy"),
        F.count(F.when(F.col("occupancy_pct") >= 90, 1)).alias("crowded"),
    )


def junction_hourly_load(signals: DataFrame) -> DataFrame:
    rows = signals.where(F.col("event_time").isNotNull())
    phased = F.count("signal_phase")
    return rows.groupBy("junction_id", hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("vehicle_count").cast("long").alias("vehicles"),
        F.avg("avg_wait_sec").alias("avg_wait_sec"),
        F.when(phased > 0, F.count(F.when(F.col("signal_phase") == "RED", 1)) / phased).alias("red_share"),
    )


def zone_incident_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per hour, zone and type; input carries each incident's event time."""
    rows = incidents.where(F.col("event_time").isNotNull())
    return rows.groupBy(hour_of().alias("hour"), "zone", "incident_type").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_distinct("entity_id").alias("entities")
    )


def junction_gridlock_ranking(streaks: DataFrame, cycles: int = 3, top: int = 10) -> DataFrame:
    """Per day, the ``top`` junctions by gridlock incidents, then longest streak, then id."""
    per = (
        streaks.where((F.col("streak") >= cycles) & F.col("junction_id").isNotNull())
        .groupBy(day_of().alias("day"), "junction_id")
        .agg(F.count(F.lit(1)).alias("incidents"), F.max("streak").alias("longest_streak"))
    )
    w = Window.partitionBy("day").orderBy(
        F.col("incidents").desc(), F.col("longest_streak").desc(), F.col("junction_id").asc()
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("day", F.col("rank").cast("int"), "junction_id", "incidents", F.col("longest_streak").cast("int"))
    )


def route_bunching_summary(incidents: DataFrame) -> DataFrame:
    """Per route and day: incidents, distinct unordered bus pairs, first and last."""
    pair = F.concat_ws("\u0000", F.least("bus_id", "partner_bus_id"), F.greatest("bus_id", "partner_bus_id"))
    rows = incidents.where(F.col("event_time").isNotNull())
    return rows.groupBy(F.col("entity_id").alias("route_id"), day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct(pair).alias("bus_pairs"),
        F.min("event_time").alias("first_incident"),
        F.max("event_time").alias("last_incident"),
    )


def voltage_surges(readings: DataFrame, nominal_max: float = 240.0) -> DataFrame:
    """Per ward and hour, readings above the nominal supply voltage.

    Counts surge readings and distinct meters affected, with the highest voltage
    seen, for grid operators; wards and hours without a surge have no row.
    """
    rows = readings.where(F.col("event_time").isNotNull() & (F.col("voltage") > F.lit(nominal_max)))
    return rows.groupBy("ward_id", hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("surge_readings"),
        F.count_distinct("meter_id").alias("meters"),
        F.max("voltage").alias("max_voltage"),
    )


def junction_phase_durations(signals: DataFrame) -> DataFrame:
    """Full phases per junction and signal phase, with their shortest, mean and longest duration.

    A phase runs from the reading that first shows it to the next one that shows
    another; the first and last phase of a junction are cut off and don't count.
    Case and surrounding spaces of the phase don't matter.  Of several readings of a
    junction at one time the first delivery counts.
    """
    known = signals.where("junction_id IS NOT NULL AND signal_phase IS NOT NULL AND event_time IS NOT NULL")
    first = F.min(F.struct("arrival_time", "partition", "offset", F.upper(F.trim("signal_phase")).alias("phase")))
    readings = known.groupBy("junction_id", "event_time").agg(first["phase"].alias("signal_phase"))
    scan = (["junction_id"], "__chunk", ["event_time"])
    readings = readings.withColumn("__chunk", time_chunk("event_time", 3600))
    changes = last_before(readings, *scan, F.col("signal_phase"), "before").where("signal_phase != before")
    ended = last_before(changes, *scan, F.struct("event_time", "signal_phase"), "phase").where("phase IS NOT NULL")
    seconds = (F.unix_micros("event_time") - F.unix_micros("phase.event_time")) / F.lit(1e6)
    return ended.groupBy("junction_id", F.col("phase.signal_phase").alias("signal_phase")).agg(
        F.count(F.lit(1)).alias("phases"),
        F.min(seconds).alias("min_seconds"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def zone_pollutant_correlation(air: DataFrame, agrees_from: float = 0.5) -> DataFrame:
    """Per zone and day, how PM2.5, PM10 and NO2 move together, and the sensors that disagree with their zone.

    A sensor disagrees when its PM2.5 and the zone's mean of the same hour correlate
    below ``agrees_from`` over its day.  Undefined correlations (one reading, a constant
    value) are null and no disagreement.  Input: valid readings.
    """
    known = air.where("sensor_id IS NOT NULL AND zone IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND event_time IS NOT NULL")
    rows = known.withColumns({"day": F.to_date("event_time"), "hour": F.date_trunc("hour", "event_time")})

    def correlation(a: str, b: str) -> Column:
        # a constant column leaves rounding errors behind, so its spread is checked on the values
        varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(varies, F.corr(a, b))

    hourly = rows.groupBy("zone", "day", "hour").agg(F.avg("pm25").alias("zone_pm25"))
    paired = rows.select("zone", "day", "hour", "sensor_id", "pm25").join(hourly, ["zone", "day", "hour"])
    by_sensor = paired.groupBy("zone", "day", "sensor_id").agg(correlation("pm25", "zone_pm25").alias("own"))
    differing = F.sort_array(F.collect_list(F.when(F.col("own") < agrees_from, F.col("sensor_id"))))
    sensors = by_sensor.groupBy("zone", "day").agg(F.count(F.lit(1)).alias("sensors"), differing.alias("disagreeing_sensors"))
    pairs = {f"corr_{a}_{b}": correlation(a, b).alias(f"corr_{a}_{b}") for a, b in (("pm25", "pm10"), ("pm25", "no2"), ("pm10", "no2"))}
    zones = rows.groupBy("zone", "day").agg(F.count(F.lit(1)).alias("readings"), *pairs.values())
    return zones.join(sensors, ["zone", "day"]).select("zone", "day", "readings", "sensors", *pairs, "disagreeing_sensors")
