"""Event-time window aggregates: energy, air quality, congestion and ingest rate.

All windows are epoch-aligned and half-open.  The aggregate bodies are the same
for batch and streaming; on a stream the caller adds a watermark first
(:func:`with_watermark`) and chooses the output mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.columns import grid_cell, one_decimal_text, window_text
from citystream.operators.enrich import MAX_BROADCAST_ROWS, bounded_broadcast, distinct_zone_profiles
from citystream.operators.sequence import running_total

CRITICAL_TEXT = "CRITICAL: Enact immediate indoor schooling protocol"
WARNING_TEXT = "WARNING: Restrict outdoor physical activity for vulnerable age groups"


def with_watermark(df: DataFrame, delay: str, column: str = "event_time") -> DataFrame:
    """Bound lateness on a stream; a batch table is returned unchanged."""
    return df.withWatermark(column, delay) if df.isStreaming else df


def ward_energy_summary(meters: DataFrame, size: str = "15 minutes", counts: bool = False) -> DataFrame:
    """Per ward and tumbling window: total kWh, mean power factor, peak voltage.

    Readings without an event time are ignored.  No range cleaning: values count
    as sent.  Bounds are ``yyyy-MM-dd HH:mm:ss`` text, and ``date`` is the start date.
    ``counts`` adds how many ``readings`` and how many ``power_factors`` there were.
    """
    rows = meters.where(F.col("event_time").isNotNull())
    agg = rows.groupBy(F.window("event_time", size).alias("w"), "ward_id").agg(
        F.sum("kwh_reading").alias("total_kwh_consumed"),
        F.avg("power_factor").alias("avg_power_factor"),
        F.max("voltage").alias("peak_voltage"),
        *([F.count(F.lit(1)).alias("readings"), F.count("power_factor").alias("power_factors")] if counts else []),
    )
    return agg.select(
        window_text("w.start").alias("window_start"),
        window_text("w.end").alias("window_end"),
        "ward_id",
        "total_kwh_consumed",
        "avg_power_factor",
        "peak_voltage",
        F.date_format("w.start", "yyyy-MM-dd").alias("date"),
        *(["readings", "power_factors"] if counts else []),
    )


def zone_rolling_aqi(air: DataFrame, size: str = "10 minutes", slide: str = "5 minutes", aqi: str = "aqi") -> DataFrame:
    """Mean AQI per zone over sliding windows; each reading falls in size/slide windows.

    ``aqi`` names the column averaged (nulls are ignored).  ``readings`` counts all
    readings of the window and zone.
    """
    rows = air.where(F.col("event_time").isNotNull())
    agg = rows.groupBy(F.window("event_time", size, slide).alias("w"), "zone").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(aqi).alias("avg_aqi")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "zone", "readings", "avg_aqi"
    )


def health_advisories(
    rolling: DataFrame,
    zones: DataFrame,
    warn: float = 150.0,
    critical: float = 200.0,
    broadcast_limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Advisories for zones whose rolling mean AQI exceeds ``warn``.

    Input: :func:`zone_rolling_aqi` rows.  Joined to the zone profile on the exact
    zone text; above ``critical`` the advisory is critical.  ``alert_time`` is the
    window end.  Aggregating before the join keeps the join input to one row per
    window and zone.
    """
    prof = bounded_broadcast(distinct_zone_profiles(zones), broadcast_limit)
    hot = rolling.where(F.col("avg_aqi") > F.lit(warn))
    return hot.join(prof, hot["zone"] == prof["zone_id"], "inner").select(
        window_text("window_end").alias("alert_time"),
        "zone",
        F.col("avg_aqi").alias("rolling_avg_aqi"),
        "zone_name",
        "population",
        "number_schools",
        F.when(F.col("avg_aqi") > F.lit(critical), F.lit(CRITICAL_TEXT)).otherwise(F.lit(WARNING_TEXT)).alias(
            "health_advisory_text"
        ),
    )


def cell_avg_speed(bus: DataFrame, size: str = "60 seconds", time_col: str = "event_time") -> DataFrame:
    """Mean speed per grid cell and tumbling window, each report weighing the same."""
    rows = bus.where(
        F.col(time_col).isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("speed_kmh").isNotNull()
    )
    agg = rows.groupBy(F.window(time_col, size).alias("w"), grid_cell("lat", "lon").alias("cell")).agg(
        F.count(F.lit(1)).alias("reports"), F.avg("speed_kmh").alias("avg_speed")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cell", "reports", "avg_speed"
    )


def congestion_overrides(speeds: DataFrame, below: float = 10.0, clock: Column | None = None) -> DataFrame:
    """``EXTEND_GREEN_PHASE`` for cells whose window mean speed is below ``below``."""
    return speeds.where(F.col("avg_speed") < F.lit(below)).select(
        (clock if clock is not None else F.current_timestamp()).alias("emitted_at"),
        F.col("cell").alias("zone_id"),
        F.lit("EXTEND_GREEN_PHASE").alias("action"),
        F.concat(F.lit("Congestion detected (Avg speed: "), one_decimal_text("avg_speed"), F.lit(" km/h)")).alias(
            "reason"
        ),
        "window_end",
    )


def ingest_throughput(records: DataFrame, every_seconds: int = 5, chunk_seconds: int = 3600) -> DataFrame:
    """Records received per arrival interval, with the running total and mean rate.

    Input: distinct records with ``arrival_time``.  The running total is carried
    over hour chunks of intervals (:func:`citystream.operators.sequence.running_total`).
    """
    size = f"{every_seconds} seconds"
    per = records.groupBy(F.window("arrival_time", size).alias("w")).agg(F.count(F.lit(1)).alias("records"))
    per = per.select(F.col("w.start").alias("interval_start"), F.col("w.end").alias("interval_end"), "records")
    per = per.withColumn("__chunk", F.floor(F.unix_seconds("interval_start") / F.lit(chunk_seconds)))
    out = running_total(per, "interval_start", "records", "__chunk", "cumulative_records", first_out="__first")
    span = F.unix_micros("interval_end") - F.unix_micros("__first")
    return out.select(
        "interval_start",
        "records",
        (F.col("records") / F.lit(float(every_seconds))).alias("rate_per_sec"),
        "cumulative_records",
        (F.col("cumulative_records") / (span / F.lit(1e6))).alias("mean_rate_per_sec"),
    )


def smog_episodes(rolling: DataFrame, critical: float = 200.0, slide_seconds: int = 300) -> DataFrame:
    """Maximal runs of consecutive critical windows per zone.

    Windows are consecutive when their starts differ by exactly one slide.  A run
    is found as a gap-and-island: the window start minus its rank times the slide
    is constant within a run.  Groups are zones, whose windows per day are
    bounded by the time span.
    """
    crit = rolling.where(F.col("zone").isNotNull() & (F.col("avg_aqi") > F.lit(critical)))
    w = Window.partitionBy("zone").orderBy("window_start")
    island = F.unix_seconds("window_start") - F.row_number().over(w) * F.lit(slide_seconds)
    return (
        crit.withColumn("__island", island)
        .groupBy("zone", "__island")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count(F.lit(1)).alias("windows"),
            F.max("avg_aqi").alias("peak_avg_aqi"),
        )
        .drop("__island")
    )


def ward_energy_revisions(meters: DataFrame, size: str = "15 minutes", trigger_seconds: int = 60) -> DataFrame:
    """Every revision of the ward window totals as readings arrive.

    A live dashboard fed in update mode sees a window's totals revised at each
    trigger that brings new readings for it.  Over a capture the triggers are
    modelled as arrival intervals of ``trigger_seconds``: each (window, ward) gets
    one row per interval in which it received readings, holding the totals over
    all readings that had arrived by the end of that interval.

    Partial sums per (window, ward, interval) are aggregated first; the running
    totals are then windows over those partial rows, which are bounded by the
    number of intervals a window stays open, not by the number of readings.
    """
    rows = meters.where(F.col("event_time").isNotNull())
    trig = F.timestamp_seconds(
        (F.floor(F.unix_seconds("arrival_time") / F.lit(trigger_seconds)) + F.lit(1)) * F.lit(trigger_seconds)
    )
    partial = rows.groupBy(F.window("event_time", size).alias("w"), "ward_id", trig.alias("revision_time")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("kwh_reading").alias("__kwh"),
        F.count("kwh_reading").alias("__kwh_n"),
        F.sum("power_factor").alias("__pf"),
        F.count("power_factor").alias("__pf_n"),
        F.max("voltage").alias("__v"),
    )
    w = Window.partitionBy("w", "ward_id").orderBy("revision_time").rowsBetween(Window.unboundedPreceding, 0)
    kwh_n = F.sum("__kwh_n").over(w)
    pf_n = F.sum("__pf_n").over(w)
    return partial.select(
        window_text("w.start").alias("window_start"),
        window_text("w.end").alias("window_end"),
        "ward_id",
        "revision_time",
        F.sum("__n").over(w).alias("readings"),
        F.when(kwh_n > 0, F.sum("__kwh").over(w)).alias("total_kwh_consumed"),
        F.when(pf_n > 0, F.sum("__pf").over(w) / pf_n).alias("avg_power_factor"),
        F.max("__v").over(w).alias("peak_voltage"),
    )
