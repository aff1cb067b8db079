"""The city dashboard: air, traffic, incidents and residents per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.operators.archive import read_partitioned, write_partitioned
from citystream.operators.enrich import bounded_broadcast
from citystream.operators.quality import LIMITS, Limits, aqi_outside, missing_metric

KEYS = ["zone", "hour"]


def _by_hour(rows: DataFrame):
    known = rows.where("zone IS NOT NULL AND event_time IS NOT NULL")
    return known.groupBy("zone", F.date_trunc("hour", "event_time").alias("hour"))


def zone_dashboard(air: DataFrame, signals: DataFrame, gridlocks: DataFrame, zones: DataFrame, aqi_limit: float = 300, limits: Limits = LIMITS) -> DataFrame:
    """One row per zone and hour that either feed was heard in, times the zone's distinct profiles.

    Each feed is reduced to its hours first, so what is joined is small.  The mean AQI
    is that of valid readings; emergencies count readings above ``aqi_limit`` and
    ``gridlocks`` holds the incidents of the gridlock detector.
    """
    valid = ~missing_metric() & ~aqi_outside(*limits.aqi)
    in_air = _by_hour(air).agg(F.avg(F.when(valid, F.col("aqi"))).alias("avg_aqi"), F.count(F.when(F.col("aqi") > aqi_limit, 1)).alias("aqi_emergencies"))
    on_roads = _by_hour(signals).agg(F.sum("vehicle_count").alias("vehicles"), F.avg("avg_wait_sec").alias("avg_wait_sec"))
    jams = _by_hour(gridlocks).agg(F.count(F.lit(1)).alias("gridlocks"))
    profiles = bounded_broadcast(zones.select(F.col("zone_id").alias("zone"), "zone_name", "population").distinct())
    none = F.lit(0).cast("long")
    return in_air.join(on_roads, KEYS, "full").join(jams, KEYS, "left").join(profiles, "zone", "left").select(
        *KEYS, "zone_name", "population", "avg_aqi", "vehicles", "avg_wait_sec",
        F.coalesce("aqi_emergencies", none).alias("aqi_emergencies"), F.coalesce("gridlocks", none).alias("gridlocks"),
    )


def load_dashboard(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the dashboard table at ``path``, by day, and return what the table then holds.

    The days that ``rows`` has are replaced as a whole; all others stay.
    """
    write_partitioned(rows.withColumn("day", F.to_date("hour")), path, ["day"])
    return read_partitioned(rows.sparkSession, path, rows.schema)
