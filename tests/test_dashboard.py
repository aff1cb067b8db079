"""The dashboard table against a plain tally of the decoded feeds, and loading days again."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from citystream.cli import main
from citystream.operators.dashboard import load_dashboard
from citystream.plans import batch


def _hour(r):
    return r.zone, r.event_time.replace(minute=0, second=0, microsecond=0)


def _known(rows) -> list:
    return [r for r in rows if r.zone is not None and r.event_time is not None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_equals_a_plain_tally(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    air, roads, incidents, profiles = defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(set)
    for r in _known(batch.air_quality_decoded(spark, data_dir).collect()):
        air[_hour(r)].append(r)
    for r in _known(batch.traffic_signals_decoded(spark, data_dir).collect()):
        roads[_hour(r)].append(r)
    for r in batch.zone_incident_counts(spark, data_dir).collect():
        incidents[r.zone, r.hour, r.incident_type] = r.incidents
    for r in spark.read.parquet(f"{data_dir}/zone_profile.parquet").collect():
        profiles[r.zone_id].add((r.zone_name, r.population))

    def mean(values) -> float | None:
        return sum(values) / len(values) if values else None

    expected = {}
    for zone, hour in air.keys() | roads.keys():
        aqi = [r.aqi for r in air[zone, hour] if None not in (r.aqi, r.pm25) and 0 <= r.aqi <= 500]
        vehicles = [r.vehicle_count for r in roads[zone, hour] if r.vehicle_count is not None]
        waits = [r.avg_wait_sec for r in roads[zone, hour] if r.avg_wait_sec is not None]
        counts = [incidents[zone, hour, kind] for kind in ("AQI_EMERGENCY", "TRAFFIC_GRIDLOCK")]
        for profile in profiles[zone] or {(None, None)}:
            expected[(zone, hour, *profile)] = (mean(aqi), sum(vehicles) if vehicles else None, mean(waits), *counts)
    rows = batch.zone_dashboard_load(spark, data_dir).collect()
    assert {tuple(r)[:4] for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[4:] == pytest.approx(expected[tuple(r)[:4]])


def test_loading_a_day_again_replaces_it(spark, data_root, tmp_path):
    path = str(tmp_path / "dashboard")
    for _ in range(2):
        main(["dashboard", "--data", f"{data_root}/sf0.001", "--out", path])
    rows = batch.zone_dashboard(spark, f"{data_root}/sf0.001")
    n = rows.count()
    assert n > 0 and spark.read.parquet(path).count() == n
    # one more day, then a corrected version of the first
    assert load_dashboard(rows.withColumn("hour", F.col("hour") + F.expr("INTERVAL 7 DAYS")), path).count() == 2 * n
    again = load_dashboard(rows.withColumn("vehicles", F.lit(-1).cast("long")), path)
    assert again.count() == 2 * n and again.where("vehicles = -1").count() == n
