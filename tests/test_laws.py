"""Laws between jobs over the smallest test tables: outputs partition their inputs."""

from __future__ import annotations

import pytest

from citystream.plans import batch


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _count(spark, name, data_dir):
    return getattr(batch, name)(spark, data_dir).count()


def test_records_split_into_decoded_and_invalid(spark, data_dir):
    decoded = sum(
        _count(spark, n, data_dir)
        for n in ("bus_gps_decoded", "traffic_signals_decoded", "air_quality_decoded", "smart_meters_decoded")
    )
    assert decoded + _count(spark, "invalid_json_records", data_dir) == _count(spark, "topic_dispatch", data_dir)


def test_air_validation_partitions_decoded_rows(spark, data_dir):
    parts = sum(_count(spark, n, data_dir) for n in ("valid_air_quality", "null_metric_records", "aqi_out_of_range"))
    assert parts == _count(spark, "air_quality_decoded", data_dir)


def test_bus_validation_and_enrichment_partition_decoded_rows(spark, data_dir):
    total = _count(spark, "bus_gps_decoded", data_dir)
    assert _count(spark, "valid_bus_gps", data_dir) + _count(spark, "geofence_violations", data_dir) == total
    assert _count(spark, "enriched_gps", data_dir) + _count(spark, "unmapped_routes", data_dir) == total


def test_route_schedule_keeps_latest_version(spark, data_dir):
    rows = batch.current_route_schedule(spark, data_dir).collect()
    assert len({r["route_id"] for r in rows}) == len(rows)
    raw = spark.read.parquet(f"{data_dir}/route_schedule.parquet").collect()
    latest = {}
    for r in raw:
        latest[r["route_id"]] = max(latest.get(r["route_id"], r["updated_at"]), r["updated_at"])
    assert all(r["updated_at"] == latest[r["route_id"]] for r in rows)


def test_archive_backfill_is_idempotent(spark, data_dir):
    first = sorted(map(tuple, batch.ward_energy_archive_backfill(spark, data_dir).collect()), key=repr)
    second = sorted(map(tuple, batch.ward_energy_archive_backfill(spark, data_dir).collect()), key=repr)
    summary = sorted(map(tuple, batch.ward_energy_summary(spark, data_dir).collect()), key=repr)
    assert first == second == summary
