"""Streamed window totals over many small batches lose no reading."""

from __future__ import annotations

from citystream.schemas import SMART_METERS
from citystream.streaming.jobs import Settings, ward_energy
from tests.conftest import raw_rows


def test_each_reading_is_in_a_total_or_in_the_side_table(spark, tmp_path):
    # made-up readings of one meter, by event minute, one micro-batch each; the last ones close all windows
    minutes = [5, 24, 23, 13, 70, 71, 2, 300, 301]
    for i, minute in enumerate(minutes):
        payload = {"meter_id": "MTR-1", "ward_id": "WARD-1", "kwh_reading": 1.0, "timestamp": f"2026-03-02T{minute // 60:02d}:{minute % 60:02d}:00Z"}
        one = raw_rows(spark, "smart_meters", [(minute * 60.0, payload)], partition=i)
        one.coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / SMART_METERS.table))
    settings = Settings(
        input=str(tmp_path / "in"), output=str(tmp_path / "out"), checkpoints=str(tmp_path / "ckpt"), available_now=True, max_files_per_trigger=1
    )
    for query in ward_energy(spark, settings):
        query.awaitTermination()
    history = spark.read.parquet(str(tmp_path / "out" / "ward_energy_history"))
    late = spark.read.parquet(str(tmp_path / "out" / "late_meter_readings"))
    totals = {r["window_start"][-8:-3]: r["total_kwh_consumed"] for r in history.collect()}
    assert totals["00:00"] == 2.0  # minutes 5 and 13
    assert totals["00:15"] == 2.0
    assert [r["event_time"].minute for r in late.collect()] == [2]
