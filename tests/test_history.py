"""Merging late meter readings into the stored ward energy history."""

from __future__ import annotations

from collections import Counter

import pytest

from citystream.operators.history import HISTORY_SCHEMA, merge_readings, read_history
from citystream.plans import batch
from citystream.schemas import SMART_METERS
from citystream.streaming import jobs
from tests.conftest import T0
from tests.test_live_jobs import add_files, run, settings_in

TOTALS = ["total_kwh_consumed", "avg_power_factor", "peak_voltage"]


def totals(rows) -> dict:
    return {(r.window_start, r.window_end, r.ward_id, r.date): tuple(r[c] for c in TOTALS) for r in rows.collect()}


def assert_equal(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for key, values in found.items():
        assert values == pytest.approx(expected[key])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_readings_complete_their_windows(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    late = {(r.partition, r.offset) for r in batch.late_meter_readings(spark, data_dir).collect()}
    counts, before = Counter(), {}
    for r in batch.smart_meters_decoded(spark, data_dir).collect():
        if r.event_time is None:
            continue
        start = r.event_time.replace(minute=r.event_time.minute // 15 * 15, second=0, microsecond=0)
        key = str(start), r.ward_id
        if (r.partition, r.offset) in late:
            counts[key] += 1
        elif r.kwh_reading is not None:
            before[key] = before.get(key, 0) + r.kwh_reading
    rows = batch.ward_energy_late_merge(spark, data_dir)
    complete = totals(batch.ward_energy_summary(spark, data_dir))
    assert_equal(totals(rows), {k: v for k, v in complete.items() if (k[0], k[2]) in counts})
    found = {(r.window_start, r.ward_id): r for r in rows.collect()}
    assert {k: r.late_readings for k, r in found.items()} == counts
    for key, r in found.items():
        assert r.stored_kwh == pytest.approx(before.get(key))


def test_a_batch_is_merged_once_and_leaves_other_partitions_alone(spark, tmp_path):
    path = str(tmp_path / "history")
    schema = "ward_id string, kwh_reading double, power_factor double, voltage double, event_time timestamp"

    def merge(batch_id: int, *readings) -> list:
        rows = spark.createDataFrame(readings, schema)
        return merge_readings(rows, path, batch_id).collect()

    merge(0, ("A", 1.0, 0.5, 230.0, T0), (None, 2.0, None, None, T0), ("", None, 1.0, None, T0), ("B", 9.0, 1.0, 1.0, T0))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "history").glob("**/ward_id_is=*B/*.parquet")}
    more = [("A", 3.0, 1.0, 220.0, T0), (None, None, None, 240.0, T0), ("", 4.0, None, None, T0), ("C", None, None, None, T0), ("C", None, None, None, None)]
    changed = {r.ward_id: (r.late_readings, r.stored_kwh, *(r[c] for c in TOTALS)) for r in merge(1, *more)}
    assert changed == {"A": (1, 1.0, 4.0, 0.75, 230.0), None: (1, 2.0, 2.0, None, 240.0), "": (1, None, 4.0, 1.0, None), "C": (1, None, None, None, None)}
    state = sorted(map(str, read_history(spark, path).collect()))
    assert merge(1, *more) == [] and sorted(map(str, read_history(spark, path).collect())) == state
    assert files and {p: p.stat().st_mtime_ns for p in (tmp_path / "history").glob("**/ward_id_is=*B/*.parquet")} == files
    assert merge(2) == [] and len(state) == 5


def test_the_streamed_history_is_complete_after_a_stop(spark, data_root, tmp_path):
    settings = settings_in(tmp_path)
    for part in range(2):
        add_files(spark, f"{data_root}/odd", tmp_path, SMART_METERS, part, 2)
        run(jobs.ward_energy_late_merge(spark, settings))
    stored = read_history(spark, f"{settings.output}/complete_ward_energy").select(*HISTORY_SCHEMA.fieldNames())
    assert_equal(totals(stored), totals(batch.ward_energy_summary(spark, f"{data_root}/odd")))
