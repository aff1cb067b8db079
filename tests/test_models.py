"""Held-out quality of the learned jobs on the sf0.01 tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from citystream.plans import batch


def test_forecast_beats_repeating_last_hour_within_margin(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = batch.zone_aqi_forecast(spark, data_dir).collect()
    hourly = (
        batch._valid_air(spark, data_dir)
        .where("event_time IS NOT NULL AND zone IS NOT NULL")
        .groupBy("zone", F.date_trunc("hour", "event_time").alias("hour"))
        .agg(F.avg("aqi").alias("mean"))
        .collect()
    )
    means = {(r["zone"], r["hour"]): r["mean"] for r in hourly}
    assert rows
    model_error = sum(abs(r["actual_aqi"] - r["predicted_aqi"]) for r in rows) / len(rows)
    naive_error = sum(abs(r["actual_aqi"] - means[(r["zone"], r["target_hour"] - timedelta(hours=1))]) for r in rows) / len(rows)
    assert model_error <= 1.1 * naive_error


def test_gridlock_risk_ranks_positives_first(spark, data_root):
    rows = batch.gridlock_risk_model(spark, f"{data_root}/sf0.01").select("label", "risk").collect()
    positives = [r["risk"] for r in rows if r["label"]]
    negatives = [r["risk"] for r in rows if not r["label"]]
    assert positives and negatives
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    assert wins / (len(positives) * len(negatives)) >= 0.80


def test_load_clusters_assign_each_meter_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    clusters = batch.meter_load_clusters(spark, data_dir)
    rows = clusters.collect()
    assert len({r["meter_id"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} <= set(range(4))
    assert all(0 <= r["peak_hour"] <= 23 and r["total_kwh"] > 0 for r in rows)
