"""Approximate distinct counts stay within their stated error against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citystream.plans import batch


def _errors(est, exact, keys, est_col):
    cond = [est[k].eqNullSafe(exact[k]) for k in keys]
    joined = est.join(exact, cond).select((F.abs(F.col(est_col) - F.col("exact")) / F.col("exact")).alias("err"))
    return [r["err"] for r in joined.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    meters = batch.distinct_decoded(spark, data_dir, batch.SMART_METERS, ["ward_id", "meter_id", "event_time"])
    meters = meters.where("event_time IS NOT NULL AND meter_id IS NOT NULL")
    exact = meters.groupBy("ward_id", F.to_date("event_time").alias("day")).agg(F.count_distinct("meter_id").alias("exact"))
    bus = batch.distinct_decoded(spark, data_dir, batch.BUS_GPS, ["route_id", "bus_id", "event_time"])
    bus = bus.where("event_time IS NOT NULL AND bus_id IS NOT NULL")
    exact_bus = bus.groupBy("route_id", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count_distinct("bus_id").alias("exact")
    )
    for errors in (
        _errors(batch.ward_distinct_meters_approx(spark, data_dir), exact, ["ward_id", "day"], "meters_estimate"),
        _errors(batch.route_distinct_buses_approx(spark, data_dir), exact_bus, ["route_id", "hour"], "buses_estimate"),
    ):
        assert errors
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
