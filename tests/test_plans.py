"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from citystream.operators import detect
from citystream.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_parsed_once_even_when_filtered(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    df = batch.decoded(spark, data_dir, batch.AIR_QUALITY).where(F.col("aqi") > 300).where(F.col("event_time").isNotNull())
    assert _optimized(df).count("try_parse_json") + _optimized(df).count("parseJson") == 1


def test_scan_reads_only_needed_columns(spark, data_root):
    df = batch.ward_energy_summary(spark, f"{data_root}/sf0.001")
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in _plan(df)


def test_lookups_are_broadcast(spark, data_root):
    df = batch.enriched_gps(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastExchange" in _plan(df)


def test_proximity_join_has_no_cartesian_product(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    bus = batch.distinct_decoded(spark, data_dir, batch.BUS_GPS, ["route_id", "bus_id", "lat", "lon", "event_text", "event_time"])
    plan = _plan(detect.nearby_bus_matches(bus))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ranking_limits_before_the_shuffle(spark, data_root):
    df = batch.junction_gridlock_ranking(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in _plan(df)
