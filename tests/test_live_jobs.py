"""Streaming jobs that follow changes, return records and measure themselves."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from citystream.operators.archive import read_partitioned
from citystream.plans import batch
from citystream.schemas import AIR_QUALITY, BUS_GPS, ROUTE_SCHEDULE_SCHEMA, SMART_METERS, TRAFFIC_SIGNALS
from citystream.session import state_partitions
from citystream.streaming import jobs
from tests.conftest import T0, iso, raw_rows


def settings_in(folder, **more) -> jobs.Settings:
    return jobs.Settings(input=str(folder / "in"), output=str(folder / "out"), checkpoints=str(folder / "ckpt"), available_now=True, **more)


def run(queries) -> None:
    for query in queries:
        query.awaitTermination()


def messages(spark, settings, feed: str) -> list[dict]:
    rows = spark.read.schema("key string, value string").json(f"{settings.output}/{feed}").collect()
    return [json.loads(r.value) | ({"key": r.key} if r.key is not None else {}) for r in rows]


def add_files(spark, data_dir, folder, feed, part: int, parts: int) -> None:
    """The ``part``-th of ``parts`` slices of a capture by arrival time, as one more file."""
    raw = spark.read.parquet(f"{data_dir}/{feed.table}.parquet")
    bounds = raw.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    slot = sum(((F.unix_micros("timestamp") > b).cast("int") for b in bounds), F.lit(0))
    raw.where(slot == part).coalesce(1).write.mode("append").parquet(str(folder / "in" / feed.table))


def test_schedule_versions_replayed_in_time_match_batch(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    spark.read.parquet(f"{data_dir}/route_schedule.parquet").write.parquet(str(tmp_path / "schedule"))
    settings = settings_in(tmp_path)
    for part in range(2):  # the second run resumes with the versions in its state
        add_files(spark, data_dir, tmp_path, BUS_GPS, part, 2)
        versions = spark.readStream.schema(ROUTE_SCHEDULE_SCHEMA).parquet(str(tmp_path / "schedule"))
        run(jobs.live_schedule_enrichment(spark, settings, versions))
    got = {(m["partition"], m["offset"]): (m["route_name"], m["scheduled_arrival_time"], m["terminal"]) for m in messages(spark, settings, "transit.scheduled_gps")}
    rows = batch.live_schedule_enrichment(spark, data_dir).collect()
    assert got == {(r.partition, r.offset): (r.route_name, r.scheduled_arrival_time, r.terminal) for r in rows}
    other = {(m["partition"], m["offset"]) for m in messages(spark, settings, "transit.unscheduled")}
    every = {(r.partition, r.offset) for r in batch.bus_gps_decoded(spark, data_dir).collect()}
    assert other == every - got.keys()


def test_a_version_written_while_the_stream_runs_applies_to_later_arrivals(spark, tmp_path):
    # made-up reports of one route, and two versions of its schedule
    def report(i: int, seconds: int) -> None:
        payload = {"bus_id": f"B{i}", "route_id": "R", "timestamp": iso(seconds)}
        raw_rows(spark, "bus_gps", [(seconds, payload)], partition=i).write.mode("append").parquet(str(tmp_path / "in" / BUS_GPS.table))

    def version(name: str, seconds: int) -> None:
        row = spark.createDataFrame([("R", name, None, None)], "route_id string, route_name string, scheduled_arrival_time string, terminal string")
        at = F.timestamp_micros(F.lit(int((T0.timestamp() + seconds) * 1e6)))
        row.withColumn("updated_at", at).write.mode("append").parquet(str(tmp_path / "schedule"))

    version("old", 0)
    report(0, 10)
    settings = settings_in(tmp_path)
    settings.available_now = False
    [query] = jobs.live_schedule_enrichment(spark, settings, spark.readStream.schema(ROUTE_SCHEDULE_SCHEMA).parquet(str(tmp_path / "schedule")))
    try:
        query.processAllAvailable()
        version("new", 100)
        query.processAllAvailable()
        report(1, 200)
        report(2, 50)  # arrived before the new version, read after it
        query.processAllAvailable()
    finally:
        query.stop()
    got = {m["bus_id"]: (m["route_name"], m["key"]) for m in messages(spark, settings, "transit.scheduled_gps")}
    assert got == {"B0": ("old", "R"), "B1": ("new", "R"), "B2": ("old", "R")}


def test_recovered_letters_return_once_and_the_rest_stays(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    settings = settings_in(tmp_path)
    for part in range(2):
        for feed in (AIR_QUALITY, BUS_GPS):
            add_files(spark, data_dir, tmp_path, feed, part, 2)
        run(jobs.dead_letter_recovery(spark, settings))
    run(jobs.dead_letter_recovery(spark, settings))  # nothing new: nothing returned twice
    run(jobs.dead_letter_router(spark, settings))
    rows = batch.dead_letter_recovery(spark, data_dir).collect()
    for feed, valid in ((AIR_QUALITY, batch.valid_air_quality), (BUS_GPS, batch.valid_bus_gps)):
        back = {(r.partition, r.offset) for r in rows if r.recovered and r.original_topic == feed.name}
        passed = {(r.partition, r.offset) for r in valid(spark, data_dir).collect()}
        feed_now = messages(spark, settings, f"valid/{feed.name}")  # both jobs write to it
        assert sorted((m["partition"], m["offset"]) for m in feed_now) == sorted([*back, *passed])
        assert len({frozenset(m) for m in feed_now}) == 1
    kept = spark.read.parquet(f"{settings.output}/quarantine").collect()
    assert sorted((r.original_topic, r.partition, r.offset) for r in kept) == sorted(tuple(r)[:3] for r in rows if not r.recovered)


def test_validation_limits_are_settings(spark, tmp_path):
    # made-up readings around limits other than the usual ones
    air = [{"aqi": a, "pm25": 1.0, "sensor_id": str(a)} for a in (5, 20, 60)]
    bus = [{"lat": lat, "lon": 10.5, "bus_id": str(lat)} for lat in (50.5, 18.5)]
    for feed, own in ((AIR_QUALITY, air), (BUS_GPS, bus)):
        raw_rows(spark, feed.name, own).write.parquet(str(tmp_path / "in" / feed.table))
    limits = {"aqi_min": 10, "aqi_max": 50, "lat_min": 50, "lat_max": 51, "lon_min": 10, "lon_max": 11}
    settings = settings_in(tmp_path, thresholds=limits)
    run(jobs.dead_letter_router(spark, settings))
    assert [m["aqi"] for m in messages(spark, settings, "valid/air_quality")] == [20]
    assert [m["lat"] for m in messages(spark, settings, "valid/bus_gps")] == [50.5]
    assert len(messages(spark, settings, "dlq")) == 3


def test_copies_count_once_whatever_the_number_of_state_partitions(spark, tmp_path):
    # made-up bus reports; the second batch repeats the records of the first
    for _ in range(2):
        raw_rows(spark, "bus_gps", [(i, {"bus_id": str(i), "timestamp": iso(i)}) for i in range(20)]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / BUS_GPS.table))
    for feed in (AIR_QUALITY, TRAFFIC_SIGNALS):
        raw_rows(spark, feed.name, [b"{}"]).write.parquet(str(tmp_path / "in" / feed.table))
    settings = settings_in(tmp_path, max_files_per_trigger=1)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 2):
        started = jobs.sla_processor(spark, settings)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    run(started)
    assert {op["numShufflePartitions"] for p in started[0].recentProgress for op in p["stateOperators"]} == {2}
    assert sorted(int(m["bus_id"]) for m in messages(spark, settings, "dashboard.bus-locations")) == list(range(20))


def test_history_keeps_empty_and_missing_wards_apart(spark, tmp_path):
    # made-up readings: two odd ward ids, and a later reading that closes their window
    payloads = [(s, {"ward_id": w, "meter_id": "M", "kwh_reading": k, "timestamp": iso(s)}) for s, w, k in ((0, "", 1.0), (1, None, 2.0), (90_000, "W", 9.0))]
    for i, one in enumerate(payloads):
        raw_rows(spark, "smart_meters", [one], partition=i).write.mode("append").parquet(str(tmp_path / "in" / SMART_METERS.table))
    settings = settings_in(tmp_path, max_files_per_trigger=1)
    run(jobs.ward_energy(spark, settings))
    path = f"{settings.output}/ward_energy_history"
    schema = spark.read.parquet(path).select("ward_id", "total_kwh_consumed").schema
    assert {(r.ward_id, r.total_kwh_consumed) for r in read_partitioned(spark, path, schema).collect()} == {("", 1.0), (None, 2.0)}


def test_latest_positions_of_missing_and_empty_ids_have_their_own_keys(spark, tmp_path):
    # made-up ids that are easily confused
    ids = [(None, "B"), ("", "B"), ("a|b", "c"), ("a", "b|c"), ("null", "B")]
    payloads = [(i, {"route_id": r, "bus_id": b, "lat": 18.5, "lon": 73.5, "timestamp": iso(i)}) for i, (r, b) in enumerate(ids)]
    raw_rows(spark, "bus_gps", payloads).write.parquet(str(tmp_path / "in" / BUS_GPS.table))
    settings = settings_in(tmp_path)
    run(jobs.latest_bus_positions(spark, settings))
    assert len({m["key"] for m in messages(spark, settings, "latest_bus_positions")}) == len(ids)


def test_delays_and_triggers_follow_the_source():
    capture, live = jobs.Settings("o", "c", input="i"), jobs.Settings("o", "c", kafka_servers="broker")
    assert (capture.lateness("bus_delay_s", 5), live.lateness("bus_delay_s", 5)) == (43_200, 5)
    assert (capture.lateness("dedup_minutes", 60, 60), live.lateness("dedup_minutes", 60, 60)) == (720, 60)
    assert jobs.Settings("o", "c", input="i", thresholds={"bus_delay_s": 7}).lateness("bus_delay_s", 5) == 7
