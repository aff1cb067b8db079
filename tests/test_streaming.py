"""Streaming jobs: replayed captures give the batch answers, across restarts too."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from citystream.plans import batch
from citystream.schemas import AIR_QUALITY, BUS_GPS, RAW_SCHEMA, TRAFFIC_SIGNALS
from citystream.streaming.jobs import JSON_TIMESTAMP_FORMAT, Settings, incident_engine

FAR = datetime(2026, 3, 9, tzinfo=timezone.utc)


def _flush_record(topic: str, payload: dict):
    # A made-up record far in the future: it moves the watermark past every
    # buffered reading so a finite replay emits everything.
    return (None, json.dumps(payload).encode(), topic, 99, 0, FAR, 0)


def _replay_folder(spark, data_dir: str, root: str, split: bool) -> None:
    flush = {
        BUS_GPS: {"bus_id": "FLUSH", "route_id": "FLUSH", "timestamp": "2026-03-09T00:00:00Z"},
        TRAFFIC_SIGNALS: {"junction_id": "FLUSH", "avg_wait_sec": 0, "timestamp": "2026-03-09T00:00:00Z"},
        AIR_QUALITY: {"sensor_id": "FLUSH", "aqi": 1, "timestamp": "2026-03-09T00:00:00Z"},
    }
    for feed, payload in flush.items():
        raw = spark.read.parquet(f"{data_dir}/{feed.table}.parquet")
        target = os.path.join(root, feed.table)
        noon = F.lit("2026-03-02 12:00:00").cast("timestamp")
        parts = [raw.where(F.col("timestamp") < noon), raw.where(F.col("timestamp") >= noon)] if split else [raw]
        parts.append(spark.createDataFrame([_flush_record(feed.name, payload)], RAW_SCHEMA))
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(target)


def _run(spark, settings: Settings) -> None:
    for q in incident_engine(spark, settings):
        q.awaitTermination()


def _incidents(spark, out: str) -> list[tuple]:
    schema = "timestamp string, incident_type string, entity_id string, zone string, details string"
    df = spark.read.schema("value string").json(f"{out}/incidents/*").select(F.from_json("value", schema).alias("i"))
    return sorted(tuple(r) for r in df.select("i.*").collect())


def test_incident_engine_replay_matches_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="citystream-replay-")
    _replay_folder(spark, data_dir, os.path.join(root, "in"), split=True)
    settings = Settings(
        input=os.path.join(root, "in"),
        output=os.path.join(root, "out"),
        checkpoints=os.path.join(root, "ckpt"),
        available_now=True,
        max_files_per_trigger=1,
    )
    _run(spark, settings)
    expected = sorted(tuple(r) for r in batch.incident_engine(spark, data_dir).collect())
    assert _incidents(spark, settings.output) == expected


def test_incident_engine_restart_keeps_state(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="citystream-restart-")
    staged = os.path.join(root, "staged")
    _replay_folder(spark, data_dir, staged, split=True)
    inbox = os.path.join(root, "in")
    settings = Settings(
        input=inbox,
        output=os.path.join(root, "out"),
        checkpoints=os.path.join(root, "ckpt"),
        available_now=True,
    )
    tables = [BUS_GPS.table, TRAFFIC_SIGNALS.table, AIR_QUALITY.table]
    for half in (0, 1):
        for table in tables:
            files = sorted(
                (f for f in os.listdir(os.path.join(staged, table)) if f.endswith(".parquet")),
                key=lambda f: os.path.getmtime(os.path.join(staged, table, f)),
            )
            chosen = files[:1] if half == 0 else files[1:]
            os.makedirs(os.path.join(inbox, table), exist_ok=True)
            for name in chosen:
                os.link(os.path.join(staged, table, name), os.path.join(inbox, table, name))
        _run(spark, settings)
    expected = sorted(tuple(r) for r in batch.incident_engine(spark, data_dir).collect())
    assert _incidents(spark, settings.output) == expected


def test_ward_energy_drops_late_readings_and_emits_closed_windows(spark):
    # Four micro-batches of made-up meter readings (event minutes):
    # [0, 1, 20], [50], [51], [2, 52].  With 15-minute windows and a 10-minute
    # watermark, minute 2 arrives after its window closed and is dropped.
    from citystream.schemas import SMART_METERS
    from tests.conftest import raw_rows

    root = tempfile.mkdtemp(prefix="citystream-late-")
    inbox = os.path.join(root, "in", SMART_METERS.table)
    batches = [[0, 1, 20], [50], [51], [2, 52]]
    offset = 0
    for minutes in batches:
        payloads = [
            (m * 60.0, {"meter_id": f"M{offset + i}", "ward_id": "WARD-1", "kwh_reading": 1.0, "voltage": 230.0,
                        "power_factor": 0.9, "timestamp": f"2026-03-02T00:{m:02d}:00Z"})
            for i, m in enumerate(minutes)
        ]
        df = raw_rows(spark, "smart_meters", payloads).withColumn("offset", F.col("offset") + offset)
        df.coalesce(1).write.mode("append").parquet(inbox)
        offset += len(minutes)
    settings = Settings(
        input=os.path.join(root, "in"),
        output=os.path.join(root, "out"),
        checkpoints=os.path.join(root, "ckpt"),
        available_now=True,
        max_files_per_trigger=1,
    )
    from citystream.streaming.jobs import ward_energy

    for q in ward_energy(spark, settings):
        q.awaitTermination()
    history = spark.read.parquet(os.path.join(settings.output, "ward_energy_history"))
    closed = {r["window_start"]: r["total_kwh_consumed"] for r in history.collect()}
    assert closed == {"2026-03-02 00:00:00": 2.0, "2026-03-02 00:15:00": 1.0}
    schema = "window_start string, total_kwh_consumed double"
    revisions = spark.read.schema("value string").json(os.path.join(settings.output, "ward_energy_summary", "*"))
    live = [tuple(r) for r in revisions.select(F.from_json("value", schema).alias("v")).select("v.*").collect()]
    assert sorted(t for w, t in live if w == "2026-03-02 00:45:00") == [1.0, 2.0, 3.0]
    late = spark.read.parquet(os.path.join(settings.output, "late_meter_readings")).collect()
    assert [(r["event_time"].minute, r["watermark"].minute) for r in late] == [(2, 41)]


def test_sla_processor_stream_matches_batch(spark, data_root):
    from citystream.streaming.jobs import sla_processor

    data_dir = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="citystream-sla-")
    for table in (AIR_QUALITY.table, TRAFFIC_SIGNALS.table, BUS_GPS.table):
        spark.read.parquet(f"{data_dir}/{table}.parquet").coalesce(1).write.parquet(os.path.join(root, "in", table))
    settings = Settings(
        input=os.path.join(root, "in"), output=os.path.join(root, "out"), checkpoints=os.path.join(root, "ckpt"),
        available_now=True,
    )
    for q in sla_processor(spark, settings):
        q.awaitTermination()
    streamed = {}
    for topic in ("alerts.incidents", "traffic_signals.control", "dashboard.bus-locations"):
        streamed[topic] = spark.read.schema("value string").json(os.path.join(settings.output, topic)).count()
    expected = {r["output_topic"]: r["n"] for r in batch.sla_processor(spark, data_dir).groupBy("output_topic").agg(F.count("*").alias("n")).collect()}
    assert streamed == {topic: expected.get(topic, 0) for topic in streamed}


def test_dead_letter_stream_matches_batch(spark, data_root):
    from citystream.streaming.jobs import dead_letter_router

    data_dir = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="citystream-dlq-")
    for table in (AIR_QUALITY.table, BUS_GPS.table):
        spark.read.parquet(f"{data_dir}/{table}.parquet").coalesce(1).write.parquet(os.path.join(root, "in", table))
    settings = Settings(
        input=os.path.join(root, "in"), output=os.path.join(root, "out"), checkpoints=os.path.join(root, "ckpt"),
        available_now=True,
    )
    for q in dead_letter_router(spark, settings):
        q.awaitTermination()
    schema = "original_topic string, partition int, offset long, error_reason string, raw_payload string"
    streamed = spark.read.schema("value string").json(os.path.join(settings.output, "dlq")).select(
        F.from_json("value", schema).alias("d")
    ).select("d.*")
    expected = batch.dead_letter_router(spark, data_dir).drop("failed_at")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))


def test_durable_air_ingest_stream_counts_each_reading_once(spark, data_root):
    from citystream.streaming.jobs import durable_air_ingest

    data_dir = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="citystream-durable-")
    spark.read.parquet(f"{data_dir}/{AIR_QUALITY.table}.parquet").coalesce(1).write.parquet(
        os.path.join(root, "in", AIR_QUALITY.table)
    )
    settings = Settings(
        input=os.path.join(root, "in"), output=os.path.join(root, "out"), checkpoints=os.path.join(root, "ckpt"),
        available_now=True,
    )
    for q in durable_air_ingest(spark, settings):
        q.awaitTermination()
    streamed = spark.read.parquet(os.path.join(settings.output, "air_quality_readings"))
    expected = batch.durable_air_ingest(spark, data_dir)

    def keys(df):
        return sorted((r[0] or "", str(r[1]), r[2]) for r in df.select("sensor_id", "event_time", "is_fault").collect())

    assert keys(streamed) == keys(expected)


def test_latest_positions_upsert_feed_matches_batch(spark, data_root):
    from pyspark.sql import Window

    from citystream.streaming.jobs import latest_bus_positions

    data_dir = f"{data_root}/odd"
    root = tempfile.mkdtemp(prefix="citystream-latest-")
    raw = spark.read.parquet(f"{data_dir}/{BUS_GPS.table}.parquet")
    noon = F.lit("2026-03-02 12:00:00").cast("timestamp")
    for part in (raw.where(F.col("timestamp") < noon), raw.where(F.col("timestamp") >= noon)):
        part.coalesce(1).write.mode("append").parquet(os.path.join(root, "in", BUS_GPS.table))
    settings = Settings(
        input=os.path.join(root, "in"), output=os.path.join(root, "out"), checkpoints=os.path.join(root, "ckpt"),
        available_now=True, max_files_per_trigger=1,
    )
    for q in latest_bus_positions(spark, settings):
        q.awaitTermination()
    schema = "route_id string, bus_id string, lat double, lon double, event_time timestamp, first_seen timestamp, partition int, offset long"
    revisions = (
        spark.read.schema("key string, value string, batch int")
        .json(os.path.join(settings.output, "latest_bus_positions"))
        .select("key", "batch", F.from_json("value", schema, {"timestampFormat": JSON_TIMESTAMP_FORMAT}).alias("v"))
    )
    last = revisions.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy(F.col("batch").desc())))
    current = sorted(map(tuple, last.where("rn = 1").select("v.*").collect()), key=repr)
    expected = sorted(map(tuple, batch.latest_bus_positions(spark, data_dir).collect()), key=repr)
    assert current == expected


def test_incident_engine_over_many_small_batches_matches_batch(spark, data_root, tmp_path):
    # Captures have records that arrive hours late, so the delays are set above that.
    data_dir = f"{data_root}/sf0.001"
    source = tmp_path / "in"
    for feed, payload in {
        BUS_GPS: {"bus_id": "FLUSH", "route_id": "FLUSH", "timestamp": "2026-03-09T00:00:00Z"},
        TRAFFIC_SIGNALS: {"junction_id": "FLUSH", "avg_wait_sec": 0, "timestamp": "2026-03-09T00:00:00Z"},
        AIR_QUALITY: {"sensor_id": "FLUSH", "aqi": 1, "timestamp": "2026-03-09T00:00:00Z"},
    }.items():
        raw = spark.read.parquet(f"{data_dir}/{feed.table}.parquet")
        bounds = raw.approxQuantile("offset", [0.2, 0.4, 0.6, 0.8], 0.0)
        part = sum((F.col("offset") > b).cast("int") for b in bounds)
        for i in range(5):
            raw.where(part == i).coalesce(1).write.mode("append").parquet(str(source / feed.table))
        last = spark.createDataFrame([_flush_record(feed.name, payload)], RAW_SCHEMA)
        last.coalesce(1).write.mode("append").parquet(str(source / feed.table))
    day = 86_400.0
    settings = Settings(
        input=str(source), output=str(tmp_path / "out"), checkpoints=str(tmp_path / "ckpt"), available_now=True,
        max_files_per_trigger=1, thresholds={"signal_delay_s": day, "bus_delay_s": day},
    )
    _run(spark, settings)
    expected = sorted(tuple(r) for r in batch.incident_engine(spark, data_dir).collect())
    assert _incidents(spark, settings.output) == expected


def test_late_records_keep_their_alerts_and_readings(spark, tmp_path):
    # Made-up readings, one micro-batch each: the third is a day late, the last a copy of the first.
    from citystream.streaming.jobs import durable_air_ingest, sla_processor
    from tests.conftest import iso, raw_rows

    times = [86_400, 90_000, 60, 86_400]
    for i, t in enumerate(times):
        payload = {"sensor_id": "S", "zone": "Z", "aqi": 400, "pm25": 1.0, "timestamp": iso(t)}
        one = raw_rows(spark, "air_quality", [(t, payload)], partition=i)
        one.coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / AIR_QUALITY.table))
    for table in (BUS_GPS.table, TRAFFIC_SIGNALS.table):
        raw_rows(spark, "other", [b"{}"]).write.parquet(str(tmp_path / "in" / table))
    for job in (sla_processor, durable_air_ingest):
        settings = Settings(
            input=str(tmp_path / "in"), output=str(tmp_path / job.__name__), checkpoints=str(tmp_path / "ckpt" / job.__name__),
            available_now=True, max_files_per_trigger=1, thresholds={"dedup_minutes": 120},
        )
        for query in job(spark, settings):
            query.awaitTermination()
    assert spark.read.schema("value string").json(str(tmp_path / "sla_processor" / "alerts.incidents")).count() == 4
    kept = spark.read.parquet(str(tmp_path / "durable_air_ingest" / "air_quality_readings"))
    assert sorted(r["partition"] for r in kept.collect()) == [0, 1, 2]
