"""Long-running streaming jobs, wired from source to sinks.

Every job reads captured or live records with the message-log columns, decodes
them with the declared payload schemas and starts one or more streaming queries,
each with its own checkpoint so it resumes from its saved offsets and state
after a stop.  Topics, paths and thresholds are settings (:class:`Settings`).

The source is either a folder of capture files per topic (``<input>/<table>``,
Parquet with the message-log columns) or a Kafka subscription.  Sinks are JSON
or Parquet folders, or Kafka topics when ``kafka_servers`` is set.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citystream.operators import alerts, detect, enrich, quality, recovery, windows
from citystream.operators.archive import folder_names
from citystream.operators.history import merge_readings
from citystream.schemas import AIR_QUALITY, BUS_GPS, FEEDS, SMART_METERS, TRAFFIC_SIGNALS, Feed
from citystream.session import configure_streaming as configure
from citystream.sources.decode import decode_feed, parse_records
from citystream.sources.raw import kafka_stream, raw_stream
from citystream.streaming.copies import once_within
from citystream.streaming.detectors import bunching_stream, wait_streaks_stream
from citystream.streaming.latency import record_latency
from citystream.streaming.schedule import with_live_schedule

#: Captures hold records that arrived up to eight hours late; a live topic's come within seconds or minutes.
CAPTURE_LATENESS_S = 12 * 3600


@dataclass
class Settings:
    """Where a job reads and writes, and its thresholds.

    ``topics`` names the input topic of each feed; ``output_topics`` renames the
    topics that a job writes, by their built-in names.  ``triggers`` sets the trigger
    of single queries, ``trigger`` that of all others.
    """

    output: str
    checkpoints: str
    input: str | None = None
    kafka_servers: str | None = None
    topics: dict[str, str] = field(default_factory=lambda: {name: name for name in FEEDS})
    output_topics: dict[str, str] = field(default_factory=dict)
    starting_offsets: str | None = None
    trigger: str | None = None
    triggers: dict[str, str] = field(default_factory=dict)
    available_now: bool = False
    max_files_per_trigger: int | None = None
    thresholds: dict[str, float] = field(default_factory=dict)
    sink_profile: str = "durable"

    def threshold(self, name: str, default: float) -> float:
        return float(self.thresholds.get(name, default))

    def lateness(self, name: str, live: float, unit_s: int = 1) -> int:
        """How long to wait for late records: ``live`` for a subscription, above the captures' lateness for a replay."""
        return int(self.threshold(name, live if self.kafka_servers else CAPTURE_LATENESS_S / unit_s))

    def limits(self) -> quality.Limits:
        """The validation limits ``aqi_min``, ``aqi_max``, ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max``."""
        usual = quality.LIMITS
        return quality.Limits(
            *[tuple(self.threshold(f"{name}_{end}", v) for end, v in zip(("min", "max"), getattr(usual, name), strict=True)) for name in ("aqi", "lat", "lon")]
        )


def _path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def subscribe(spark: SparkSession, settings: Settings, feeds: list[Feed], start: str = "earliest") -> DataFrame:
    """One subscription to several feeds; branches select records by topic.

    ``start`` is the job's default starting point in a topic; the settings may
    override it.  Capture folders are always read from their first file.
    """
    if settings.kafka_servers:
        topics = [settings.topics.get(f.name, f.name) for f in feeds]
        records = kafka_stream(spark, settings.kafka_servers, topics, settings.starting_offsets or start)
        rename = F.col("topic")
        for f in feeds:
            rename = F.when(F.col("topic") == settings.topics.get(f.name, f.name), F.lit(f.name)).otherwise(rename)
        return records.withColumn("topic", rename)
    out = None
    for f in feeds:
        # A capture folder is one topic, whatever name the broker gave it.
        df = raw_stream(spark, _path(settings.input, f.table), settings.max_files_per_trigger).withColumn("topic", F.lit(f.name))
        out = df if out is None else out.unionByName(df)
    return out


def branch(records: DataFrame, feed: Feed) -> DataFrame:
    return decode_feed(records.where(F.col("topic") == feed.name), feed)


def parse_together(records: DataFrame, feeds: list[Feed]) -> DataFrame:
    """Records of several feeds parsed once, with the fields of all of them; those of another feed are null."""
    fields = {name: kind for feed in feeds for name, kind in feed.fields}
    return parse_records(records, Feed("", "", "", tuple(fields.items())))


def of_feed(rows: DataFrame, feed: Feed) -> DataFrame:
    """The well-formed rows of one feed of :func:`parse_together`, as :func:`branch` gives them."""
    columns = ["partition", "offset", "arrival_time", *feed.columns, "event_text", "event_time"]
    return rows.where(F.col("well_formed") & (F.col("topic") == feed.name)).select(*columns)


def _writer(df: DataFrame, settings: Settings, name: str, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", _path(settings.checkpoints, name)).queryName(name)
    if settings.available_now:
        w = w.trigger(availableNow=True)
    elif trigger := settings.triggers.get(name, settings.trigger):
        w = w.trigger(processingTime=trigger)
    return w


# Producer settings of the two sink profiles: "durable" waits for all replicas and
# keeps writes idempotent and ordered; "throughput" batches and compresses.
SINK_PROFILES = {
    "durable": {
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.max.in.flight.requests.per.connection": "1",
    },
    "throughput": {
        "kafka.acks": "1",
        "kafka.linger.ms": "5",
        "kafka.batch.size": "32768",
        "kafka.compression.type": "lz4",
    },
}


# Timestamps in message bodies keep all six fraction digits and the offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_records(df: DataFrame, key: str | None = None, keep_nulls: bool = True) -> DataFrame:
    """Rows as message records: a JSON ``value`` and an optional ``key``."""
    options = {"ignoreNullFields": "false" if keep_nulls else "true", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    value = F.to_json(F.struct(*df.columns), options)
    cols = [value.alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def publish(
    df: DataFrame,
    settings: Settings,
    name: str,
    key: str | None = None,
    mode: str = "append",
    topic: str | None = None,
) -> StreamingQuery:
    """Write a feed as JSON records: to a Kafka topic, or to ``<output>/<name>``.

    ``name`` names the query, its checkpoint and its folder; several queries may
    share one Kafka ``topic`` (by default the name, with ``/`` read as ``.``).
    """
    records = to_records(df, key)
    topic = topic or name.replace("/", ".")
    if settings.kafka_servers:
        writer = (
            _writer(records, settings, name, mode)
            .format("kafka")
            .option("kafka.bootstrap.servers", settings.kafka_servers)
            .option("topic", settings.output_topics.get(topic, topic))
        )
        for key, value in SINK_PROFILES[settings.sink_profile].items():
            writer = writer.option(key, value)
        return writer.start()
    if mode == "append":
        return _writer(records, settings, name, mode).format("json").start(_path(settings.output, name))

    # File sinks take appends only; revisions (update mode) are written per
    # micro-batch, replacing that batch's folder if the batch is retried.
    target = _path(settings.output, name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").json(_path(target, f"batch={batch_id}"))

    return _writer(records, settings, name, mode).foreachBatch(write_batch).start()


@dataclass(frozen=True)
class Output:
    """One feed of several that a query writes: ``rows`` picks and shapes its part of a micro-batch."""

    name: str
    rows: Callable[[DataFrame], DataFrame]
    key: str | None = None
    table: bool = False


def fan_out(
    df: DataFrame, settings: Settings, name: str, outputs: list[Output], after: Callable[[DataFrame, int, dict[str, float]], None] | None = None
) -> StreamingQuery:
    """Write several feeds from one query, which reads and parses its input once.

    A feed gets JSON records in its topic, or in ``<output>/<feed>/query=<name>/batch=<id>``,
    so several queries can write to one feed.  An output that is a ``table`` is written there as
    Parquet.  A micro-batch that is repeated after a stop replaces its folders and
    adds nothing; a broker may see its messages twice.  ``after`` is called with the
    batch, its id and the seconds that each feed took to be written since the batch began.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        started, seconds = time.monotonic(), {}
        batch.persist()
        for out in outputs:
            rows, topic = out.rows(batch), out.name.replace("/", ".")
            target = _path(settings.output, out.name, f"query={name}", f"batch={batch_id}")
            if out.table:
                rows.write.mode("overwrite").parquet(target)
            elif settings.kafka_servers:
                writer = to_records(rows, out.key).write.format("kafka").option("kafka.bootstrap.servers", settings.kafka_servers)
                writer.options(**SINK_PROFILES[settings.sink_profile]).option("topic", settings.output_topics.get(topic, topic)).save()
            else:
                to_records(rows, out.key).write.mode("overwrite").json(target)
            seconds[out.name] = time.monotonic() - started
        if after:
            after(batch, batch_id, seconds)
        batch.unpersist()

    return _writer(df, settings, name).foreachBatch(write_batch).start()


def without_copies(df: DataFrame, settings: Settings, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Drop replayed copies of a record (same partition and offset), and nothing else.

    A subscription never reads an offset twice, so only capture folders can hold
    copies.  No watermark bounds this: one would also drop every record behind it.
    The state is one small key per captured record, kept on disk.  Set a job's
    watermark after this step, not before.
    """
    return df if settings.kafka_servers else df.dropDuplicates([*keys])


# ---------------------------------------------------------------- jobs


def incident_engine(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """AQI emergencies, gridlock and bus bunching as three queries into one incident feed.

    The two detectors wait ``signal_delay_s`` and ``bus_delay_s`` seconds of event
    time for records that arrive out of order: by default 15 and 5 on live topics, and
    12 hours on captures, whose incidents then equal those of the batch job.  Records
    that come later still go to ``late_signals`` and ``late_buses``.
    """
    configure(spark)
    air = branch(subscribe(spark, settings, [AIR_QUALITY]), AIR_QUALITY)
    sig = branch(subscribe(spark, settings, [TRAFFIC_SIGNALS]), TRAFFIC_SIGNALS)
    bus = branch(subscribe(spark, settings, [BUS_GPS]), BUS_GPS)
    aqi = detect.aqi_emergency_incidents(without_copies(air, settings), settings.threshold("aqi_limit", 300))
    signal_delay, bus_delay = settings.lateness("signal_delay_s", 15), settings.lateness("bus_delay_s", 5)
    streaks = wait_streaks_stream(sig, f"{signal_delay} seconds", int(settings.threshold("wait_s", 180)))
    grid = detect.gridlock_incidents(streaks, int(settings.threshold("cycles", 3)))
    bunch = bunching_stream(
        bus,
        f"{bus_delay} seconds",
        settings.threshold("radius_m", 200),
        settings.threshold("fresh_s", 120),
        settings.threshold("hold_s", 300),
    ).select(
        F.col("event_text").alias("timestamp"),
        F.lit("BUS_BUNCHING").alias("incident_type"),
        F.col("route_id").alias("entity_id"),
        F.lit("TRANSIT_NET").alias("zone"),
        F.format_string(detect.BUNCHING_FORMAT, "bus_id", "partner_bus_id").alias("details"),
    )
    return [
        publish(aqi, settings, "incidents/aqi_emergency", topic="incidents"),
        publish(grid, settings, "incidents/gridlock", topic="incidents"),
        publish(bunch, settings, "incidents/bus_bunching", topic="incidents"),
        late_side_table(spark, sig, settings, "late_signals", ["junction_id", "zone", "avg_wait_sec"], signal_delay),
        late_side_table(spark, bus, settings, "late_buses", ["route_id", "bus_id", "lat", "lon"], bus_delay),
    ]


def ward_energy(spark: SparkSession, settings: Settings, zone_size: str = "15 minutes") -> list[StreamingQuery]:
    """Live ward window totals, a date/ward-partitioned Parquet history and a late-reading side table.

    The live feed is written in update mode; the history receives each window
    once, after the watermark closes it; readings that arrive after their window
    closed go to ``late_meter_readings`` instead of being lost.
    """
    configure(spark)
    meters = branch(subscribe(spark, settings, [SMART_METERS]), SMART_METERS)
    delay = int(settings.threshold("watermark_minutes", 10)) * 60
    rows = without_copies(meters, settings).withWatermark("event_time", f"{delay} seconds")
    summary = windows.ward_energy_summary(rows, zone_size)
    live = publish(summary, settings, "ward_energy_summary", key="ward_id", mode="update")
    folders = folder_names(["date", "ward_id"])  # the columns stay in the files as they are
    history = (
        _writer(summary.withColumns(folders), settings, "ward_energy_history")
        .format("parquet")
        .partitionBy(*folders)
        .start(_path(settings.output, "ward_energy_history"))
    )
    late = late_side_table(spark, meters, settings, "late_meter_readings", ["meter_id", "ward_id"], delay, zone_size)
    return [live, history, late]


def ward_energy_late_merge(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """A ward energy history that stays complete: readings are merged into it however late they come.

    No watermark closes a window.  Each micro-batch rewrites the (date, ward)
    partitions of ``complete_ward_energy`` that its readings fall into, once even if it is repeated after a stop.
    """
    configure(spark)
    meters = without_copies(branch(subscribe(spark, settings, [SMART_METERS]), SMART_METERS), settings)
    target = _path(settings.output, "complete_ward_energy")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_readings(batch, target, batch_id)

    return [_writer(meters, settings, "ward_energy_late_merge").foreachBatch(merge).start()]


def late_side_table(
    spark: SparkSession, rows: DataFrame, settings: Settings, name: str, columns: list[str], delay_seconds: int, window: str | None = None
) -> StreamingQuery:
    """Write the records that a job's watermark no longer lets in to ``<output>/<name>``.

    The watermark for a micro-batch is the largest event time of the earlier
    micro-batches minus the delay.  A record is late when the end of its
    ``window``, or without one its own time, is at or before the watermark.  One
    that arrives in the very micro-batch that closes its window may be both in a
    total and here, but none is in neither.  Each batch stores the largest event
    time so far under the checkpoint folder by batch id, so a retried or resumed
    batch sees the same watermark and reads one mark only.
    """
    target = _path(settings.output, name)
    marks = _path(settings.checkpoints, f"{name}_marks")
    schema = "max_event_time timestamp"
    due = F.window("event_time", window)["end"] if window else F.col("event_time")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        timed = batch.where(F.col("event_time").isNotNull())
        seen = session.read.schema(schema).json(_path(marks, f"batch={batch_id - 1}")).first()[0] if batch_id else None
        if seen is not None:
            watermark = F.lit(seen).cast("timestamp") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
            late = timed.withColumn("due", due).withColumn("watermark", watermark).where("due <= watermark")
            late = late.select("partition", "offset", *columns, "event_time", "arrival_time", "watermark")
            late.write.mode("overwrite").parquet(_path(target, f"batch={batch_id}"))
        newest = timed.agg(F.max("event_time")).first()[0]
        mark = max([t for t in (seen, newest) if t is not None], default=None)
        session.createDataFrame([(mark,)], schema).write.mode("overwrite").option("ignoreNullFields", "false").json(
            _path(marks, f"batch={batch_id}")
        )

    return _writer(rows, settings, name).foreachBatch(write_batch).start()


def health_advisories(spark: SparkSession, settings: Settings, zone_profile_csv: str) -> list[StreamingQuery]:
    """Advisories for zones whose sliding 10-minute mean AQI is high; each window once."""
    configure(spark)
    zones = enrich.read_zone_profile_csv(spark, zone_profile_csv)
    air = decode_feed(
        subscribe(spark, settings, [AIR_QUALITY]).where(F.col("topic") == AIR_QUALITY.name),
        AIR_QUALITY,
        (("aqi_integer", "aqi", "int"),),
    )
    rows = without_copies(air, settings).withWatermark(
        "event_time", f"{int(settings.threshold('watermark_minutes', 5))} minutes"
    )
    rolling = windows.zone_rolling_aqi(rows, aqi="aqi_integer")
    out = windows.health_advisories(
        rolling, zones, settings.threshold("warn", 150), settings.threshold("critical", 200)
    )
    return [publish(out, settings, "health_advisories", key="zone")]


def dead_letter_router(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Dead letters for failing air and bus records; passing records forward as valid feeds."""
    configure(spark)
    parsed = parse_together(subscribe(spark, settings, [AIR_QUALITY, BUS_GPS]), [AIR_QUALITY, BUS_GPS])
    limits = settings.limits()

    def letters(batch: DataFrame) -> DataFrame:
        return quality.dead_letters(batch, limits=limits).select(
            "failed_at", "original_topic", "partition", "offset", "error_reason", "raw_payload"
        )

    outputs = [
        Output("dlq", letters),
        Output("valid/air_quality", lambda batch: quality.valid_air_quality(of_feed(batch, AIR_QUALITY), limits)),
        Output("valid/bus_gps", lambda batch: quality.valid_bus_gps(of_feed(batch, BUS_GPS), limits)),
    ]
    return [fan_out(without_copies(parsed, settings, ("topic", "partition", "offset")), settings, "dead_letter_router", outputs)]


def dead_letter_recovery(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Mend dead letters and return them to the valid feed of their topic; the rest goes to ``quarantine``.

    Reads the topics that the dead letters come from, since a letter's text no longer
    tells invalid bytes from others.  Recovered records look like all others of their feed.
    """
    configure(spark)
    feeds, limits = [AIR_QUALITY, BUS_GPS], settings.limits()
    letters = quality.dead_letters(parse_together(subscribe(spark, settings, feeds), feeds), limits=limits)
    recovered = recovery.recover_dead_letters(without_copies(letters, settings, ("original_topic", "partition", "offset")), limits)

    def returned(feed: Feed) -> Callable[[DataFrame], DataFrame]:
        value, when = F.col("repaired_payload").cast("binary").alias("value"), F.col("arrival_time").alias("timestamp")
        return lambda batch: branch(
            batch.where("recovered").select("key", value, F.col("original_topic").alias("topic"), "partition", "offset", when), feed
        )

    outputs = [Output(f"valid/{feed.name}", returned(feed)) for feed in feeds]
    dead = Output("quarantine", lambda batch: batch.where("NOT recovered").select(*recovery.LETTER_COLUMNS, "key", "value", "arrival_time"), table=True)
    return [fan_out(recovered, settings, "dead_letter_recovery", [*outputs, dead])]


#: Seconds from device to output that each feed of the SLA processor is allowed.
SLA_TARGETS = {"alerts.incidents": 120, "traffic_signals.control": 90, "dashboard.bus-locations": 60}


def sla_processor(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Smog alerts, signal overrides and bus status from one subscription to three feeds.

    Every micro-batch adds to the table ``sla_latency`` how long its messages took
    (see :func:`citystream.streaming.latency.latency_report`).
    """
    configure(spark)
    feeds = [AIR_QUALITY, TRAFFIC_SIGNALS, BUS_GPS]
    aqi_limit, wait = settings.threshold("aqi_limit", 300), int(settings.threshold("wait_s", 90))
    smog, green, status = SLA_TARGETS
    topic = F.col("topic")
    message = (
        F.when((topic == AIR_QUALITY.name) & (F.col("aqi") > aqi_limit), smog)
        .when((topic == TRAFFIC_SIGNALS.name) & alerts.red_and_waiting(wait), green)
        .when(topic == BUS_GPS.name, status)
    )
    rows = parse_together(subscribe(spark, settings, feeds), feeds).where("well_formed").drop("key", "value")
    rows = rows.withColumn("output_topic", message).where("output_topic IS NOT NULL")

    def record(batch: DataFrame, batch_id: int, seconds: dict[str, float]) -> None:
        record_latency(batch, seconds, SLA_TARGETS, _path(settings.output, "sla_latency", f"batch={batch_id}"))

    outputs = [
        Output(smog, lambda batch: alerts.severe_smog_alerts(of_feed(batch, AIR_QUALITY), aqi_limit)),
        Output(green, lambda batch: alerts.force_green_actions(of_feed(batch, TRAFFIC_SIGNALS), wait)),
        Output(status, lambda batch: alerts.bus_status_feed(of_feed(batch, BUS_GPS))),
    ]
    return [fan_out(without_copies(rows, settings, ("topic", "partition", "offset")), settings, "sla_processor", outputs, record)]


def adaptive_signal_processor(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """PM2.5 alerts, bus positions and congestion-driven green extensions."""
    configure(spark)
    records = subscribe(spark, settings, [BUS_GPS, AIR_QUALITY])
    pm = alerts.pm25_alerts(without_copies(branch(records, AIR_QUALITY), settings), settings.threshold("pm25_limit", 150.0))
    bus = branch(records, BUS_GPS)
    positions = alerts.bus_position_feed(without_copies(bus, settings))
    delay = f"{int(settings.threshold('watermark_s', 60))} seconds"
    speeds = windows.cell_avg_speed(without_copies(bus, settings).withWatermark("event_time", delay))
    overrides = windows.congestion_overrides(speeds, settings.threshold("below_kmh", 10.0))
    return [
        publish(pm, settings, "alerts.incidents.pm25", topic="alerts.incidents"),
        publish(positions, settings, "dashboard.bus-positions", topic="dashboard.bus-locations"),
        publish(overrides, settings, "traffic.signals.control"),
    ]


def priority_signal_monitor(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """The high-priority red-phase rule and a slow analytics reader as separate queries.

    Each has its own checkpoint, and its own trigger if ``settings.triggers`` names it,
    so the analytics reader's progress never delays the priority path.  The priority path starts from the latest
    records unless the settings say otherwise.
    """
    configure(spark)
    records = subscribe(spark, settings, [TRAFFIC_SIGNALS], start="latest")
    signals = branch(records, TRAFFIC_SIGNALS)
    priority = alerts.priority_force_green(without_copies(signals, settings), int(settings.threshold("wait_s", 75)))
    analytics = signals.select("junction_id", "zone", "vehicle_count", "avg_wait_sec", "signal_phase", "event_time")
    return [
        publish(priority, settings, "signals.priority"),
        publish(analytics, settings, "signals.analytics"),
    ]


def readings_once(rows: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Each (entity, event time) once; records without one of them are kept, one row per record."""
    keyed = F.col(feed.entity).isNotNull() & F.col("event_time").isNotNull()
    once = once_within(rows.where(keyed), feed.entity, 60 * settings.lateness("dedup_minutes", 60, unit_s=60))
    return once.unionByName(without_copies(rows.where(~keyed), settings))


def durable_air_ingest(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Air readings counted once per (sensor, event time), faults kept, flagged and logged.

    A reading seen again (a redelivery or a replayed copy) within ``dedup_minutes``
    of its sensor's newest reading is dropped; no other reading is.  Records without a sensor or an event time
    cannot be matched to a reading; they are kept, one row per record.
    """
    configure(spark)
    air = branch(subscribe(spark, settings, [AIR_QUALITY]), AIR_QUALITY)
    rows = readings_once(air, AIR_QUALITY, settings).select(
        "partition", "offset", "arrival_time", "sensor_id", "zone", "pm25", "pm10", "no2", "aqi", "event_time",
        F.col("aqi").isNull().alias("is_fault"),
    )
    table = _writer(rows, settings, "air_quality_readings").format("parquet").start(
        _path(settings.output, "air_quality_readings")
    )
    faults = quality.sensor_faults(without_copies(air, settings))
    return [table, publish(faults, settings, "sensor_faults")]


def enriched_gps(spark: SparkSession, settings: Settings, schedule: DataFrame) -> list[StreamingQuery]:
    """Bus positions joined to the current route schedule, keyed by route; unmapped routes aside."""
    configure(spark)
    current = enrich.current_route_schedule(schedule)
    bus = without_copies(branch(subscribe(spark, settings, [BUS_GPS]), BUS_GPS), settings)
    return [
        publish(enrich.enriched_gps(bus, current), settings, "transit.enriched_gps", key="route_id"),
        publish(enrich.unmapped_routes(bus, current), settings, "transit.unmapped_routes"),
    ]


def live_schedule_enrichment(spark: SparkSession, settings: Settings, schedule: DataFrame) -> list[StreamingQuery]:
    """Bus positions with the schedule version in force on arrival, keyed by route; those without one aside.

    ``schedule`` is a stream of schedule rows: a version that is written while the job
    runs applies to all later arrivals.
    """
    configure(spark)
    bus = without_copies(branch(subscribe(spark, settings, [BUS_GPS]), BUS_GPS), settings)
    outputs = [
        Output("transit.scheduled_gps", lambda batch: batch.where("schedule_updated_at IS NOT NULL"), key="route_id"),
        Output("transit.unscheduled", lambda batch: batch.where("schedule_updated_at IS NULL").select("partition", "offset", "bus_id", "route_id", "arrival_time")),
    ]
    return [fan_out(with_live_schedule(bus, schedule), settings, "live_schedule_enrichment", outputs)]


def latest_bus_positions(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """An upsert feed of the latest position per route and bus, keyed by route and bus.

    Each micro-batch emits the rows it changed (update mode); a compacted topic
    or a table merged on the key then holds one current row per bus and route.
    A late report replaces the row only if it is later in event time.
    """
    configure(spark)
    bus = without_copies(branch(subscribe(spark, settings, [BUS_GPS]), BUS_GPS), settings)
    # a JSON array tells null from empty, whatever the ids contain
    latest = detect.latest_bus_positions(bus).withColumn("position_key", F.to_json(F.array("route_id", "bus_id")))
    return [publish(latest, settings, "latest_bus_positions", key="position_key", mode="update")]


def dedup_readings(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Bus reports and meter readings counted once per (entity, event time), into Parquet tables.

    A redelivery or copy seen again within ``dedup_minutes`` of its entity's newest
    reading is dropped, which bounds the state kept for this; no other reading is.  Records without an
    entity or event time are kept, one row per record.
    """
    configure(spark)
    queries = []
    for feed in (BUS_GPS, SMART_METERS):
        rows = readings_once(branch(subscribe(spark, settings, [feed]), feed), feed, settings)
        name = f"{feed.name}_readings"
        queries.append(_writer(rows, settings, name).format("parquet").start(_path(settings.output, name)))
    return queries


JOBS = {
    "incident_engine": incident_engine,
    "ward_energy": ward_energy,
    "ward_energy_late_merge": ward_energy_late_merge,
    "dead_letter_router": dead_letter_router,
    "dead_letter_recovery": dead_letter_recovery,
    "sla_processor": sla_processor,
    "adaptive_signal_processor": adaptive_signal_processor,
    "priority_signal_monitor": priority_signal_monitor,
    "durable_air_ingest": durable_air_ingest,
    "latest_bus_positions": latest_bus_positions,
    "dedup_readings": dedup_readings,
}
