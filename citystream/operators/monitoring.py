"""Ingest monitoring: lateness, arrival lag and what a watermark would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citystream.functions.columns import epoch_seconds


def lag_seconds() -> F.Column:
    """Arrival minus event time in seconds, microsecond precision."""
    return (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)


def late_records(records: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    """Records that arrived more than ``threshold_s`` after their event time.

    Input: topic, partition, offset, entity_id, event_time, arrival_time.
    """
    rows = records.where(F.col("event_time").isNotNull()).withColumn("lag_seconds", lag_seconds())
    return rows.where(F.col("lag_seconds") > F.lit(threshold_s)).select(
        "topic", "partition", "offset", "entity_id", "event_time", "arrival_time", "lag_seconds"
    )


def ingest_lag_stats(records: DataFrame, slow_s: float = 60.0) -> DataFrame:
    """Per feed and arrival hour: records, malformed, missing event times and lag.

    Input: distinct parsed records with topic, arrival_time, well_formed, event_time.
    """
    has_lag = F.col("well_formed") & F.col("event_time").isNotNull()
    lag = F.when(has_lag, lag_seconds())
    return records.groupBy("topic", F.date_trunc("hour", "arrival_time").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("well_formed"), 1)).alias("malformed"),
        F.count(F.when(F.col("well_formed") & F.col("event_time").isNull(), 1)).alias("no_event_time"),
        F.avg(lag).alias("mean_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.count(F.when(lag > F.lit(slow_s), 1)).alias("over_60s"),
    )


def late_window_records(
    readings: DataFrame,
    window_seconds: int = 900,
    delay_seconds: int = 600,
    chunk_seconds: int = 1,
) -> DataFrame:
    """Readings that reach a windowed aggregate after the watermark closed their window.

    Readings are taken in arrival order (arrival_time, partition, offset).  Before
    each reading the watermark is the greatest event time seen so far minus
    ``delay_seconds``; a reading is late when the end of its epoch-aligned window
    is at or before that watermark.

    The running maximum is a prefix scan over the whole feed.  It is computed per
    arrival chunk (a window per chunk) plus the maximum of all earlier chunks
    (a one-row-per-chunk table, itself scanned in groups of 3600 chunks), so no task
    holds more than one chunk; one-second chunks keep a task to one second of the
    whole feed.
    """
    rows = readings.where(F.col("event_time").isNotNull())
    rows = rows.withColumn("__chunk", F.floor(epoch_seconds("arrival_time") / F.lit(float(chunk_seconds))).cast("long"))
    order = ["arrival_time", "partition", "offset"]
    w = Window.partitionBy("__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("__local_max", F.max("event_time").over(w))
    chunks = rows.groupBy("__chunk").agg(F.max("event_time").alias("__chunk_max"))
    chunks = chunks.withColumn("__group", F.floor(F.col("__chunk") / F.lit(3600)))
    groups = chunks.groupBy("__group").agg(F.max("__chunk_max").alias("__group_max"))
    wg = Window.orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("__group", F.max("__group_max").over(wg).alias("__earlier_groups"))
    wc = Window.partitionBy("__group").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.withColumn("__in_group", F.max("__chunk_max").over(wc)).join(groups, "__group", "left")
    carried = carried.select("__chunk", F.greatest("__in_group", "__earlier_groups").alias("__before"))
    seen = local.join(carried, "__chunk", "left").withColumn("__seen", F.greatest("__local_max", "__before"))
    watermark = F.col("__seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    window_end = F.timestamp_seconds(
        (F.floor(F.unix_seconds("event_time") / F.lit(window_seconds)) + F.lit(1)) * F.lit(window_seconds)
    )
    return (
        seen.withColumn("watermark", watermark)
        .where(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
        .select("partition", "offset", "meter_id", "ward_id", "event_time", "arrival_time", "watermark")
    )
