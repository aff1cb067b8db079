"""Loading decoded feeds from a folder of captured tables.

``data_dir`` holds ``<table>.parquet`` for the four raw feeds and the two lookup
tables.  Decoding happens before de-duplication so that only the typed, narrowed
columns cross the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.schemas import AIR_QUALITY, BUS_GPS, FEEDS, SMART_METERS, TRAFFIC_SIGNALS, Feed
from citystream.session import configure
from citystream.sources.decode import decode_feed, distinct_records, parse_records
from citystream.sources.raw import read_feed


def decoded(spark: SparkSession, data_dir: str, feed: Feed, extra: tuple = ()) -> DataFrame:
    """Decoded rows of one feed, copies included."""
    configure(spark)
    return decode_feed(read_feed(spark, data_dir, feed), feed, extra)


def distinct_decoded(
    spark: SparkSession, data_dir: str, feed: Feed, columns: list[str] | None = None, extra: tuple = ()
) -> DataFrame:
    """Decoded rows of one feed, one per (partition, offset), narrowed to ``columns``."""
    df = decoded(spark, data_dir, feed, extra)
    if columns is not None:
        wanted = [*columns, *[e[0] for e in extra]]
        keep = ["partition", "offset"] + [c for c in wanted if c not in ("partition", "offset")]
        df = df.select(*keep)
    return distinct_records(df)


def parsed(spark: SparkSession, data_dir: str, feed: Feed, extra: tuple = ()) -> DataFrame:
    """Every record of one feed with ``well_formed`` and typed fields."""
    configure(spark)
    return parse_records(read_feed(spark, data_dir, feed), feed, extra)


def _topic_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    # A capture table is one topic, whatever name the broker gave it.
    return read_feed(spark, data_dir, feed)


def subscription(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Several feeds of one subscription, branched by topic name.

    Each branch decodes its topic's records with that feed's payload schema and
    keeps only well-formed records.  Over captured tables each branch scans its
    own table; the streaming jobs subscribe to the topics in one source and apply
    the same branches.
    """
    configure(spark)
    return {name: decode_feed(_topic_records(spark, data_dir, FEEDS[name]), FEEDS[name]) for name in names}


def records_all(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Message-log columns of every record of several feeds, without decoding payloads."""
    configure(spark)
    out = None
    for name in names or list(FEEDS):
        df = _topic_records(spark, data_dir, FEEDS[name]).select(
            "topic", "partition", "offset", F.col("timestamp").alias("arrival_time")
        )
        out = df if out is None else out.unionByName(df)
    return out


def parsed_all(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Records of several feeds, each parsed by its topic's schema, as one table.

    Columns: topic, key, value, partition, offset, arrival_time, well_formed,
    event_time and entity_id (the feed's entity field).
    """
    configure(spark)
    out = None
    for name in names or list(FEEDS):
        feed = FEEDS[name]
        branch = parse_records(_topic_records(spark, data_dir, feed), feed).select(
            "topic",
            "key",
            "value",
            "partition",
            "offset",
            "arrival_time",
            "well_formed",
            "event_time",
            F.col(feed.entity).alias("entity_id"),
        )
        out = branch if out is None else out.unionByName(branch)
    return out


__all__ = [
    "AIR_QUALITY",
    "BUS_GPS",
    "SMART_METERS",
    "TRAFFIC_SIGNALS",
    "decoded",
    "distinct_decoded",
    "parsed",
    "parsed_all",
    "records_all",
    "subscription",
]
