"""Reading the captured feeds and the lookup tables.

Captured feeds have the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), so a folder of such files stands
in for a topic and the same decoding serves both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.schemas import RAW_SCHEMA, ZONE_PROFILE_SCHEMA, Feed


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """The captured records of one feed, with the message-log columns."""
    df = read_table(spark, data_dir, feed.table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_profile").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_PROFILE_SCHEMA.fields]
    )


def read_route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_schedule")


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of captured records from a folder of Parquet files."""
    reader = spark.readStream.schema(RAW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A live subscription to one or more topics (needs the Kafka connector).

    The columns match :data:`citystream.schemas.RAW_SCHEMA`, so every operator
    applies unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
