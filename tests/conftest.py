from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta, timezone

import pytest

from citystream.schemas import RAW_SCHEMA
from citystream.session import get_session

# Collected timestamps are converted in the Python process's zone; pin it to UTC
# like the Spark session.
os.environ["TZ"] = "UTC"
time.tzset()

T0 = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        app_name="citystream-tests", master="local[4]", shuffle_partitions=4, extra={"spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def iso(seconds: float, suffix: str = "+00:00") -> str:
    return (T0 + timedelta(seconds=seconds)).replace(tzinfo=None).isoformat(timespec="microseconds") + suffix


def raw_rows(spark, topic: str, payloads: list, arrival_delay: float = 1.0, partition: int = 0):
    """Raw message-log rows for ``payloads`` (dicts are JSON-encoded; bytes kept as is).

    Each payload may be a (seconds, dict) pair; the arrival time is that many
    seconds after T0 plus ``arrival_delay``.
    """
    rows = []
    for i, item in enumerate(payloads):
        seconds, payload = item if isinstance(item, tuple) else (float(i), item)
        value = payload if isinstance(payload, (bytes, type(None))) else json.dumps(payload).encode("utf-8")
        arrival = T0 + timedelta(seconds=seconds + arrival_delay)
        rows.append((None, value, topic, partition, 1000 + i, arrival, 0))
    return spark.createDataFrame(rows, RAW_SCHEMA)
