"""Following schedule changes while bus positions stream in.

The schedule's changelog is a stream too.  Every route keeps its versions in state, and
a position gets the version that was in force when it arrived.  A version applies to
positions processed from then on; what has been written is never changed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from citystream.operators.enrich import SCHEDULED_COLUMNS
from citystream.session import ship_library

#: Parts that a route's positions are dealt over, each with its own copy of the versions.
SPREAD = 8
ENTRY = ["route_name", "scheduled_arrival_time", "terminal"]
OUT = "partition int, offset long, bus_id string, route_id string, arrival_time timestamp, known boolean, at long, " + ", ".join(f"{c} string" for c in ENTRY)


def _rank(entry: list) -> list:
    return [(text is not None, text or "") for text in entry]


def _step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    versions = {at: entry for at, *entry in json.loads(state.get[0])} if state.exists else {}
    known, positions = len(versions), []
    for rows in pdfs:
        changes = rows["offset"] < 0
        for at, *entry in rows.loc[changes, ["at", *ENTRY]].astype(object).itertuples(index=False):
            entry = [None if pd.isna(text) else text for text in entry]
            if at not in versions or _rank(entry) > _rank(versions[at]):
                versions[int(at)], known = entry, -1
        positions.append(rows[~changes])
    if known != len(versions):
        state.update((json.dumps([[at, *entry] for at, entry in sorted(versions.items())]),))
    times = sorted(versions)
    for rows in positions:
        place = np.searchsorted(np.array(times, "int64"), rows["at"].to_numpy("int64"), side="right") - 1
        found = [versions[times[i]] if i >= 0 else [None] * len(ENTRY) for i in place]
        out = rows.drop(columns=["spread"]).assign(known=place >= 0, at=[times[i] if i >= 0 else 0 for i in place])
        yield out.assign(**{c: [entry[k] for entry in found] for k, c in enumerate(ENTRY)})


def with_live_schedule(bus: DataFrame, schedule: DataFrame) -> DataFrame:
    """Streaming bus positions with the schedule columns, null where no version was in force yet.

    ``schedule`` streams the changelog.  Rows are those of
    :func:`citystream.operators.enrich.with_schedule_in_force` for versions that came in time.
    """
    ship_library(bus.sparkSession)
    none = F.lit(None).cast("string")
    positions = bus.select(
        "route_id", F.pmod(F.xxhash64("partition", "offset"), F.lit(SPREAD)).alias("spread"), "partition", "offset", "bus_id", "arrival_time",
        F.unix_micros("arrival_time").alias("at"), *[none.alias(c) for c in ENTRY],
    )
    changes = schedule.select(
        "route_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("spread"), F.lit(-1).alias("partition"),
        F.lit(-1).cast("long").alias("offset"), none.alias("bus_id"), F.col("updated_at").alias("arrival_time"), F.unix_micros("updated_at").alias("at"), *ENTRY,
    )
    rows = positions.unionByName(changes).groupBy("route_id", "spread").applyInPandasWithState(_step, OUT, "versions string", "append", GroupStateTimeout.NoTimeout)
    return rows.withColumn("schedule_updated_at", F.when(F.col("known"), F.timestamp_micros("at"))).select(*SCHEDULED_COLUMNS)
