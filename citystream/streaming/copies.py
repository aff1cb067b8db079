"""Counting each reading once on a stream, without dropping late ones.

Spark's own de-duplication under a watermark also drops every row behind the
watermark.  Here each entity keeps the times of its readings in state, back to a
horizon behind its own newest reading, and only a time found there is dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from citystream.session import ship_library


def _once_step(horizon_s: int):
    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = set(json.loads(state.get[0])) if state.exists else set()
        rows = pd.concat([*pdfs]).sort_values(["arrival_time", "partition", "offset"])
        times = rows["event_time"].astype("datetime64[us]").astype("int64")
        new = ~times.isin(seen) & ~times.duplicated()
        seen.update(times.tolist())
        oldest = max(seen) - horizon_s * 1_000_000
        state.update((json.dumps([t for t in seen if t >= oldest]),))
        yield rows[new]

    return step


def once_within(readings: DataFrame, entity: str, horizon_s: int) -> DataFrame:
    """The first delivery of each (entity, event time); both must be set.

    A copy of a reading older than ``horizon_s`` seconds before the entity's newest
    one is no longer recognised and comes through again.  Within a micro-batch the
    smallest (arrival_time, partition, offset) is the first.
    """
    ship_library(readings.sparkSession)
    return readings.groupBy(entity).applyInPandasWithState(
        _once_step(horizon_s), readings.schema, "seen string", "append", GroupStateTimeout.NoTimeout
    )
