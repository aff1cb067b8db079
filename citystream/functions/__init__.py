"""Scalar column functions: distance, grid cells, time parsing and message text."""

from citystream.functions.columns import (
    EARTH_RADIUS_M,
    decimal_text,
    epoch_seconds,
    grid_cell,
    haversine_m,
    one_decimal_text,
    parse_event_time,
    window_text,
)

__all__ = [
    "EARTH_RADIUS_M",
    "decimal_text",
    "epoch_seconds",
    "grid_cell",
    "haversine_m",
    "one_decimal_text",
    "parse_event_time",
    "window_text",
]
