"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0

# ISO-8601 event times: date 'T' time, up to six fraction digits, then an optional
# 'Z' or +HH:MM / -HH:MM offset.  Text without an offset is UTC.
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
_ISO_NO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 text to TIMESTAMP; any other text (or an impossible date) gives null.

    Text without an offset gets an explicit ``Z`` so the result never depends on
    the session time zone.
    """
    t = _col(text)
    normalised = F.when(t.rlike(_ISO_WITH_OFFSET), t).when(t.rlike(_ISO_NO_OFFSET), F.concat(t, F.lit("Z")))
    return normalised.try_cast("timestamp")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch as DOUBLE, with microsecond precision."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres (haversine, ``atan2`` form)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlam = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def grid_cell(lat: Column | str, lon: Column | str) -> Column:
    """``ZONE-<lat>-<lon>`` with both coordinates rounded to two decimals.

    Rounding is from the exact binary value with ties to even, and the numbers are
    written in shortest form with at least one decimal (``18.5``, ``19.0``,
    ``73.86``).
    """
    return F.concat(F.lit("ZONE-"), _short2(_col(lat)), F.lit("-"), _short2(_col(lon)))


def _short2(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.0#"))


def one_decimal_text(x: Column | str) -> Column:
    """A number rounded to one decimal from its exact binary value, ties to even,
    always written with one decimal (``2.25`` gives ``2.2``)."""
    return F.call_function("format_number", _col(x), F.lit("0.0"))


def decimal_text(x: Column | str) -> Column:
    """A DOUBLE written without a decimal part when whole (``301``) and in shortest
    decimal form otherwise (``301.5``)."""
    c = _col(x)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast("decimal(38,0)").cast("string")).otherwise(c.cast("string"))


def window_text(ts: Column | str) -> Column:
    """A window bound as ``yyyy-MM-dd HH:mm:ss`` (UTC session)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
