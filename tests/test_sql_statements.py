"""Jobs against their DuckDB statements, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from citystream.plans import batch
from citystream.plans.statements import STATEMENTS

TABLES = ("bus_gps_raw", "smart_meters_raw", "traffic_signals_raw", "air_quality_raw", "zone_profile", "route_schedule")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.12g}" if isinstance(v, float) else repr(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


# zone_profile_load first writes its CSV input from the table; that step is not
# part of the library, so its statement is compared with the table read directly.
JOBS = {name: getattr(batch, name) for name in STATEMENTS if hasattr(batch, name)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    # The statements must not depend on DuckDB's zone; test them away from UTC.
    con.execute("SET TimeZone='Asia/Kolkata'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(STATEMENTS[name]).fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in JOBS[name](spark, data_dir).collect()), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)
