"""What is written is read back unchanged, and only whole payloads and times are accepted."""

from __future__ import annotations

import pytest

from citystream.functions import parse_event_time
from citystream.operators.archive import read_partitioned, write_partitioned
from citystream.schemas import AIR_QUALITY
from citystream.sources.decode import parse_records
from tests.conftest import raw_rows


@pytest.mark.parametrize("value", ['{"aqi": 5}]', '{"aqi": 5}] junk', '{"aqi": 5}],[', '{"aqi": 5}] {"b": 2}', '{"aqi": 5},"x"', '{"aqi": 5} {}'])
def test_text_after_the_object_is_malformed(spark, value):
    # payloads made up for the test
    rows = parse_records(raw_rows(spark, "air_quality", [value.encode(), b' {"aqi": 5} ']), AIR_QUALITY)
    assert [r["well_formed"] for r in rows.orderBy("offset").collect()] == [False, True]


def test_event_time_takes_no_trailing_newline(spark):
    texts = ["2026-03-02T08:00:00Z", "2026-03-02T08:00:00Z\n", "2026-03-02T08:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t").isNull()).collect()
    assert [r[0] for r in rows] == [False, True, True]


def test_archive_keeps_odd_partition_values(spark, tmp_path):
    rows = [("2026-03-02", ward, i) for i, ward in enumerate(["", None, " ward-7", "null", "a/b=c"])]
    df = spark.createDataFrame(rows, "date string, ward_id string, n int")
    for _ in range(2):
        write_partitioned(df, str(tmp_path / "history"), ["date", "ward_id"])
    back = read_partitioned(spark, str(tmp_path / "history"), df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
