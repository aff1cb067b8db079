"""What the corpus operators share: reading tables, text bytes, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.session import configure, ship_library
from citystream.sources.raw import read_table

#: Documents per Arrow batch; small, since one text may hold megabytes.
BATCH_ROWS = 256


def corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Table ``<data_dir>/<table>.parquet``, in a session ready for text work."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return read_table(spark, data_dir, table)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The id of a document, or for one without an id a negative key made from its text."""
    return F.coalesce(F.col(id_col).cast("long"), -F.abs(F.xxhash64(text_col).bitwiseAND(F.lit(2**62 - 1))) - 1)


def frequent_part(counted: DataFrame, most: int, n: str = "n") -> tuple[DataFrame, DataFrame]:
    """Split a table of keys and their counts ``n`` into (frequent, rest), for joins that a hot key would crowd.

    The frequent part has at most ``most`` rows, so it can be broadcast.  Over
    ``most`` keys occur at least half as often as the most frequent of the rest,
    so no key of the rest has more than 2 / ``most`` of all occurrences.
    """
    level = F.length(F.bin(n)).alias("level")  # counts of up to 1, 3, 7, ...
    levels = dict(counted.groupBy(level).count().collect())
    lowest, rows = 65, 0
    while levels and rows + levels.get(lowest - 1, 0) <= most and lowest > 1:
        lowest -= 1
        rows += levels.get(lowest, 0)
    return counted.filter(F.length(F.bin(n)) >= lowest), counted.filter(F.length(F.bin(n)) < lowest)


def map_texts(
    docs: DataFrame, function: Callable[[list, list], dict[str, list]], schema: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Run ``function(ids, texts)`` over Arrow batches; it returns columns of ``schema`` by name.

    Texts arrive as UTF-8 bytes, null texts as empty ones.  No other column of
    ``docs`` is read.
    """
    ship_library(docs.sparkSession)
    target = docs.sparkSession.createDataFrame([], schema).schema
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in target.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in fields], [n for n, _ in fields])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, target)


_ARROW = {"array<bigint>": pa.list_(pa.int64()), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "array<double>": pa.list_(pa.float64())}
