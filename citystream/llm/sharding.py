"""Placing documents on shards with a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming its most preferred free slot, until
the table is full; a document goes to the shard that owns the slot of its hashed
key.  Shares differ by at most one slot, and adding or removing a shard moves few
other documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from citystream.llm.common import corpus_table
from citystream.session import scratch_path

#: Slots of the table, a prime; this is also the bound on what is broadcast.
TABLE_SIZE = 65_537
#: Rows per file that a large table is written with; a small one gets FEWEST_FILES per shard.
FILE_ROWS, FEWEST_FILES = 50_000, 8


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner (index into ``shards``) of every slot; ``size`` must be prime."""
    if not 0 < len(shards) <= size:
        raise ValueError("need between 1 and table-size shards")
    if len(set(shards)) != len(shards):
        raise ValueError("shard names must differ")
    # slot k of a shard's order is (start + k * step) mod size: a permutation, as size is prime
    place = [xxh64_intdigest(name, seed=1) % size for name in shards]
    step = [xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    owner, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(docs: DataFrame, shards: list[str], key_col: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (replaced if they exist).

    Rows with equal keys, repeated rows included, share a shard; rows without a
    key share one slot.  An empty input gives an empty result.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(s, shards[o]) for s, o in enumerate(fill_table(shards, size))], "slot int, shard string")
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key_col), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[placed[c] for c in placed.columns], "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], files_per_shard: int | None = None, key_col: str = "doc_id") -> None:
    """Write one folder per shard under ``path``, each in up to ``files_per_shard`` files of about even size.

    Without that number the rows are counted first, so that files, and the tasks that
    write them, grow in number and not in size.  Spark may join small files.  The files hold all columns and the slot.  A row's file depends on the whole row
    and its position, so rows with equal keys, repeated rows included, spread over
    all files of their shard.
    """
    if files_per_shard is None:
        files_per_shard = max(FEWEST_FILES, -(-docs.count() // (len(shards) * FILE_ROWS)))
    placed = assign_shards(docs, shards, key_col)
    hashed = [c for c, kind in placed.dtypes if "map<" not in kind and "variant" not in kind]
    # positions in sorted order, so that a task that runs again deals its rows out as before
    placed = placed.withColumn("__row", F.xxhash64(*hashed)).sortWithinPartitions("__row").withColumn("__at", F.monotonically_increasing_id())
    file = F.pmod(F.xxhash64("__row", "__at"), F.lit(files_per_shard))
    dealt = placed.withColumn("__file", file).drop("__row", "__at").repartition("shard", "__file")
    dealt.drop("__file").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_shards` wrote from rows of ``schema``, with ``slot`` and ``shard``."""
    own = [f for f in schema.fields if f.name not in ("slot", "shard")]
    return spark.read.schema(StructType(own).add("slot", "integer").add("shard", "string")).parquet(path)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 64) -> DataFrame:
    """All documents with their slot and shard, read from the shards written to the shared checkpoint folder."""
    docs = corpus_table(spark, data_dir, "documents")
    path = scratch_path(spark, f"shards-{uuid4()}")
    write_shards(docs, path, [f"shard-{i:05d}" for i in range(n_shards)])
    return read_shards(spark, path, docs.schema)
