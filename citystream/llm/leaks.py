"""Finding passages of evaluation benchmarks in training documents, with Spark expressions only.

A document is compared with a benchmark item through windows of the item's own
length.  A window that is similar to an item shares most of its shingles, so windows
are laid where a document has a shingle of some item, aligned with it.  Each window
and each item gets a SimHash fingerprint.  With at most r differing bits, two
fingerprints agree in one of r + 1 blocks, so an equi-join on the blocks meets every
pair within that radius; the exact similarity of their shingles then decides.  Items
shorter than a shingle are looked up as they are among all runs of as many words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.common import corpus_table, row_key

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Differing bits between fingerprints of texts with a similarity of 0.8: about 10, hardly ever over 18.
RADIUS = 18
#: Rows of the benchmark's shingle table that are broadcast at once; a larger benchmark is searched in parts.
BROADCAST_ROWS = 500_000


def words(text: str) -> Column:
    """Lower-case words between ASCII white space."""
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")


def shingles(hashes: str, size: int = SHINGLE_WORDS) -> Column:
    """A hash per shingle of ``size`` neighbouring word hashes; fewer words make one shingle."""
    last = F.greatest(F.size(hashes) - size, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))


def with_shingles(rows: DataFrame, text: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` plus ``words`` and ``shingles`` of the column ``text``."""
    hashed = rows.withColumn("words", words(text)).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("shingles", shingles("hashes", size)).drop("hashes")


def simhash(values: str) -> Column:
    """The bits that are set in more than half of the hashes in ``values``."""

    def bit(i: int) -> Column:
        votes = F.aggregate(values, F.lit(0), lambda n, h: n + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(1)).cast("int"))
        return F.when(2 * votes > F.size(values), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))

    return reduce(lambda a, b: a.bitwiseOR(b), [bit(i) for i in range(64)])


def weighted(values: str) -> Column:
    """``values`` with repeats told apart, so that set operations weigh a shingle by how often it occurs."""
    numbered = F.transform(values, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(values, 1, i), lambda g: g == h))))
    return F.when(F.size(F.array_distinct(values)) == F.size(values), F.transform(values, lambda h: F.xxhash64(h, F.lit(0)))).otherwise(numbered)


def with_blocks(rows: DataFrame, radius: int) -> DataFrame:
    """One row per block of the fingerprint: ``block`` joins its number and its bits."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    parts = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * 64 + i
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    return rows.withColumn("block", F.explode(F.array(*parts)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words) for each item that a document holds.

    Similarity is that of 5-word shingles, weighted by how often each occurs: shared
    over all.  The row tells of the best window, the first of equals.  Items of fewer
    words are found where all their words stand in a row.  Items without
    words are passed over, as are null texts.  Documents without an id appear under
    the negative key of :func:`citystream.llm.common.row_key`; repeated rows count once.
    """
    items = with_shingles(benchmark.select("item_id", F.col("text").alias("item")).filter(F.col("item").rlike(r"[^\x20\x09-\x0D]")), "item")
    items = items.select("item_id", F.size("words").alias("n_words"), "shingles")
    short = items.filter(F.col("n_words") < SHINGLE_WORDS).select("item_id", "n_words", F.get("shingles", F.lit(0)).alias("shingle"))
    items = items.filter(F.col("n_words") >= SHINGLE_WORDS)
    marks = items.select(F.posexplode("shingles").alias("at", "shingle"), "n_words").distinct()
    parts = max(1, -(-marks.count() // broadcast_rows))
    keyed = docs.select(row_key().alias("doc_id"), "text")
    texts = with_shingles(keyed, "text").select("doc_id", "words", F.posexplode_outer("shingles").alias("place", "shingle"))

    def windows(part: int) -> DataFrame:
        own = marks.filter(F.pmod(F.xxhash64("shingle"), F.lit(parts)) == part)
        start = F.greatest(F.least(F.col("place") - F.col("at"), F.size("words") - F.col("n_words")), F.lit(0))
        return texts.join(F.broadcast(own), "shingle").select("doc_id", "n_words", start.alias("start_word"), F.array_join(F.slice("words", start + 1, F.col("n_words")), " ").alias("window"))

    found = reduce(DataFrame.union, [windows(i) for i in range(parts)]).distinct()
    found = with_shingles(found, "window").drop("words", "window")
    left, right = (
        with_blocks(x.withColumn("fingerprint", simhash("shingles")).withColumn("shingles", weighted("shingles")), radius)
        for x in (found, items.withColumnRenamed("n_words", "item_words"))
    )
    right = right.withColumnsRenamed({"shingles": "item_shingles", "fingerprint": "item_fingerprint"})
    near = left.join(right, (left["block"] == right["block"]) & (left["n_words"] == right["item_words"])).filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius
    )
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    exact = near.withColumn("similarity", shared / (F.size("shingles") + F.size("item_shingles") - shared)).filter(F.col("similarity") >= similarity)
    exact = exact.select("doc_id", "item_id", "similarity", "start_word", "n_words")

    def lookup(size: int, part: int, parts: int) -> DataFrame:
        """Where the items of ``size`` words stand, of those in one of ``parts`` parts."""
        own = short.filter((F.col("n_words") == size) & (F.pmod(F.xxhash64("shingle"), F.lit(parts)) == part))
        every = with_shingles(keyed, "text", size).filter(F.size("words") >= size).select("doc_id", F.posexplode_outer("shingles").alias("start_word", "shingle"))
        first = every.join(F.broadcast(own.select("shingle").distinct()), "shingle").groupBy("doc_id", "shingle").agg(F.min("start_word").alias("start_word"))
        return first.join(own, "shingle").select("doc_id", "item_id", F.lit(1.0).alias("similarity"), "start_word", "n_words")

    for size, n in short.groupBy("n_words").agg(F.count_distinct("shingle")).collect():
        parts_of_size = -(-n // broadcast_rows)
        exact = reduce(DataFrame.union, [lookup(size, i, parts_of_size) for i in range(parts_of_size)], exact)
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "n_words")).alias("best")
    return exact.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"), "best.n_words")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
