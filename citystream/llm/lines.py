"""Removing lines that many documents share: licence notes, navigation, footers.

Every line of a document is normalised and hashed, the documents that hold a hash are
counted, and the lines of common hashes go, except in one document.  The rest is put
together again by position.  Only hashes and positions are shuffled to find the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.common import corpus_table, frequent_part, row_key
from citystream.llm.urls import LOWER, UPPER
from citystream.session import materialize

MIN_CHARS, MIN_DOCUMENTS = 40, 5
#: The most frequent lines are broadcast, at most this many.
FREQUENT_LINES = 50_000

#: What :func:`document_lines` returns, for DuckDB over a view ``documents`` (unique ids).
COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT keyed.*, keeper IS NOT NULL AND doc_id <> keeper AS gone FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)


def without(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the positions in ``gone``; takes time in proportion to the text."""

    def joined(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), joined), F.lit(0))  # so that the text is split once


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_lines: int = FREQUENT_LINES,
) -> DataFrame:
    """Per row: doc_id, n_lines (before), n_dropped and the ``kept`` text.

    A line of at least ``min_chars`` characters that at least ``min_documents``
    documents hold stays in the one with the largest id only, there as often as it
    occurs.  A null or empty text is one empty line.  Rows that repeat an id count as
    one document; a row without an id counts as a document of its text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns({"document": row_key("doc_id"), "version": F.xxhash64("text")})
    key = F.explode(F.array(line_key(F.col("line")))).alias("key")  # behind a generator, so that it is made once
    lines = rows.select("document", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.filter(F.char_length("line") >= min_chars).select("document", "version", "place", key).filter(F.char_length("key") >= min_chars)
    lines = materialize(lines.select("document", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))

    counted = lines.groupBy("h1", "h2").agg(F.count_distinct("document").alias("n"), F.max("document").alias("keeper"))
    common = materialize(counted.filter(F.col("n") >= min_documents))
    frequent, rest = frequent_part(common, frequent_lines)
    found = lines.join(F.broadcast(frequent), ["h1", "h2"]).unionByName(lines.join(rest, ["h1", "h2"]))
    gone = found.filter("document <> keeper").groupBy("document", "version").agg(F.collect_set("place").alias("gone"))

    marked = rows.join(gone, ["document", "version"], "left")
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(without(F.col("text"), F.col("gone")))
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return marked.select("doc_id", n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of all documents and the SHA-256 of what remains of each without common lines."""
    cleaned = drop_common_lines(corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
