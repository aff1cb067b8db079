"""A quality score for every document, learnt from the labelled ones.

Boosted trees look only at counts over the text: never at labels, ids, languages
or sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.boosting import Trees, fit_trees
from citystream.llm.common import corpus_table, map_texts
from citystream.llm.statistics import features, text_counts
from citystream.session import ship_library

#: Labelled documents that the trees are fitted to at most, chosen by the hash of their id.
TRAINING_ROWS = 20_000


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all ids, never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Fit to ``labels`` (doc_id, quality 0 or 1) outside the held-out third.

    Labels that are null or belong to no document are passed over; a document
    labelled twice counts with its higher label.  Without labels of both kinds every
    text gets the same score.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows ids

    def count(label: list, texts: list) -> dict[str, list]:
        return {"quality": label, "counts": [[*map(float, text_counts(t))] for t in texts]}

    found = map_texts(texts, count, "quality long, counts array<double>", "quality").toArrow()
    labels_ = np.array(found["quality"].to_pylist(), float)
    return fit_trees(features(np.array(found["counts"].to_pylist(), float)), labels_)


def quality_score(docs: DataFrame, trees: Trees, text_col: str = "text") -> Column:
    """The probability that a text is good, as a column for ``docs``; null texts count as empty."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(trees.probability(features(np.array([text_counts(t or b"") for t in texts.to_pylist()], float))))

    return score(F.col(text_col).cast("string").cast("binary"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
