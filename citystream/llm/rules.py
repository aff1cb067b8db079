"""Quality rules, and an isolation forest over what the rules count.

Two plain rules reject short and repetitive texts.  The others are judged together:
texts whose counts few random splits set apart from all others are anomalous.  The
forest needs no labels; where anomalous begins is calibrated on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.common import corpus_table, map_texts
from citystream.llm.statistics import TextCounts, features, text_counts
from citystream.session import materialize, ship_library

#: Trees of the forest and documents each is grown from, drawn by the hash of their id from all documents.
TREES, TREE_ROWS = 128, 256
#: Labelled good documents that the calibrated threshold may reject at most.
GOOD_LOST = 0.02


def usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a random search tree of ``n`` rows ends."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass
class Forest:
    """All nodes of all trees in flat arrays; a leaf is its own child and holds its path length."""

    depth: int
    rows: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    path: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for rows that are set apart sooner; 0.5 is usual."""
        node, at = np.broadcast_to(self.roots, (len(rows), len(self.roots))), np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 2 ** (-self.path[node].mean(axis=1) / max(1.0, float(usual_path(self.rows))))


def grow_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Random splits of ``trees`` disjoint shares of ``rows``, as far as they go round."""
    random, nodes, roots = np.random.default_rng(seed), [], []
    size = min(tree_rows, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(2, size)))))
    order = random.permutation(len(rows))

    def grow(own: np.ndarray, level: int) -> int:
        me = len(nodes)
        nodes.append([0, np.inf, me, me, level + float(usual_path(len(own)))])
        spread = np.flatnonzero(np.ptp(own, axis=0) > 0) if len(own) > 1 else []
        if level < depth and len(spread):
            f = random.choice(spread)
            at = random.uniform(own[:, f].min(), own[:, f].max())
            below = own[:, f] <= at
            nodes[me][:2] = f, at
            nodes[me][2] = grow(own[below], level + 1)
            nodes[me][3] = grow(own[~below], level + 1)
        return me

    for t in range(trees):
        roots.append(grow(rows[np.take(order, range(t * size, (t + 1) * size), mode="wrap")] if size else rows, 0))
    feature, threshold, left, right, path = zip(*nodes, strict=True)
    return Forest(depth, size, np.array(roots), np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(path))


def threshold(scores: list[tuple[float, int, int]], good_lost: float = GOOD_LOST) -> float:
    """The score from which texts are rejected, from (score, good, bad) counts.

    It is the one that rejects the largest share of bad texts less that of good ones,
    among those that lose at most ``good_lost`` of the good, halfway to the next score
    below.  Without labels of both kinds nothing is rejected.
    """
    good, bad = sum(s[1] for s in scores), sum(s[2] for s in scores)
    best, at, lost, caught = 0.0, float("inf"), 0, 0
    falling = sorted(scores, reverse=True) if good and bad else []
    for i, (score, g, b) in enumerate(falling):
        lost, caught = lost + g, caught + b
        if lost <= good_lost * good and caught / bad - lost / good > best:
            best, at = caught / bad - lost / good, (score + falling[min(i + 1, len(falling) - 1)][0]) / 2
    return at


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the rules' counts, base_failed, kept and the anomaly score.

    Null texts count as empty.  Repeated rows are each judged, alike.  ``labels``
    (doc_id, quality) only set the threshold, by counts per score in thousandths.
    """
    ship_library(docs.sparkSession)

    def count(ids: list, texts: list) -> dict[str, list]:
        return {"doc_id": ids, "counts": [[*map(float, text_counts(t))] for t in texts]}

    counted = materialize(map_texts(docs, count, "doc_id long, counts array<double>"))
    drawn = counted.orderBy(F.xxhash64("doc_id", "counts")).limit(TREES * TREE_ROWS).select("counts").toArrow()
    forest = grow_forest(features(np.array(drawn["counts"].to_pylist(), float)))

    @F.arrow_udf("double")
    def anomaly(counts: pa.Array) -> pa.Array:
        return pa.array(np.round(forest.score(features(np.array(counts.to_pylist(), float))), 3))

    field = {name: F.col("counts")[i].cast("long") for i, name in enumerate(TextCounts._fields[:5])}
    scored = counted.select("doc_id", *[c.alias(n) for n, c in field.items()], anomaly("counts").alias("anomaly")).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    by_score = scored.filter(~F.col("base_failed")).join(known, "doc_id").groupBy("anomaly").agg(F.sum("quality"), F.sum(1 - F.col("quality")))
    limit = threshold([tuple(r) for r in by_score.collect()])  # at most 1001 rows
    kept = ~F.col("base_failed") & (F.col("anomaly") < limit)
    return scored.select("doc_id", *field, "base_failed", kept.alias("kept"), "anomaly")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' verdict on all documents."""
    return judge(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
