"""Gradient-boosted trees on binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Trees:
    """All nodes of all trees; a leaf is its own child.  ``bias`` and leaf values are log-odds."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray  # a row goes left if its value is at most this
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """One value per row; every step moves all rows one level down in all trees."""
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.bias + self.value[node].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))

    def column(self, features: list[Column]) -> Column:
        """:meth:`log_odds` as a Spark expression over ``features``."""

        def walk(node: int) -> Column:
            if self.left[node] == node:
                return F.lit(float(self.value[node]))
            test = features[self.feature[node]] <= float(self.threshold[node])
            return F.when(test, walk(self.left[node])).otherwise(walk(self.right[node]))

        total = F.lit(self.bias)
        for root in self.roots:
            total = total + walk(root)
        return total


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, *, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
    least_curve: float = 0.6, shrink: float = 1.0,
) -> Trees:
    """Fit to 0/1 ``labels``.  Without rows of both kinds the result is a constant."""
    n, width = rows.shape
    weights = np.ones(n) if weights is None else weights.astype(float)
    share = (np.dot(weights, labels) + 0.5) / (weights.sum() + 1)
    out: dict[str, list] = {k: [] for k in ("roots", "feature", "threshold", "left", "right", "value")}

    def add(value: float) -> int:
        for k, v in (("feature", 0), ("threshold", np.inf), ("left", len(out["left"])), ("right", len(out["left"])), ("value", value)):
            out[k].append(v)
        return len(out["left"]) - 1

    bias = float(np.log(share / (1 - share)))
    if n and 0 < np.dot(weights, labels) < weights.sum():
        edges = [np.unique(np.quantile(rows[:, f], np.arange(1, bins) / bins, method="lower")) for f in range(width)]
        binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
        odds = np.full(n, bias)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            slope, curve = weights * (p - labels), weights * p * (1 - p)
            out["roots"].append(add(0.0))
            node = np.full(n, out["roots"][-1])
            for level in range(depth + 1):
                first = node.min()
                size = node.max() - first + 1
                at = node - first
                total = [np.bincount(at, x, size) for x in (slope, curve)]
                best, split = np.full(size, 1e-6), np.full((size, 2), -1)
                for f in range(width if level < depth else 0):
                    key = at * bins + binned[:, f]
                    g, h = (np.bincount(key, x, size * bins).reshape(size, bins).cumsum(axis=1) for x in (slope, curve))
                    g2, h2 = total[0][:, None] - g, total[1][:, None] - h
                    gain = g * g / (h + shrink) + g2 * g2 / (h2 + shrink) - (total[0] ** 2 / (total[1] + shrink))[:, None]
                    gain[(h < least_curve) | (h2 < least_curve)] = 0
                    gain[:, len(edges[f]) :] = 0
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(size), top] > best
                    best[better] = gain[np.arange(size), top][better]
                    split[better] = np.stack([np.full(size, f), top], axis=1)[better]
                moved = node.copy()
                for i in np.flatnonzero(np.bincount(at, minlength=size)):
                    own = i + first
                    f, b = split[i]
                    if out["left"][own] != own or out["value"][own]:
                        continue  # a leaf of a level above
                    if f < 0:
                        out["value"][own] = float(-rate * total[0][i] / (total[1][i] + shrink)) or 1e-12
                        continue
                    out["feature"][own], out["threshold"][own] = f, edges[f][b]
                    out["left"][own], out["right"][own] = add(0.0), add(0.0)
                    here = at == i
                    moved[here] = np.where(binned[here, f] <= b, out["left"][own], out["right"][own])
                node = moved
            odds += np.array(out["value"])[node]
    if not out["roots"]:
        out["roots"].append(add(0.0))
    whole = ("roots", "feature", "left", "right")
    return Trees(bias, depth, **{k: np.array(v, np.int64 if k in whole else float) for k, v in out.items()})
