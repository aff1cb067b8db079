"""Roots, paths and checks of the dataset manifest against a plain tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from citystream.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, rank int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings' digests from below."""
    level, at, paths = leaves, [*range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            path += [h for k, h in enumerate(level[i // 3 * 3 : i // 3 * 3 + 3]) if k != i % 3]
        level, at = [sha(*level[i : i + 3]) for i in range(0, len(level), 3)], [i // 3 for i in at]
    return level[0], paths


def plain(rows) -> dict:
    def leaf(row) -> str:
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([h for _, h in groups[s]]) for s in names}
    root, above = tree([below[s][0] for s in names])
    return {
        i: (h, below[s][0], root, sha(*own, *upper)) for s, upper in zip(names, above, strict=True) for (i, h), own in zip(groups[s], below[s][1], strict=True)
    }


@pytest.mark.parametrize("digits", [6, 1, 2])  # with small blocks the trees have several tiers
def test_manifest_equals_a_plain_tree(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    sizes = {"one": 1, "hot": 110, "É": 9, None: 10, "": 27, "z": 28, "-": 3, "b": 4, "c": 2, "d": 1, "e": 1}
    owners = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 997, s, None if i % 3 else "xx", i, None if i % 5 == 0 else f"té\n{i}" * (i % 4), "own", 1) for i, s in enumerate(owners)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest())
    received = F.when(F.col("doc_id") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    got = manifest.verify(docs.withColumn("received", received).select("doc_id", "source", "leaf", "received")).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got} == plain(rows)
    assert len(got) == len(rows) and all(r["verified"] == (r["doc_id"] % 2 == 1) for r in got)


def test_few_and_repeated_documents(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.leaf_digest())
    assert manifest.build_manifest(empty.select("doc_id", "source", "leaf")).count() == 0
    one = (1, "s", None, 2, "ab", None, None)
    for rows in ([one], [one, one, one, (None, None, None, None, None, None, None)]):
        docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest())
        got = manifest.build_manifest(docs.select("doc_id", "source", "leaf")).withColumn("folded", manifest.folded("leaf")).collect()
        assert len(got) == len(rows) and len({r["root"] for r in got}) == 1 and all(r["folded"] == r["root"] for r in got)
        assert len(rows) > 1 or got[0]["root"] == got[0]["leaf"]
