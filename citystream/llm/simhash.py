"""Near-duplicate documents by SimHash, found by joining a binary trie with itself.

A fingerprint has a bit for each bit position that is set in more than half of the
text's shingle hashes.  Documents link when their fingerprints differ in few bits.

With at most k differing bits, two fingerprints agree in one of k + 1 blocks of
bits.  So each distinct fingerprint is sent to k + 1 places, one per block, and the
fingerprints that share a block are the subtries that are joined there: pairs of
nodes go down together, add up the bits in which they part, and are given up once
these exceed k.  A place returns what it links as stars, never all its pairs, and
the stars are merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citystream.llm.common import corpus_table, map_texts
from citystream.llm.components import connected_components
from citystream.session import materialize

BITS = 64
#: Node pairs that go down the trie at once, which bounds the memory of a task.
PAIRS_AT_ONCE = 1 << 20
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the shingles of a UTF-8 text in lower case (A-Z only), repeats included; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[: n - 1])]
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[-n:], strict=True)), dtype="<u8", count=n
    )
    counts = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):  # a bounded share of a very long text at a time
        counts += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, simhash) of every row; simhash holds the 64 bits as a signed long."""

    def run(ids: list, texts: list) -> dict[str, list]:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
        return {"doc_id": ids, "simhash": prints}

    return map_texts(docs, run, "doc_id long, simhash long", id_col, text_col)


class Stars:
    """Which of n items are linked, as a forest whose roots are the smallest items."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def trie_self_join(prints: np.ndarray, shared: int, distance: int) -> np.ndarray:
    """For each of the sorted distinct ``prints``, the first one it is linked with.

    Links join prints that agree in their ``shared`` leading bits and differ in at
    most ``distance`` others.  A node is a range of ``prints`` with a common prefix.
    """
    stars = Stars(len(prints))
    edges = np.flatnonzero(np.diff(prints >> np.uint64(BITS - shared))) + 1
    low, high = np.r_[0, edges], np.r_[edges, len(prints)]
    wide = high - low > 1
    low, high = low[wide], high[wide]
    work = [(BITS - shared - 1, low, high, low, high, np.zeros(len(low), np.int8))] if len(low) else []
    while work:
        bit, a0, a2, b0, b2, apart = work.pop()
        if bit < 0:
            stars.link(a0, b0)
            continue
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            work += [(bit, *(x[half:] for x in (a0, a2, b0, b2, apart))), (bit, *(x[:half] for x in (a0, a2, b0, b2, apart)))]
            continue
        one = np.uint64(1) << np.uint64(bit)
        # where the second child of each node begins
        a1, b1 = (np.searchsorted(prints, prints[x] & ~(one - np.uint64(1)) | one) for x in (a0, b0))
        a1, b1 = np.clip(a1, a0, a2), np.clip(b1, b0, b2)
        same = a0 == b0
        down = [(a0, a1, b0, b1, apart), (a1, a2, b1, b2, apart), (a0, a1, b1, b2, apart + 1), (a1, a2, b0, b1, apart + 1)]
        down[3] = tuple(x[~same] for x in down[3])  # a node paired with itself has this pair already
        a0, a2, b0, b2, apart = (np.concatenate(x) for x in zip(*down, strict=True))
        alive = (a0 < a2) & (b0 < b2) & (apart <= distance) & ((a0 != b0) | (a2 - a0 > 1))
        # two single prints that are linked already have nothing to add
        alive &= ~((a2 - a0 == 1) & (b2 - b0 == 1) & (stars.root[np.minimum(a0, len(prints) - 1)] == stars.root[np.minimum(b0, len(prints) - 1)]))
        if alive.any():
            work.append((bit - 1, *(x[alive] for x in (a0, a2, b0, b2, apart))))
    return stars.root


def linked_prints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values within ``distance`` bits, directly or in steps."""
    blocks = distance + 1
    starts = [BITS * i // blocks for i in range(blocks + 1)]
    turned = F.array(
        *[
            F.struct(F.lit(i).alias("block"), F.shiftleft("simhash", s).bitwiseOR(F.shiftrightunsigned("simhash", BITS - s) if s else F.lit(0)).alias("turned"))
            for i, s in enumerate(starts[:-1])
        ]
    )
    width = [b - a for a, b in zip(starts, starts[1:], strict=False)]
    places = prints.select(F.inline(turned)).withColumn("place", F.shiftrightunsigned("turned", BITS - min(width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        block, value = (np.concatenate(x) for x in zip(*parts, strict=True))
        for i in np.unique(block):
            own = np.sort(value[block == i].view(np.uint64))
            root = trie_self_join(own, width[i], distance)
            linked = np.flatnonzero(root != np.arange(len(own)))
            s = np.uint64(starts[i])
            back = (own >> s) | (own << (np.uint64(BITS) - s)) if s else own
            ends = [back[x].view(np.int64) for x in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    return places.repartition("block", "place").select("block", "turned").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links of at most ``distance``
    differing bits reach.  Texts without words, null ones included, share the
    fingerprint 0 and link like any other.  Repeated rows stay; rows without an id
    get the component of their fingerprint, null if no member has an id.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")))
    found = connected_components(linked_prints(distinct, distance))
    named = distinct.join(found.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(least, "component").select("simhash", "component_id"), "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
