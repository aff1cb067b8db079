"""Removing long byte strings that documents repeat, however they are aligned.

A byte goes if a string of LENGTH bytes that covers it also starts earlier.  Every
such string picks an anchor by its content alone, the least of the hashes of its
short substrings, so equal strings pick equal anchors.  Strings in a row that share
an anchor form a context.  Equal contexts are settled by comparing hashes, first
within a task and then between tasks.  Contexts
that differ around an equal anchor, where a repeat begins or ends, are settled by a
suffix array over their bytes.  An anchor with very many contexts, such as a phrase
that documents use in different sentences, is settled in blocks, and what is the
earliest string of its block is then compared between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citystream.llm.common import corpus_table, row_key
from citystream.llm.suffixes import suffix_array
from citystream.session import ship_library

#: Bytes of a repeated string, and of the substrings that are hashed for anchors.
LENGTH, ANCHOR = 100, 40
#: Contexts that a task compares with each other before they are sent on, which bounds its memory.
CONTEXTS_AT_ONCE = 300_000
#: Different contexts of one anchor that are settled together, on average.
BLOCK_CONTEXTS = 1_000
_STEP = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbouring bytes, from those of half the size."""
    part = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    part ^= part >> np.uint64(29)
    whole, done, width = None, 0, 1
    while True:
        if size & width:
            if whole is None:
                whole = part
            else:
                n = len(data) - done - width + 1
                whole = whole[:n] * np.uint64(pow(_STEP, width, 1 << 64)) + part[done : done + n]
            done += width
        if done == size:
            whole = whole ^ whole >> np.uint64(31)
            return whole * np.uint64(0xD6E8FEB86659FD93)
        n = len(part) - width
        part = part[:n] * np.uint64(pow(_STEP, width, 1 << 64)) + part[width:]
        width *= 2


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def contexts(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[list, list, list, list]:
    """First and last start of the strings that share an anchor, the anchor's hash and that of all their bytes."""
    if len(text) < length:
        return [], [], [], []
    hashes = rolling_hashes(np.frombuffer(text, np.uint8), anchor)
    # the leftmost of equal hashes, as the place is in the lower half
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    at = (window_minima(ranked, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    turns = np.flatnonzero(np.diff(at)) + 1
    first, last = np.r_[0, turns], np.r_[turns, len(at)] - 1
    starts, ends = first.tolist(), last.tolist()
    whole = [xxh64_intdigest(text[a : b + length]) for a, b in zip(starts, ends, strict=True)]
    return starts, ends, hashes[at[first]].view(np.int64).tolist(), np.array(whole, np.uint64).view(np.int64).tolist()


def settle_copies(found: np.ndarray) -> list[np.ndarray]:
    """``found`` (rows doc, first, last, anchor, whole) plus whether a context is a copy of an earlier one in it.

    Neighbouring copies become one row.  Its anchor is replaced by a value of its own,
    so however often a passage occurs, only its first context here meets those of
    other tasks.
    """
    doc, first, last, anchor, whole = found
    order = np.lexsort((first, doc, whole))
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(whole[order]) != 0) | (np.diff(anchor[order]) != 0)
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
    copy = np.empty(len(doc), bool)
    copy[order] = (doc[order] != doc[leader]) | (first[order] != first[leader])
    follows = np.zeros(len(doc), bool)
    follows[1:] = copy[1:] & copy[:-1] & (doc[1:] == doc[:-1]) & (first[1:] == last[:-1] + 1)
    begins = np.flatnonzero(~follows)
    last = last[np.r_[begins[1:], len(doc)] - 1]
    doc, first, anchor, whole, copy = (x[begins] for x in (doc, first, anchor, whole, copy))
    own = (doc.view(np.uint64) * np.uint64(_STEP) + first.view(np.uint64)) * np.uint64(_STEP)
    return [doc, first, last, np.where(copy, own.view(np.int64), anchor), np.where(copy, 0, whole), copy]


def gathered(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[np.ndarray]:
    """The contexts of many documents at a time (rows doc, first, last, anchor, whole), from batches of (doc, text)."""
    held, n = [], 0
    for batch in batches:
        for doc, own in zip(*batch.columns, strict=True):
            found = contexts(own.as_py(), length, anchor)
            held.append(np.array([[doc.as_py()] * len(found[0]), *found], np.int64))
            n += len(found[0])
            if n >= CONTEXTS_AT_ONCE:
                yield np.concatenate(held, axis=1)
                held, n = [], 0
    if n:
        yield np.concatenate(held, axis=1)


def crowded_anchors(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, block: int = BLOCK_CONTEXTS) -> dict[int, int]:
    """Anchors with more than ``block`` different contexts, and the number of blocks for each.

    Anchors that a task meets once are left out of its counts, so a group that isn't
    split has at most one context a task more than ``block``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in gathered(batches, length, anchor):
            different = np.unique(found[4], return_index=True)[1]
            anchors, n = np.unique(found[3][different], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[n > 1]), pa.array(n[n > 1])], ["anchor", "n"])

    counts = texts.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return {r["anchor"]: -(-r["n"] // block) for r in counts.filter(F.col("n") > block).collect()}


def sharing(parts: list[tuple[int, int, bytes]], length: int = LENGTH) -> list[tuple[int, int, bytes]]:
    """Those of ``parts`` (doc, start, bytes) with a string that occurs more than once in all of them."""
    seen: set[bytes] = set()
    again: set[bytes] = set()
    for _, _, own in parts:
        for i in range(len(own) - length + 1):
            string = own[i : i + length]
            (again if string in seen else seen).add(string)
    return [p for p in parts if any(p[2][i : i + length] in again for i in range(len(p[2]) - length + 1))] if again else []


def earlier_strings(parts: list[tuple[int, int, bytes]], length: int = LENGTH) -> list[tuple[int, int]]:
    """(doc, start) of the strings in ``parts`` (doc, start, bytes) that also occur at a smaller (doc, start)."""
    text = b"".join(p[2] for p in parts)
    place: list[tuple[int, int] | None] = []
    for doc, start, own in parts:
        place += [(doc, start + i) for i in range(len(own) - length + 1)]
        place += [None] * (length - 1)
    repeated, run, before = [], [], b""
    for i in suffix_array(text):
        if place[i] is None:
            continue
        own = text[i : i + length]
        if own != before:
            if len(run) > 1:
                first = min(run)
                repeated += [p for p in run if p != first]
            run, before = [], own
        run.append(place[i])
    if len(run) > 1:
        first = min(run)
        repeated += [p for p in run if p != first]
    return repeated


def runs(strings: list[tuple[int, int, int]], length: int) -> list[tuple[int, int, int]]:
    """(doc, start, end) of the bytes covered by the strings of each (doc, first start, last start)."""
    out: list[list[int]] = []
    for doc, first, last in sorted(strings):
        if out and out[-1][0] == doc and first <= out[-1][2]:
            out[-1][2] = max(out[-1][2], last + length)
        else:
            out.append([doc, first, last + length])
    return [tuple(r) for r in out]


def _in_arrow(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK_CONTEXTS
) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the remaining bytes as ``kept``.

    Strings never cross documents and are judged on the input.  Earlier means a
    smaller doc_id, or an earlier start in the same document.  Null texts count as
    empty.  Documents without an id stand under a negative key made from their
    text, so before all others.  Repeated rows count as one document: what they
    share is no repeat by itself.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b""))
    texts = docs.select(row_key(id_col, text_col).alias("doc_id"), text.alias("text"))

    crowded = crowded_anchors(texts, length, anchor, block)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in gathered(batches, length, anchor):
            settled = settle_copies(found)
            # equal contexts share a block; block 0 has all contexts of its anchor
            blocks = [w % crowded[a] + 1 if a in crowded else 0 for a, w in zip(settled[3].tolist(), settled[4].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, settled), pa.array(blocks, pa.int64())], ["doc_id", "first", "last", "anchor", "whole", "copy", "block"])

    found = texts.mapInArrow(find, "doc_id long, first long, last long, anchor long, whole long, copy boolean, block long")
    same = Window.partitionBy("anchor", "block", "whole").orderBy("doc_id", "first")
    every = Window.partitionBy("anchor", "block").orderBy("whole", "doc_id", "first").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = found.select(
        "doc_id", "first", "last", "anchor", "block",
        (F.col("copy") | (F.first(F.struct("doc_id", "first")).over(same) != F.struct("doc_id", "first"))).alias("copy"),
        ((F.col("block") > 0) | (F.first("whole").over(every) != F.last("whole").over(every))).alias("several"),
    ).filter("copy OR several")
    marks = judged.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", F.when(~F.col("copy"), F.col("anchor")).alias("anchor"), "block")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs that equal contexts cover, and the bytes of those that are still open."""
        for batch in batches:
            rows = []
            for doc, own, around in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += [(*run, None, None, None) for run in runs([(doc, m["first"], m["last"]) for m in around if m["anchor"] is None], length)]
                for m in around:
                    if m["anchor"] is not None:
                        a, b = m["first"], m["last"] + length
                        rows.append((doc, a, b, m["anchor"], m["block"], own[a:b]))
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["doc_id", "start", "end", "anchor", "block", "bytes"])

    pieces = texts.join(marks, "doc_id").select("doc_id", "text", "marks").mapInArrow(cut, "doc_id long, start long, end long, anchor long, block long, bytes binary")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs that go, and the strings that only other blocks of their anchor can settle, by their hash."""
        names = ["doc_id", "start", "end", "anchor", "string"]
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (key, part), own in groupby(rows, key=lambda r: r[3:5]):
            if key is None:
                while chunk := [(*r[:3], None, None) for _, r in zip(range(10_000), own, strict=False)]:
                    yield _in_arrow(names, chunk)
                continue
            parts = [(r[0], r[1], r[5]) for r in own]
            repeated = earlier_strings(sharing(parts, length), length)
            if repeated:
                yield _in_arrow(names, [(*run, None, None) for run in runs([(d, i, i) for d, i in repeated], length)])
            if part:
                settled = set(repeated)
                for doc, start, text in parts:
                    left = [i for i in range(len(text) - length + 1) if (doc, start + i) not in settled]
                    strings = np.array([xxh64_intdigest(text[i : i + length]) for i in left], np.uint64).view(np.int64).tolist()
                    yield _in_arrow(names, [(doc, start + i, start + i + length, key, h) for i, h in zip(left, strings, strict=True)])

    spread = F.coalesce("anchor", F.xxhash64("doc_id", "start"))  # runs that are settled go anywhere
    settled = pieces.repartition(spread, "block").sortWithinPartitions("anchor", "block").mapInArrow(settle, "doc_id long, start long, end long, anchor long, string long")
    equal = Window.partitionBy("anchor", F.coalesce("string", F.xxhash64("doc_id", "start"))).orderBy("doc_id", "start")
    covered = settled.withColumn("earliest", F.first(F.struct("doc_id", "start")).over(equal)).filter(F.col("string").isNull() | (F.col("earliest") != F.struct("doc_id", "start")))
    gone = covered.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("gone"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, own, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                kept, at, n = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if start > at or not n:
                        n += 1
                        kept.append(own[at:start])
                    at = max(at, end)
                rest = b"".join([*kept, own[at:]])
                out.append((doc, len(own), len(own) - len(rest), n, rest))
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(gone, "doc_id", "left").select("doc_id", "text", "gone").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all documents without strings of 100 bytes that occur earlier."""
    kept = remove_repeats(corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
