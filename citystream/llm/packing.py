"""Packing tokenised documents into training sequences of a fixed length.

A document becomes its token ids and a closing id 0; only a document longer than a
sequence is cut.  Pieces are packed best-fit, longest first, in many groups at once.
Sequences that come out nearly full are finished.  The others become items
themselves: they meet those of other groups in fewer and fewer groups, round after
round, until one group is left or a round saves nothing.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from citystream.llm.common import corpus_table, map_texts
from citystream.llm.tokens import REMEMBERED, REMEMBERED_LENGTH, byte_values, tokenizer_file
from citystream.session import materialize

#: Items per packing task, which bounds its memory; groups that meet in one later group.
GROUP_ITEMS, FAN_IN = 10_000, 8
#: A sequence with at most this share of free places is finished.
NEARLY_FULL = 0.004


class Encoder:
    """Token ids as little-endian 32-bit bytes, remembered per piece between white space.

    ``library`` defines them.  Pieces of Latin letters, ASCII digits and signs, nearly
    all of most corpora, go through a faster library with the same merges, all new
    ones of a batch at once: a NUL stands for the end of a word, a line break for that
    of a piece.
    """

    #: ASCII without space and control characters, and the Latin-1 letters: equal under all normal forms.
    PLAIN = re.compile(r"[!-~À-ÿ]+")
    #: The words of such pieces, in lower case.
    WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\n]|_)+")

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        added = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile(b"(" + b"|".join(map(re.escape, added)) + b")") if added else None
        self.known: dict[bytes, bytes] = {}
        model, byte = json.loads(definition)["model"], byte_values()
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        first = min(made)  # all single symbols come before, those at word ends included, so these join first
        if not end or made != [*range(first, first + len(made))] or any(i >= first for t, i in vocab.items() if len(t.removesuffix(end)) == 1):
            raise ValueError("not a BPE with word ends whose ids follow its merges")
        ranks = {bytes(map(byte.__getitem__, t.removesuffix(end))) + b"\0" * t.endswith(end): i for t, i in vocab.items()}
        self.fast = Encoding("words", pat_str=r"\n|[^\n\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.line = ranks[b"\n"]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole texts.  Words never span white space, so each chunk is encoded once."""
        chunks = [self.chunks(text) for text in texts]
        new = [*{c for own in chunks for c in own}.difference(self.known)]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = [*{c for own in chunks for c in own}]
        self.known.update(self.encode_chunks(new))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in chunks]
        for c in new:
            if len(c) > REMEMBERED_LENGTH:
                del self.known[c]
        return ids

    def encode_chunks(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        plain, other = [], []
        for c in chunks:
            text = c.decode()
            (plain if self.PLAIN.fullmatch(text) and not (self.special and self.special.fullmatch(c)) else other).append((c, text))
        encoded = self.library.encode_batch_fast([text for _, text in other], add_special_tokens=False)
        out = {c: np.array(e.ids, "<u4").tobytes() for (c, _), e in zip(other, encoded, strict=True)}
        if plain:
            lines = "\n".join([text for _, text in plain]).lower()
            ids = np.array(self.fast.encode_ordinary(self.WORD.sub("\\g<0>\0", lines)), "<u4")
            ends = (4 * np.flatnonzero(ids == self.line)).tolist()
            every = ids.tobytes()
            out.update((c, every[a:b]) for (c, _), a, b in zip(plain, [0, *(e + 4 for e in ends)], [*ends, len(every)], strict=True))
        return out

    def chunks(self, text: bytes) -> list[bytes]:
        if self.special and b"<" in text:
            return [c for part in self.special.split(text) for c in part.split()]
        return text.split()


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Encoder(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(ids: list, texts: list) -> dict[str, list]:
        rows = []
        for doc_id, tokens in zip(ids, encoder(shared.value).encode(texts), strict=True):
            tokens += bytes(4)
            for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                own = tokens[at : at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True), strict=True)) if rows else dict.fromkeys(("doc_id", "piece", "start", "length", "ids_crc32"), [])

    return map_texts(docs, cut, "doc_id long, piece int, start long, length long, ids_crc32 long", id_col, text_col)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, longest first, each into the fullest bin that still takes it."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free places
    some = 0  # bit r: there is a bin with r free places
    place, offset, bins = [0] * len(lengths), [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fitting = some >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            own = free[room].pop()
            if not free[room]:
                some ^= 1 << room
        else:
            room, own, bins = capacity, bins, bins + 1
        place[i], offset[i] = own, capacity - room
        if room > n:
            free[room - n].append(own)
            some |= 1 << (room - n)
    return place, offset


def _pack_groups(items: DataFrame, groups: int, capacity: int, salt: int) -> DataFrame:
    """Items (item, length) with the bin of their group that takes them, named by its first item, and their offset."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "item"], ascending=[False, True], kind="stable")
        place, offset = best_fit(rows["length"].tolist(), capacity)
        first = rows["item"].groupby(place).transform("first") if len(rows) else rows["item"]
        return pd.DataFrame({"item": rows["item"], "length": rows["length"], "bin": first, "offset": offset})

    group = F.pmod(F.xxhash64("item", F.lit(salt)), F.lit(groups))
    return items.groupBy(group.alias("g")).applyInPandas(pack, "item long, length long, bin long, offset long")


def pack(pieces: DataFrame, capacity: int, group_items: int = GROUP_ITEMS) -> DataFrame:
    """``pieces`` (any columns, with a ``length`` up to ``capacity``) plus sequence_id and offset.

    Offsets are gapless from 0 in each sequence.  Every row is an item of its own,
    repeated rows too; an empty input gives an empty result.
    """
    numbered = materialize(pieces.withColumn("item", F.monotonically_increasing_id()))
    items = numbered.select("item", F.col("length").cast("long"))
    n, salt, placed = items.count(), 0, None
    groups = max(1, -(-n // group_items))
    while True:
        packed = _pack_groups(items, groups, capacity, salt)
        if placed is None:
            placed = materialize(packed.select("item", "bin", "offset"))
            packed = items.join(placed, "item")
        else:
            moved = materialize(packed.select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("offset").alias("by")))
            packed = items.join(moved.withColumnsRenamed({"bin": "item", "into": "bin"}), "item")
            placed = materialize(
                placed.join(moved, "bin", "left").select(
                    "item", F.coalesce("into", "bin").alias("bin"), (F.col("offset") + F.coalesce("by", F.lit(0))).alias("offset")
                )
            )
        bins = packed.groupBy(F.col("bin").alias("item")).agg(F.sum("length").alias("length"))
        rest = materialize(bins.filter(F.col("length") < capacity * (1 - NEARLY_FULL)))
        left, before = rest.count(), n
        if groups == 1 or left == 0 or (salt and left > 0.99 * before):
            break
        items, n, salt = rest, left, salt + 1
        groups = max(-(-groups // FAN_IN), -(-left // group_items))
    return numbered.join(placed.withColumnRenamed("bin", "sequence_id"), "item").drop("item")


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``capacity`` tokens.

    A null or empty text is a document of one token, the closing id.
    """
    return pack(token_pieces(docs, definition, capacity, id_col, text_col), capacity)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
