"""How the tokens of one tokenizer correspond to those of another, over a whole corpus.

Both tokenizers cut the same bytes.  Where both have a token end, the text can be cut
too, and the tokens between two such places belong together.  The places are found by
divide and conquer: look for a shared end near the middle, then go on in both halves; an
interval without one is a group.  How many documents link two token ids tells how well
the ids translate into each other.

A space between two words is a shared end under both tokenizers, so the words of a text
are separate from the start, and each is tokenised and divided once for all its places.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from citystream.llm.common import corpus_table, frequent_part, map_texts
from citystream.llm.tokens import REMEMBERED_LENGTH, byte_values, tokenizer_file
from citystream.session import scratch_path

#: The split pattern of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words a worker remembers before it forgets those that the texts at hand don't hold.
REMEMBERED = 250_000
#: Words that are aligned together; with their length, this bounds the memory that takes.
TOGETHER = 10_000
#: Pairs of ids whose counts are broadcast.
FREQUENT_PAIRS = 1_000_000
#: A group with more links than this has them counted, not listed.
LISTED_LINKS = 100
ONE = array("q", [1]).tobytes()
#: A single space between two other characters.
SPACE = re.compile(r" (?<=\S )(?=\S)")

COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<bigint>, links array<bigint>"


def shared_end(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> tuple[int, int] | None:
    """Where to cut the tokens a0 to a1 and b0 to b1 (by their ends ``a`` and ``b``), as near the middle of the first as can be."""
    low = high = (a0 + a1 - 1) // 2
    while low >= a0 or high < a1 - 1:
        for i in (low, high):
            if a0 <= i < a1 - 1:
                j = bisect_left(b, a[i], b0, b1 - 1)
                if b[j] == a[i]:
                    return i + 1, j + 1
        low, high = low - 1, high + 1
    return None


def divide(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """The groups of two tokenisations with the ends ``a`` and ``b``, as (a0, a1, b0, b1) in order."""
    groups, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        cut = None if a1 - a0 == 1 or b1 - b0 == 1 else shared_end(a, b, a0, a1, b0, b1)
        if cut:
            open_ += [(cut[0], a1, cut[1], b1), (a0, cut[0], b0, cut[1])]
        else:
            groups.append((a0, a1, b0, b1))
    return groups


def divide_words(a: np.ndarray, b: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """:func:`divide` for many words at once: all intervals look for a shared end in step.

    ``a`` and ``b`` are ends that rise over all words, ``open_`` has a row (a0, a1, b0, b1)
    per word; so has the result per group, in order.
    """
    groups, far = [], np.zeros(len(open_), "i8")  # how far from its middle an interval looks
    while len(open_):
        a0, a1, b0, b1 = open_.T
        low, high = (a0 + a1 - 1) // 2 - far, (a0 + a1 - 1) // 2 + far
        leaf = (a1 - a0 == 1) | (b1 - b0 == 1) | ((low < a0) & (high >= a1 - 1))
        groups.append(open_[leaf])
        open_, far, low, high = open_[~leaf], far[~leaf], low[~leaf], high[~leaf]
        a0, a1, b0, b1 = open_.T
        i = np.maximum(low, a0)
        other = (b[np.searchsorted(b, a[i])] != a[i]) & (high < a1 - 1)
        i[other] = high[other]
        j = np.searchsorted(b, a[i])
        cut = b[j] == a[i]
        i, j = i[cut] + 1, j[cut] + 1
        halves = [np.stack([a0[cut], i, b0[cut], j], 1), np.stack([i, a1[cut], j, b1[cut]], 1)]
        open_, far = np.concatenate([open_[~cut], *halves]), np.concatenate([far[~cut] + 1, np.zeros(2 * len(i), "i8")])
    found = np.concatenate(groups) if groups else open_
    return found[np.argsort(found[:, 0])]


class Aligner:
    """Aligns a byte-level BPE (the JSON text of its file) with a sentencepiece model (the bytes of its file)."""

    def __init__(self, definition: str, model: bytes):
        vocab, byte = json.loads(definition)["model"]["vocab"], byte_values()
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocab.items() if token not in special}
        self.fast = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.n_pieces = self.pieces.get_piece_size()
        self.b_bytes = [*map(self.piece_bytes, range(self.n_pieces))]
        self.a_size = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_size = np.array([*map(len, self.b_bytes)])
        #: each id as it is written before another of its group and at the end of its side
        self.a_text = np.array([[f"{i}{sign}" for sign in ",|"] for i in range(len(self.a_size))], object)
        self.b_text = np.array([[f"{i}{sign}" for sign in ",;"] for i in range(self.n_pieces)], object)
        self.known: dict[str, tuple | None] = {}

    def piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def byte_ids(self, text: str) -> list[int]:
        """The same ids from the faster of two libraries where both know the characters, else from the one that defines them."""
        return self.fast.encode_ordinary(text) if text.isascii() or max(text) < "ɐ" else self.library.encode(text, add_special_tokens=False).ids

    def align_word(self, word: str, b: list[int]) -> tuple | None:
        """Counts, groups and linked ids of a space and ``word``; None if the tokens don't spell them."""
        a = self.byte_ids(" " + word)
        spelt, pieces = [*map(self.a_bytes.__getitem__, a)], [*map(self.b_bytes.__getitem__, b)]
        if not b"".join(spelt) == b"".join(pieces) == b" " + word.encode():
            return None
        groups = divide([*accumulate(map(len, spelt))], [*accumulate(map(len, pieces))])
        size, text, pairs, counted = self.n_pieces, [], [], {}
        for a0, a1, b0, b1 in groups:
            if a1 - a0 == b1 - b0 == 1:  # most groups are a token each
                i, j = a[a0], b[b0]
                text.append(f"{i}|{j}")
                pairs.append(i * size + j)
                continue
            text.append(f"{','.join(map(str, a[a0:a1]))}|{','.join(map(str, b[b0:b1]))}")
            if (a1 - a0) * (b1 - b0) <= LISTED_LINKS:
                pairs += [i * size + j for i in a[a0:a1] for j in b[b0:b1]]
            else:
                left, right = Counter(a[a0:a1]), Counter(b[b0:b1])
                for i, n in left.items():
                    for j, m in right.items():
                        counted[i * size + j] = counted.get(i * size + j, 0) + n * m
        links = ONE * len(pairs) + array("q", counted.values()).tobytes() if counted else ONE * len(pairs)
        return len(a), len(b), len(groups), array("q", [*pairs, *counted]).tobytes(), links, ";".join(text) + ";"

    def align_words(self, words: list[str]) -> dict[str, tuple | None]:
        """:meth:`align_word` of each word, the short ones all together."""
        pieces = self.pieces.encode(words, num_threads=1)
        done, short = {}, []
        for word, b in zip(words, pieces, strict=True):
            if len(word) > REMEMBERED_LENGTH:
                done[word] = self.align_word(word, b)
            elif b"".join(map(self.b_bytes.__getitem__, b)) == (spaced := " " + word).encode():
                short.append((word, self.byte_ids(spaced), b))
            else:
                done[word] = None
        if not short:
            return done
        words, a, b = zip(*short, strict=True)
        n_a, n_b = (np.fromiter(map(len, ids), "i8", len(ids)) for ids in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), "i8", n.sum()) for ids, n in ((a, n_a), (b, n_b)))
        if b"".join(map(self.a_bytes.__getitem__, a_ids.tolist())) != (" " + " ".join(words)).encode():
            return done | {word: self.align_word(word, ids) for word, _, ids in short}
        last_a, last_b = n_a.cumsum(), n_b.cumsum()
        groups = divide_words(self.a_size[a_ids].cumsum(), self.b_size[b_ids].cumsum(), np.stack([last_a - n_a, last_a, last_b - n_b, last_b], 1))
        a0, a1, b0, b1 = groups.T
        last = np.searchsorted(a1, last_a, "right")  # groups up to each word's end

        links = (a1 - a0) * (b1 - b0)
        last_link = links.cumsum()
        own = np.repeat(np.arange(len(groups)), links)
        i, j = np.divmod(np.arange(len(own)) - (last_link - links)[own], (b1 - b0)[own])
        pairs = (a_ids[a0[own] + i] * self.n_pieces + b_ids[b0[own] + j]).tobytes()

        text = np.empty(len(a_ids) + len(b_ids), object)  # per group the first side's ids, then the second's
        ends_a, ends_b = np.zeros(len(a_ids), "i8"), np.zeros(len(b_ids), "i8")
        ends_a[a1 - 1] = ends_b[b1 - 1] = 1
        text[np.arange(len(a_ids)) + np.repeat(b0, a1 - a0)] = self.a_text[a_ids, ends_a]
        text[np.arange(len(b_ids)) + np.repeat(a1, b1 - b0)] = self.b_text[b_ids, ends_b]
        text = text.tolist()

        g = p = t = 0
        for word, n, m, g1, p1, t1 in zip(words, n_a.tolist(), n_b.tolist(), last.tolist(), last_link[last - 1].tolist(), (last_a + last_b).tolist(), strict=True):
            done[word] = n, m, g1 - g, pairs[8 * p : 8 * p1], ONE * (p1 - p), "".join(text[t:t1])
            g, p, t = g1, p1, t1
        return done

    def align(self, texts: list[str]) -> list[tuple]:
        """Per text: n_a, n_b, n_groups, n_links, groups, the distinct pairs of linked ids and how many links each has."""
        words = [SPACE.split(text) if text else [] for text in texts]
        every = {w for own in words for w in own}
        new = [*every.difference(self.known)]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {w: self.known[w] for w in every.intersection(self.known)}
        for i in range(0, len(new), TOGETHER):
            self.known.update(self.align_words(new[i : i + TOGETHER]))
        rows = [self.total([*map(self.known.__getitem__, own)]) for own in words]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return rows

    def total(self, words: list[tuple | None]) -> tuple:
        if not words or None in words:
            return 0, 0, 0, 0, "", [], []
        n_a, n_b, n_groups, pairs, links, groups = zip(*words, strict=True)
        pairs, place = np.unique(np.frombuffer(b"".join(pairs), "i8"), return_inverse=True)
        sums = np.zeros(len(pairs), "i8")
        np.add.at(sums, place, np.frombuffer(b"".join(links), "i8"))
        return sum(n_a), sum(n_b), sum(n_groups), int(sums.sum()), "".join(groups)[:-1], pairs, sums


@lru_cache(maxsize=2)
def aligner(definition: str, model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(definition, model)


def link_texts(docs: DataFrame, definition: str, model: bytes, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the token and group counts, the ``groups`` as text (or their SHA-256) and the distinct linked ``pairs`` with their ``links``.

    A pair is the first tokenizer's id times the size of the second's vocabulary plus
    the second's id.  Null and empty texts, and those that the tokens don't spell
    exactly, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def link(ids: list, texts: list) -> dict[str, list]:
        rows = aligner(*shared.value).align([t.decode() for t in texts])
        n_a, n_b, n_groups, n_links, groups, pairs, links = ([*column] for column in zip(*rows, strict=True)) if rows else [[]] * 7
        if digest:
            groups = [g and sha256(g.encode()).hexdigest() for g in groups]
        return {"doc_id": ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": groups, "pairs": pairs, "links": links}

    return map_texts(docs, link, COLUMNS, id_col, text_col)


def count_pairs(linked: DataFrame, n_pieces: int) -> DataFrame:
    """Per pair: the number ``n`` of rows that link it, and whether that is the highest for its first id."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = counts.withColumn("a", F.floor(F.col("pair") / n_pieces))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # a row per id of the first vocabulary
    return counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(
    docs: DataFrame,
    definition: str,
    model: bytes,
    digest: bool = False,
    frequent_pairs: int = FREQUENT_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and ``groups`` (see :func:`link_texts`).

    A link joins two tokens of one group.  ``count_sum`` adds up, over the row's links,
    how many rows of the corpus link the same ids; ``n_best`` counts the links whose
    ids are linked most often for their first id.  Repeated rows are rows of their own.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, f"alignment-{uuid4()}")
    n_pieces = SentencePieceProcessor(model_proto=model).get_piece_size()
    linked = link_texts(docs, definition, model, digest, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    linked.write.option("compression", "zstd").parquet(f"{path}/links")  # read three times below
    linked = spark.read.schema(linked.schema).parquet(f"{path}/links")
    count_pairs(linked, n_pieces).write.parquet(f"{path}/pairs")
    frequent, rest = frequent_part(spark.read.schema("pair long, n long, best boolean").parquet(f"{path}/pairs"), frequent_pairs)

    def scores(links: DataFrame) -> DataFrame:
        return links.groupBy("row").agg(F.sum(F.col("links") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"))

    each = linked.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("own")).select("row", "own.links", F.col("own.pairs").alias("pair"))
    each = each.join(F.broadcast(frequent), "pair", "left")
    few = each.filter("n IS NULL").select("row", "links", "pair").join(rest, "pair")
    sums = scores(each).unionByName(scores(few)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return linked.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups"
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level tokens against sentence pieces in all documents; the groups as their SHA-256."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = align_tokenizers(corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), model, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
