"""Token counts of a byte-level BPE with word ends, without producing token ids.

A word starts as one symbol per byte and the merges join neighbours in order of
rank.  The count only needs the number of merges, so the work is a heap of ranked
neighbour pairs over a linked list of symbols.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citystream.llm.common import corpus_table, map_texts

#: Entries a worker remembers before it starts anew; longer words aren't kept.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 48


class TokenCounter:
    """Counts tokens as the tokenizer described by ``definition`` (its JSON text) would."""

    def __init__(self, definition: str):
        spec, library = json.loads(definition), Tokenizer.from_str(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["pretokenizers"][-1]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE")
        self.normalize, self.words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.end, self.vocab = model["end_of_word_suffix"] or "", model["vocab"]
        #: rank of each pair of symbols, and the symbol that each merge makes
        self.rank, self.made = {}, []
        for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            self.rank[self.vocab[a] << 32 | self.vocab[b]] = len(self.made)
            self.made.append(self.vocab[a + b])
        special = [re.escape(t["content"].encode()) for t in spec["added_tokens"]]
        self.special = re.compile(b"|".join(special)) if special else None
        self.by_word: dict[str, int] = {}
        self.by_chunk = _Chunks(self)

    def count(self, text: bytes) -> int:
        """Tokens of a whole UTF-8 text; special tokens written in it count one each."""
        for known in (self.by_chunk, self.by_word):
            if len(known) > REMEMBERED:
                known.clear()
        parts = self.special.split(text) if self.special and b"<" in text else [text]
        # bytes.split() cuts at ASCII white space, across which neither words nor accents combine
        return len(parts) - 1 + sum(sum(map(self.by_chunk.__getitem__, part.split())) for part in parts)

    def count_chunk(self, chunk: bytes) -> int:
        total = 0
        for word, _ in self.words(self.normalize(chunk.decode())):
            n = self.by_word.get(word)
            if n is None:
                n = self.merge([self.vocab[s] for s in [*word[:-1], word[-1] + self.end] if s in self.vocab])
                if len(word) <= REMEMBERED_LENGTH:
                    self.by_word[word] = n
            total += n
        return total

    def merge(self, symbols: list[int]) -> int:
        """Initial symbols minus merges; the lowest rank merges first, the leftmost of equals."""
        count = n = len(symbols)
        rank, made = self.rank.get, self.made
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = [rank(a << 32 | b) for a, b in zip(symbols, symbols[1:], strict=False)]  # of the pair that starts here
        heap = [r << 32 | i for i, r in enumerate(ranks) if r is not None]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), 1 << 32)
            if ranks[i] != r:
                continue  # one of the two has been merged since
            gone, count = right[i], count - 1
            symbols[i] = symbol = made[r]
            right[i] = after = right[gone]
            if gone < n - 1:
                ranks[gone] = None
            ranks[i] = None
            if after < n:
                left[after] = i
                ranks[i] = r = rank(symbol << 32 | symbols[after])
                if r is not None:
                    heappush(heap, r << 32 | i)
            if (before := left[i]) >= 0:
                ranks[before] = r = rank(symbols[before] << 32 | symbol)
                if r is not None:
                    heappush(heap, r << 32 | before)
        return count


class _Chunks(dict):
    """Counts of the pieces between white space, found on first use."""

    def __init__(self, counter: TokenCounter):
        self.counter = counter

    def __missing__(self, chunk: bytes) -> int:
        n = self.counter.count_chunk(chunk)
        if len(chunk) <= REMEMBERED_LENGTH:
            self[chunk] = n
        return n


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def byte_values() -> dict[str, int]:
    """Byte of each character that byte-level vocabularies write: printable ones stand for themselves, others follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(256)} - {*shown})
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, definition: str, max_tokens: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens and whether it has more than ``max_tokens``.

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows and rows
    without an id are each counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(ids: list, texts: list) -> dict[str, list]:
        tokens = [*map(counter(shared.value).count, texts)]
        return {"doc_id": ids, "n_bytes": [*map(len, texts)], "n_tokens": tokens}

    counted = map_texts(docs, count, "doc_id long, n_bytes long, n_tokens long", id_col, text_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the word-level BPE vocabulary."""
    return count_tokens(corpus_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
