"""Token alignment against a plain version that tokenises whole texts with the libraries."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citystream.llm import alignment, tokens
from tests.llm.test_corpus import ODD, corpus, prose


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return tokens.tokenizer_file("byte_bpe_50k.json"), f.read()


def plain(texts, files) -> dict:
    """Groups by walking along both tokenisations of each text at once, and counts from all links."""
    library, pieces, byte = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1]), tokens.byte_values()
    library.encode_special_tokens = True
    own = []
    for text in texts:
        a, b = library.encode(" " + (text or ""), add_special_tokens=False), pieces.encode(text or "")
        spelt = [[bytes(byte[c] for c in t) for t in a.tokens], [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in b)]]
        if not text or not b"".join(spelt[0]) == b"".join(spelt[1]) == (" " + text).encode():
            own.append([])
            continue
        ends = [[*accumulate(map(len, s))] for s in spelt]
        shared, groups, i, j = sorted({*ends[0]} & {*ends[1]}), [], 0, 0
        for end in shared:
            i1, j1 = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append((a.ids[i:i1], b[j:j1]))
            i, j = i1, j1
        own.append(groups)
    links = [Counter(pair for a, b in groups for pair in ((i, j) for i in a for j in b)) for groups in own]
    count = Counter(pair for one in links for pair in one)
    best: dict = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return {
        i: (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), one.total(), sum(n for p, n in one.items() if count[p] == best[p[0]]),
            sum(n * count[p] for p, n in one.items()), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
        )
        for i, (g, one) in enumerate(zip(own, links, strict=True))
    }


def odd_texts() -> list[str]:
    """Made-up mixtures of white space, special strings and rare characters."""
    pick = random.Random(9)
    signs = [" ", "  ", "\n", "\t", " ", "\x1c", " ", "　", "᠎", "a", "the", "É", "漢字", "😀", "'ll", "12", "<s>", "<|endoftext|>", "▁", "\x00", "é", "ﬁ", ".", "..."]
    return ["".join(pick.choice(signs) for _ in range(pick.randrange(12))) for _ in range(1500)]


@pytest.mark.parametrize("frequent", [1_000_000, 20])  # with 20, most pairs take the shuffled join
def test_alignment_equals_a_plain_version(spark, files, frequent):
    texts = [*ODD, " leading", "trailing ", *(prose(i, 40) for i in range(30)), *odd_texts()]
    rows = alignment.align_tokenizers(corpus(spark, texts), *files, frequent_pairs=frequent).collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in rows}
    expected = plain(texts, files)
    assert {i: (texts[i], got[i], e) for i, e in expected.items() if got[i] != e} == {} and len(rows) == len(texts)


def test_long_words_and_empty_tables(spark, files):
    """A word of half a megabyte whose tokens seldom end together has more links than could be listed."""
    rows = alignment.align_tokenizers(corpus(spark, ["ab" * 250_000, "a " * 400_000]), *files).collect()
    assert all(r["n_links"] >= max(r["n_a"], r["n_b"]) and r["n_best"] == r["n_links"] for r in rows)
    assert alignment.align_tokenizers(corpus(spark, []), *files).count() == 0


def test_division_finds_every_shared_end():
    pick = random.Random(1)
    for _ in range(2000):
        size = pick.randrange(1, 40)
        a, b = (sorted({*pick.sample(range(1, size + 1), pick.randrange(size)), size}) for _ in range(2))
        groups = alignment.divide(a, b)
        assert [a[g[1] - 1] for g in groups] == [b[g[3] - 1] for g in groups] == sorted({*a} & {*b})
        assert [g[0] for g in groups] == [0, *(g[1] for g in groups[:-1])] and [g[2] for g in groups] == [0, *(g[3] for g in groups[:-1])]


def test_many_words_are_divided_like_each_alone():
    pick, words = random.Random(2), []
    for _ in range(3000):
        size = pick.randrange(1, 40)
        words.append([sorted({*pick.sample(range(1, size + 1), pick.randrange(size)), size}) for _ in range(2)])
    ends, open_, expected, at = ([], []), [], [], 0
    for a, b in words:
        first = [len(ends[0]), len(ends[1])]
        open_.append((first[0], first[0] + len(a), first[1], first[1] + len(b)))
        expected += [(first[0] + a0, first[0] + a1, first[1] + b0, first[1] + b1) for a0, a1, b0, b1 in alignment.divide(a, b)]
        for side, own in zip(ends, (a, b), strict=True):
            side += [at + end for end in own]
        at += a[-1]
    assert [*map(tuple, alignment.divide_words(*map(np.array, ends), np.array(open_)).tolist())] == expected
