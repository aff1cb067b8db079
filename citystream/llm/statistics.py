"""Counts that describe a text: its words, symbols, lines and repetitions."""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
_LATER_BYTES = bytes(range(128, 192))  # all but the first byte of a UTF-8 character
_UPPER, _DIGITS, _STOPS, _SHOUTS = bytes(range(65, 91)), bytes(range(48, 58)), b".,;:", b"!?"


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct: int
    n_doubled: int
    n_lines: int
    n_upper: int
    n_digits: int
    n_stops: int
    n_shouts: int
    n_bars: int


def repeat_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice, the first occurrence included."""
    windows = [*zip(words, words[1:], words[2:], strict=False)]
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            inside[i : i + 3] = inside[j : j + 3] = b"\1\1\1"
    return sum(inside)


def text_counts(text: bytes) -> TextCounts:
    """Counts over a whole UTF-8 text."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]

    def count(these: bytes) -> int:
        return len(text) - len(text.translate(None, these))

    return TextCounts(
        len(words), len(text.translate(None, SPACE + _LATER_BYTES)), count(SYMBOLS), len(lines) - len(set(lines)), repeat_words(words),
        len(set(words)), sum(map(eq, words, words[1:])), len(lines), count(_UPPER), count(_DIGITS), count(_STOPS), count(_SHOUTS), text.count(b"|"),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios that don't depend on a text's length, and the length itself, from rows of :class:`TextCounts`."""
    c = dict(zip(TextCounts._fields, np.asarray(counts, float).reshape(-1, len(TextCounts._fields)).T, strict=True))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    by_word = [c[k] / words for k in ("word_chars", "n_repeat_words", "n_distinct", "n_doubled", "n_stops", "n_shouts")]
    by_char = [c[k] / chars for k in ("n_symbols", "n_upper", "n_digits", "n_bars")]
    return np.stack([np.log1p(c["n_words"]), *by_word, *by_char, c["n_dup_lines"] / lines, c["n_words"] / lines], axis=1)
