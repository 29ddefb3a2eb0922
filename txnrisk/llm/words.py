"""Word and n-gram hashes of whole batches of texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

from txnrisk.llm.common import ascii_lower, mix

BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_NGRAM = np.uint64(0xD6E8FEB86659FD93)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. size - 1`` modulo 2 ** 64; the longest table so far is kept."""
    if len(_tables.get(base, ())) < size:
        table = np.full(max(size, 1 << 20), base, np.uint64)
        table[0] = 1
        _tables[base] = np.cumprod(table, dtype=np.uint64)
    return _tables[base][:size]


class StretchHash:
    """64-bit hashes of any stretches of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(data) + 1)

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of each ``data[first:last]``."""
        return mix((self.sums[last] - self.sums[first]) * self.shift[first])


def find_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts and ends.

    Words are runs without ASCII white space. ``starts`` says where each text
    begins in ``data``, and where the last one ends.
    """
    inside = np.ones(256, bool)
    inside[[32, 9, 10, 11, 12, 13]] = False
    inside = inside[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[starts] = True
    before = np.append(False, inside[:-1]) & ~new_text[:-1]
    after = np.append(inside[1:], False) & ~new_text[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, in order, with A-Z read as a-z."""
    first, last = find_words(data, starts)
    text = np.searchsorted(starts, first, "right") - 1
    return StretchHash(ascii_lower()[data]).of(first, last), text


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, named by its first word's position."""
    total = max(0, len(words) - size + 1)
    found = words[:total]
    for i in range(1, size):
        found = found * _NGRAM + words[i:i + total]
    return mix(found + np.uint64(size))
