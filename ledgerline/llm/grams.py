"""Letter n-grams of many texts at once, as numpy arrays."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np

CHARS_AT_ONCE = 2_000_000


def letter_table() -> np.ndarray:
    """Packed bits, one for each code point: whether it is a letter."""
    return np.packbits([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def portions(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about two million characters, with the number of the first."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE or i == len(texts) - 1:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0


def grams(texts: list[str], letters: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (64 bits) of the lower-cased n-grams whose inner characters are letters,
    and the number of the text that each comes from.  Whatever is not a letter counts as
    a word's edge, so an n-gram never spans two words."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\0".join(["", *lowered, "\0"]).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    is_letter = (letters[codes >> 3] >> (7 - (codes & 7)) & 1).astype(bool)
    codes[~is_letter] = 0
    inner = np.ones(max(0, len(codes) - n + 1), bool)
    hashed = np.zeros(len(inner), np.uint64)
    for k in range(n):
        part = slice(k, k + len(inner))
        if 0 < k < n - 1:
            inner &= is_letter[part]
        hashed = (hashed ^ codes[part].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    places = np.flatnonzero(inner)
    begins = np.cumsum([1] + [len(t) + 1 for t in lowered])
    return hashed[places], np.minimum(np.searchsorted(begins, places + 1, side="right") - 1, len(texts) - 1)
