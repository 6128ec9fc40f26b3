"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period q: words q apart are equal, and no
neighbouring word goes on with it.  Runs are caught as the text grows.  For each power of
two t, a catcher stands on every completed block of t words (they begin t/2 apart) and
waits for the block to come again between t/2 + 1 and t words later.  Each appended word
carries, for every t, a digest of the last t words, made from two digests of half the
length.  It is compared with that of the one block whose time has come.  If they are
equal, the text ends with a square: a string of that period, twice.  The words themselves
then tell how far the run goes back and on, and squares of one run merge.

A run of four periods or more holds such a block and its return whole, and in it the
first return of the block is one period later.  So it is enough to follow the first
return to each block.  Work grows with the length of a text times its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.common import read_documents, slices

PERIODS, WORDS = 4, 6  # a run holds its period at least four times and has six words or more
AT_ONCE = 1 << 20  # words appended at once


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit digests of pairs of digests."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words two stretches share."""
    at, size, end = 0, 16, min(len(a), len(b))
    while at < end:
        differ = a[at : at + size][: end - at] != b[at : at + size][: end - at]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return end


class Catchers:
    """The runs of a text that arrives in portions.  ``longest`` bounds the length of a run,
    where it is known, and so the blocks that need a catcher."""

    def __init__(self, longest: int | None = None):
        self.longest = longest
        self.words = np.zeros(0, np.int64)
        self.digests: list[np.ndarray] = []  # for t = 1, 2, 4...: of the t words before each of the last 2t places
        self.open: dict[tuple[int, int], int] = {}  # runs that may go on: (period, start) to end
        self.last_end: dict[int, int] = {}  # for each period, where its latest run ends so far
        self.closed: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Take further words, given as whole numbers."""
        before, self.words = len(self.words), np.concatenate((self.words, words))
        for (period, start), end in list(self.open.items()):
            del self.open[period, start]
            self._extend(period, start, end)
        longest = len(self.words) if self.longest is None else min(self.longest, len(self.words))
        size, level, lower = 1, 0, np.zeros(0, np.uint64)
        while size <= longest:
            if level == len(self.digests):
                self.digests.append(np.zeros(0, np.uint64))
            # Digest number i is that of the ``size`` words that end with word ``first + i``.
            if level == 0:
                fresh = mix(words.astype(np.uint64), np.uint64(1))
            else:
                count = min(len(words), len(lower) - size // 2)
                fresh = mix(lower[len(lower) - count - size // 2 : len(lower) - size // 2], lower[len(lower) - count :])
            known = np.concatenate((self.digests[level], fresh))
            self._catch(size, known, len(self.words) - len(known), len(self.words) - len(fresh))
            self.digests[level], lower = known[-2 * size :].copy(), known
            size, level = size * 2, level + 1

    def _catch(self, size: int, digests: np.ndarray, first: int, begin: int) -> None:
        """Compare each word from ``begin`` on with its block; blocks begin ``step`` apart."""
        least, step = size // 2, max(1, size // 2)
        place = np.arange(begin, first + len(digests))
        block = (place - least) // step * step  # where the block ends, itself excluded
        can = block - 1 >= max(first, size - 1)
        place, block = place[can], block[can]
        caught = np.flatnonzero(digests[place - first] == digests[block - 1 - first])
        caught = caught[np.diff(block[caught], prepend=-1) != 0]  # the first return of each block
        period, block = place[caught] - block[caught] + 1, block[caught]
        same_run = np.zeros(len(caught), bool)
        same_run[1:] = (np.diff(block) == step) & (np.diff(period) == 0)
        for end, p in zip((block + period)[~same_run].tolist(), period[~same_run].tolist(), strict=True):
            if end > self.last_end.get(p, 0):
                back = equal_words(self.words[:end][::-1], self.words[: end - p][::-1])
                if back >= size:  # equal digests of different words: no square
                    self._extend(p, end - back - p, end)

    def _extend(self, period: int, start: int, end: int) -> None:
        end += equal_words(self.words[end:], self.words[end - period :])
        self.last_end[period] = max(end, self.last_end.get(period, 0))
        if end == len(self.words):
            self.open[period, start] = end
        elif end - start >= max(WORDS, PERIODS * period):
            self.closed.append((start, end - start, period))

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of every run so far, in this order.  A multiple of a
        run's period is caught too, over the same words; the smallest counts."""
        smallest: dict[tuple[int, int], int] = {}
        still = [(s, e - s, p) for (p, s), e in self.open.items() if e - s >= max(WORDS, PERIODS * p)]
        for start, length, period in self.closed + still:
            smallest[start, length] = min(period, smallest.get((start, length), period))
        return sorted((s, n, p) for (s, n), p in smallest.items())


def strength(run: tuple[int, int, int]) -> tuple[Fraction, int, int]:
    """Orders runs by how often their period fits in; of equals, the first and shortest wins."""
    return Fraction(run[1], run[2]), -run[0], -run[2]


def collapse(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """For each text its runs, and the text with each run cut down to its first period."""
    split = [t.split() for t in texts]
    number: dict[bytes, int] = {}
    begins = np.cumsum([0] + [len(words) + 1 for words in split])
    codes = np.empty(begins[-1], np.int64)
    for k, words in enumerate(split):  # a number of its own after each text keeps runs within it
        codes[begins[k] : begins[k + 1] - 1] = [number.setdefault(w, len(number)) for w in words]
        codes[begins[k + 1] - 1] = -1 - k
    catchers = Catchers(max(map(len, split), default=0))
    for at in range(0, len(codes), AT_ONCE):
        catchers.append(codes[at : at + AT_ONCE])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in catchers.runs():
        k = int(np.searchsorted(begins, start, side="right")) - 1
        runs[k].append((start - int(begins[k]), length, period))
    for k, found in enumerate(runs):
        if found:
            keep = np.ones(len(split[k]), bool)
            for start, length, period in found:
                keep[start + period : start + length] = False
            split[k] = [split[k][i] for i in np.flatnonzero(keep)]
    return runs, [b" ".join(words) for words in split]


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``runs`` (start, length and period in words, by
    start), ``strongest`` (the run with most periods, or null) and ``collapsed``, the text's
    words without the repetitions, joined by single spaces.

    Words are separated by ASCII white space and compared exactly.  Null and empty texts
    have no words."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    named = lambda r: dict(zip(("start", "length", "period"), r, strict=True))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, collapsed = collapse(batch.column("text").cast(pa.binary()).to_pylist())
            strongest = [named(max(found, key=strength)) if found else None for found in runs]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([[named(r) for r in found] for found in runs], pa.list_(run)),
                pa.array(strongest, run), pa.array(collapsed, pa.binary()).cast(pa.string()),
            ], ["doc_id", "runs", "strongest", "collapsed"])

    texts = read_documents(docs, id_col, text_col)
    kind, id_type = "struct<start: long, length: long, period: long>", texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(work, f"doc_id {id_type}, runs array<{kind}>, strongest {kind}, collapsed string")
