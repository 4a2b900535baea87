"""A compact trie of contexts and the words after them in memory-mapped levels.

All numbers are Elias-Fano sequences: the low bits of a rising sequence side by
side, the high bits in unary. The first level holds context ids, pointers lead
to each context's children, and the second level holds the children's word ids
relative to their context, each with a count in one byte.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Steps of the quantised counts for each doubling; 255 steps reach up to about 2**32.
STEPS = 8


def _mapped(values: np.ndarray) -> np.ndarray:
    """The values in a file that only this mapping refers to, so nothing is left behind."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as f:
        values.tofile(f)
        f.flush()
        return np.memmap(f, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A non-decreasing sequence of integers from 0 to below 2**63."""

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        values = values.astype(np.uint64, copy=False)
        top = int(values[-1]) if self.n else 0
        self.low_bits = min(56, max(0, (top // max(self.n, 1)).bit_length() - 1))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.tops = int(high[-1]) + 1 if self.n else 0
        unary = np.zeros(self.n + self.tops + 1, np.uint8)
        high += np.arange(self.n)
        unary[high] = 1
        del high
        self.high = _mapped(np.packbits(unary, bitorder="little"))
        parts = [
            (values[k : k + 80_000, None] >> np.arange(self.low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8).ravel()
            for k in range(0, self.n, 80_000)  # a multiple of 8: parts end with whole bytes
        ]
        self.low = _mapped(np.concatenate([*(np.packbits(p, bitorder="little") for p in parts), np.zeros(8, np.uint8)]))

    def _lows(self, at: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))
        bit = at * self.low_bits
        return (words[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def _bits(self) -> np.ndarray:
        return np.unpackbits(self.high, count=self.n + self.tops, bitorder="little")

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at some places. The high bits are read through once, so ask for many at a time."""
        high = (np.flatnonzero(self._bits())[at] - at).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._lows(at)

    def find(self, values: np.ndarray, start: np.ndarray | None = None, end: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``values`` are in the sequence (each from its ``start`` to before its ``end``), and where.

        The high bits are read through once, so ask about many values at a time.
        """
        # The k-th zero follows the numbers whose high bits are at most k.
        firsts = np.concatenate([[0], np.flatnonzero(self._bits() == 0) - np.arange(self.tops)])
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        asked = np.flatnonzero(high < self.tops)
        high = high[asked]
        a, b = firsts[high], firsts[high + 1] - 1
        if start is not None:
            a, b = np.maximum(a, start[asked]), np.minimum(b, end[asked] - 1)
        some = a <= b
        asked, a, b = asked[some], a[some], b[some]
        low = values[asked] & np.uint64((1 << self.low_bits) - 1)
        open_ = np.flatnonzero(a < b)
        while len(open_):
            middle = (a[open_] + b[open_]) >> 1
            below = self._lows(middle) < low[open_]
            a[open_[below]] = middle[below] + 1
            b[open_[~below]] = middle[~below]
            open_ = open_[a[open_] < b[open_]]
        hit = self._lows(a) == low
        return asked[hit], a[hit]


class PairTrie:
    """Counts of pairs of a context and a word, which come sorted by context and word and without repeats."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(contexts) else np.zeros(0, np.int64)
        self.contexts = EliasFano(contexts[starts])
        self.pointers = EliasFano(np.append(starts, len(contexts)))
        pairs = np.repeat(np.arange(len(starts), dtype=np.uint64) << np.uint64(32), np.diff(np.append(starts, len(contexts))))
        pairs |= words
        self.words = EliasFano(pairs)
        self.codes = _mapped(np.clip(np.rint(np.log2(counts) * STEPS) + 1, 1, 255).astype(np.uint8))

    def find(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The count's code of each pair, 0 for an unknown one. ``sizes``: how many words follow each context."""
        codes = np.zeros(len(words), np.uint8)
        if not self.contexts.n:
            return codes
        known, rank = self.contexts.find(contexts)
        starts = self.pointers[np.arange(self.contexts.n + 1)].astype(np.int64)
        ranks = np.full(len(contexts), -1)
        ranks[known] = rank
        ranks = np.repeat(ranks, sizes)
        asked = np.flatnonzero(ranks >= 0)
        ranks = ranks[asked]
        sought = ranks.astype(np.uint64) << np.uint64(32) | words[asked]
        hit, at = self.words.find(sought, starts[ranks], starts[ranks + 1])
        codes[asked[hit]] = self.codes[at]
        return codes


def count_of(codes: np.ndarray) -> np.ndarray:
    """Counts of codes; that of an unknown pair is 0."""
    return np.where(codes > 0, 2.0 ** ((codes.astype(np.float64) - 1) / STEPS), 0.0)
