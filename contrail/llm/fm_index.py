"""A compressed full-text index over sequences of numbers, searched backwards."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank queries on a sequence of small integers, kept as one packed bit plane per binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.planes = []
        bits = max(1, int(symbols.max(initial=0)).bit_length())
        rest = symbols
        for bit in range(bits - 1, -1, -1):
            ones = (rest >> bit) & 1 == 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, np.uint8)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.planes.append((bit, packed, before, len(ones) - int(ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        every = np.arange(int(symbols.max(initial=0)) + 1)
        self.origins = self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where places of the sequence lie on the lowest level, on each symbol's way down."""
        for bit, packed, before, zeros in self.planes:
            word = at >> 6
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & low)
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        return self._descend(symbols, ends) - self.origins[symbols]


class FMIndex:
    """Finds where patterns occur in a set of number sequences.

    ``sequences`` come end to end with ``starts`` where each begins; none matches across an end.
    """

    def __init__(self, sequences: np.ndarray, starts: np.ndarray):
        self.alphabet, codes = np.unique(sequences, return_inverse=True)
        text = np.insert(codes + 1, np.append(starts[1:], len(codes)), 0)
        rank = np.where(text == 0, np.cumsum(text == 0), text + (text == 0).sum())
        step = 1
        while True:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            self.order = np.lexsort((after, rank))
            fresh = np.ones(len(rank), bool)
            fresh[1:] = (np.diff(rank[self.order]) != 0) | (np.diff(after[self.order]) != 0)
            rank = np.empty_like(rank)
            rank[self.order] = np.cumsum(fresh)
            if fresh.all() or step * 2 >= len(rank):
                break
            step *= 2
        self.wavelet = WaveletMatrix(text[self.order - 1])
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=len(self.alphabet) + 1)))
        self.text = text

    def search(self, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns of ``length`` numbers that end before each place of the text.

        Patterns are read backwards; one that matches only itself keeps its range from then on.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text), np.int64)
        active = np.arange(len(ends))
        for back in range(1, length + 1):
            symbols = self.text[ends[active] - back]
            low[active] = self.first[symbols] + self.wavelet.rank(symbols, low[active])
            high[active] = self.first[symbols] + self.wavelet.rank(symbols, high[active])
            active = active[high[active] - low[active] > 1]
        return low, high
