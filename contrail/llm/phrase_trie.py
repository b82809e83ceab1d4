"""Counting phrases in bounded memory: burstable containers under a shallow trie of word ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BRANCHES = 64
BURST = 1 << 15
HELD = 3 << 20


class Container:
    """Counts by phrase key, kept sorted; additions wait until they are worth merging."""

    def __init__(self, width: int):
        self.keys, self.counts, self.words = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, width), np.uint64)
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray, words: np.ndarray) -> None:
        self.waiting.append((keys, counts, words))
        self.size += len(keys)
        if self.size > 2 * len(self.keys) + 4096:
            self.settle()

    def settle(self) -> None:
        """Merge what waits, so that every phrase has one entry."""
        if not self.waiting:
            return
        parts = [(self.keys, self.counts, self.words), *self.waiting]
        keys, counts, words = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.counts, self.words = keys[heads], np.add.reduceat(counts[order], heads), words[order[heads]]
        self.waiting, self.size = [], len(heads)


class PhraseTrie:
    """Phrase counts below two levels of word ids.

    The first level branches by a phrase's first word, and a branch is one container until it
    holds over ``BURST`` phrases; then it bursts into containers by the second word. Beyond
    ``held`` phrases in all, the largest branches leave memory whole, as sorted runs. Adding up
    the counts of equal phrases over all runs gives exact counts.
    """

    def __init__(self, width: int = 0, held: int = HELD):
        self.width, self.held = width, held
        self.branches: dict[int, dict[int, Container]] = {}

    def add(self, keys: np.ndarray, first: np.ndarray, second: np.ndarray, words: np.ndarray | None = None) -> None:
        """Count occurrences of phrases, given with their first and second word's id."""
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
        counts = np.diff(np.append(heads, len(keys)))
        one = order[heads]
        paths = (first[one] % np.uint64(BRANCHES) * np.uint64(BRANCHES) + second[one] % np.uint64(BRANCHES)).astype(np.int64)
        by_path = np.argsort(paths, kind="stable")
        one, counts, paths = one[by_path], counts[by_path], paths[by_path]
        rows = np.zeros((len(one), 0), np.uint64) if words is None else words[one]
        self._place(paths, keys[one], counts, rows)

    def _place(self, paths: np.ndarray, keys: np.ndarray, counts: np.ndarray, words: np.ndarray) -> None:
        bounds = np.searchsorted(paths, np.arange(BRANCHES + 1) * BRANCHES)
        for top in np.flatnonzero(np.diff(bounds)).tolist():
            a, b = bounds[top], bounds[top + 1]
            below = self.branches.setdefault(top, {-1: Container(self.width + 1)})
            rows = np.column_stack([paths[a:b].astype(np.uint64), words[a:b]])
            if -1 in below:
                below[-1].add(keys[a:b], counts[a:b], rows)
                if below[-1].size > BURST:
                    self._burst(top)
            else:
                self._deal(below, keys[a:b], counts[a:b], rows)

    def _burst(self, top: int) -> None:
        full = self.branches[top][-1]
        full.settle()
        if full.size > BURST:
            order = np.argsort(full.words[:, 0], kind="stable")
            self.branches[top] = {}
            self._deal(self.branches[top], full.keys[order], full.counts[order], full.words[order])

    def _deal(self, below: dict[int, Container], keys: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> None:
        heads = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
        for a, b in zip(heads, np.append(heads[1:], len(keys)), strict=True):
            below.setdefault(int(rows[a, 0]), Container(self.width + 1)).add(keys[a:b], counts[a:b], rows[a:b])

    def spill(self, everything: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Sorted runs ``(prefix, key, count, words)`` of the branches that leave memory, if any have to."""
        sizes = {top: sum(c.size for c in below.values()) for top, below in self.branches.items()}
        left = sum(sizes.values())
        goal = -1 if everything else self.held // 2 if left > self.held else left
        for top in sorted(sizes, key=sizes.get, reverse=True):
            if left <= goal:
                return
            below = self.branches.pop(top)
            for path in sorted(below):
                below[path].settle()
            parts = [below[p] for p in sorted(below)]
            keys, counts, rows = (np.concatenate([getattr(c, x) for c in parts]) for x in ("keys", "counts", "words"))
            order = np.argsort(rows[:, 0], kind="stable")
            yield rows[order, 0].astype(np.int32), keys[order], counts[order], rows[order, 1:]
            left -= sizes[top]
