"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than the ASCII spaces ``0x20`` and ``0x09-0x0D``. Words are
known by 64-bit hashes, so no task ever builds Python strings for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
STEP = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 2 << 20
RUN_BYTES = 1 << 18

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    steps = np.stack([np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)])
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


@lru_cache(maxsize=1)
def _usual_tables() -> tuple[np.ndarray, np.ndarray]:
    """The tables for runs of words of up to ``RUN_BYTES``, which a worker keeps."""
    return _power_tables(RUN_BYTES + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each row begins and ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer row stands alone."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each row's first word (plus the total)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~_IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, the same wherever they stand.

    Spans are in order and don't overlap. They are hashed in runs of ``RUN_BYTES``, so memory
    doesn't grow with the texts unless a single span is longer.
    """
    out = np.zeros(len(starts), np.uint64)
    codes, at = _LOWER_CODES if lower else _BYTE_CODES, 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + RUN_BYTES, "right")))
        run = data[starts[at] : ends[end - 1]]
        up, down = _usual_tables() if len(run) <= RUN_BYTES else _power_tables(len(run) + 1)
        sums = np.zeros(len(run) + 1, np.uint64)
        np.cumsum(codes[run] * up[: len(run)], out=sums[1:])
        first, last = starts[at:end] - starts[at], ends[at:end] - starts[at]
        out[at:end] = (sums[last] - sums[first]) * down[first]
        at = end
    return mix(out)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each row's first word (plus the total).

    NULL and blank texts have no words. ``lower`` treats A-Z as a-z.
    """
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends, lower), rows


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; runs may cross rows, see ``inside``."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= STEP
        out += words[k : k + n]
    return mix(out)


def inside(rows: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie within one row, for runs starting at each word."""
    n = int(rows[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    ok = np.ones(n, bool)
    for k in range(1, length):
        cut = rows[1:-1] - k
        ok[cut[(cut >= 0) & (cut < n)]] = False
    return ok


def shingle_sets(texts: pa.Array, width: int = 5, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of ``width``-word shingles, as sorted distinct hashes, and where rows begin.

    A text with fewer words has its whole word sequence as one shingle, one without words none.
    """
    words, rows = word_hashes(texts, lower)
    counts = np.diff(rows)
    row_of = np.repeat(np.arange(len(counts)), counts)
    runs = run_hashes(words, width)
    whole = inside(rows, width)
    found, owner = [runs[whole]], [row_of[: len(whole)][whole]]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        found.append(run_hashes(words, n)[rows[short]] ^ np.uint64(n) if len(short) else np.zeros(0, np.uint64))
        owner.append(short)
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))
