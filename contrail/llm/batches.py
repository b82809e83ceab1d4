"""Whole groups of rows from the Arrow batches of a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        marks = list(zip(*[batch.column(k).to_pylist() for k in keys], strict=True))
        start = 0
        for i, mark in enumerate(marks):
            if mark != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, mark
        if start < len(marks):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
