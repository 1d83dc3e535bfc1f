"""Helpers for lists and texts of unequal length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every run, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def portions(batches: Iterator[pa.RecordBatch], column: str | int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in portions of about ``size`` bytes of a text column; a longer text is one of its own."""
    for batch in batches:
        if len(batch):
            before = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)) // size
            starts = np.flatnonzero(np.diff(before, prepend=-1))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
                yield batch.slice(a, b - a)
