"""Bounded slices of what a task makes from an Arrow batch.

A batch is bounded by what goes into it. Far more can come out of it, such as
pixels from compressed files, so results leave a task in slices of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

SLICE_BYTES = 16 << 20


def bounded(results: Iterable, size: Callable[[object], int]) -> Iterator[list]:
    """Runs of consecutive results; each ends with the one that brings it to SLICE_BYTES."""
    held, total = [], 0
    for result in results:
        held.append(result)
        total += size(result)
        if total >= SLICE_BYTES:
            yield held
            held, total = [], 0
    if held:
        yield held


def row_slices(n_rows: int, row_bytes: int) -> Iterator[slice]:
    """Slices that cover ``n_rows`` rows, each of about SLICE_BYTES when a row takes ``row_bytes``."""
    step = max(1, SLICE_BYTES // max(1, row_bytes))
    return (slice(start, start + step) for start in range(0, n_rows, step))
