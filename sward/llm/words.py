"""Vectorised words and shingles of text columns held in Arrow batches.

UTF-8 keeps every byte of a multi-byte character at 0x80 or above, so word
classes that only name ASCII characters can be applied to bytes. Words become
64-bit hashes computed over a whole batch with array operations; long texts
are walked in pieces of bounded size, so memory follows the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_U = np.uint64


def byte_class(separators: str) -> np.ndarray:
    """True for every byte that belongs to a word, given the ASCII separators."""
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
SPACED_WORDS = byte_class(" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_WORDS = byte_class("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


def _letter_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _letter_codes()
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for step in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(max(size, PIECE_BYTES), step, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers = tuple(tables)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets); a null counts as empty. A
    single longer text makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte bounds of all words, and each text's place among them."""
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, with A-Z read as a-z."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        power, inverse = _power_tables(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[data[low:high]] * power[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


def text_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED_WORDS
               ) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): word hashes of all texts; text i has those from first[i] to first[i + 1]."""
    starts, ends, first = word_bounds(data, offsets, word_bytes)
    return hash_words(data, starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, first): hashes of each text's runs of ``size`` words, repeats included.

    A text with fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(first)
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(out_counts)])
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total += hashes[k:k + len(total)] * _U(pow(_BASE, 2 * k + 1, 2**64))
    place = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], out_counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    out = np.empty(out_first[-1], np.uint64)
    whole = np.repeat(counts >= size, out_counts)
    out[whole] = mix(total[place[whole]])
    for i in short:
        words = hashes[first[i]:first[i + 1]]
        weights = np.array([pow(_BASE, 2 * k + 1, 2**64) for k in range(len(words))], np.uint64)
        out[out_first[i]] = mix((words * weights).sum(keepdims=True) + _U(len(words)))[0]
    return out, out_first
