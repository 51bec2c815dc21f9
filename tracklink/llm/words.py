"""Word and word-sequence hashes of whole Arrow text batches.

A word is a run of bytes other than the ASCII space and the control
characters tab to carriage return.  All documents of a slice are hashed at
once: every byte adds ``value[byte] * M**position`` to a running sum modulo
2**64, so the hash of a span is a difference of two sums divided by
``M**start`` (``M`` is odd and has an inverse).  A mixing step then spreads
the bits.  Hashes depend on the bytes alone, so every task agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64; grown by doubling and kept per process."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.ones(1, dtype=np.uint64)
        while len(known) < count:
            known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        if len(known) <= 8 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:count]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]`` of a byte array."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


@dataclass
class TextSlice:
    """Consecutive documents of one batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of whole documents of about ``slice_bytes`` each.

    A null text reads as an empty one; a longer document forms a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte spans, hashes, and the range of word indexes of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(piece: TextSlice, lower: bool = False) -> Words:
    """Find and hash the words of every document of a slice; ``lower`` folds A-Z to a-z first."""
    data = _LOWER[piece.data] if lower else piece.data
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    begins = np.diff(inside)
    is_start, is_end = begins[:-1] == 1, begins[1:] == -1
    # A word never crosses from one document into the next.
    edges = piece.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    crossing = edges[(inside[edges] == 1) & (inside[edges + 1] == 1)]
    is_start[crossing] = True
    is_end[crossing - 1] = True
    starts, ends = np.flatnonzero(is_start), np.flatnonzero(is_end) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, piece.offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes (empty when there are fewer)."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - length + 1, dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[k : k + len(out)]
    return mix(out)
