"""Words of many texts at once, as arrays of byte positions and 64-bit hashes.

A word is a run of bytes other than a space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 18

_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base to the powers 0, 1, ... modulo 2 to the 64th."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        steps = np.full(max(count, SLICE_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        if count > 8 * SLICE_BYTES:
            return np.multiply.accumulate(steps)
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:count]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range codes[start:end], equal for equal content wherever it lies."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of the rows first_row, first_row + 1, ...: those of row i are first[i] to first[i + 1]."""

    first_row: int
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word, from 0 for the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column of texts and where each begins and ends; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def slices(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a column of texts, slice by slice; lower: A to Z count as a to z."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        edges = offsets[row : last + 1] - offsets[row]
        part = data[offsets[row] : offsets[last]]
        inside = ~_SPACES[part]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        joints = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(part))]
        begins[joints] = inside[joints]
        ends[joints - 1] = inside[joints - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[part]
        yield Words(row, np.searchsorted(starts, edges), starts, stops, range_hashes(codes, starts, stops), part)
        row = last


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of so many consecutive words within one row, and the first word of each."""
    firsts = np.arange(max(0, len(words.hashes) - length + 1))
    rows_end = np.repeat(words.first[1:], np.diff(words.first))[: len(firsts)]
    firsts = firsts[firsts + length <= rows_end]
    return range_hashes(words.hashes, firsts, firsts + length), firsts
