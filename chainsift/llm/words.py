"""Words of whole text columns as 64-bit hashes, computed with NumPy per Arrow batch.

A word is a maximal run of bytes other than the six ASCII white-space
characters.  Its hash is a polynomial over its bytes, mixed with its length,
so equal words have equal hashes in every task and distinct words collide
with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; one longer text makes a longer slice of its own.
SLICE_BYTES = 1 << 19
#: Rows hashed at once, so that a row's place in its slice fits 12 bits.
SLICE_ROWS = 1 << 12

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values over all 64 bits (a bijection, so no new collisions)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _code_of_bytes(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_CODES = {lower: _code_of_bytes(lower) for lower in (False, True)}
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base]


def running_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Polynomial of the bytes before each place."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[lower][data] * _power_table(_BASE, len(data))[: len(data)], dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, from the running sums over all bytes."""
    hashes = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all spans one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; an empty span sums to zero."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class Words:
    """Words of consecutive rows ``first_row`` … of a column, in text order."""

    first_row: int
    data: np.ndarray  # UTF-8 bytes of the rows
    offsets: np.ndarray  # byte offset of each row, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # index of each row's first word, and the number of words
    sums: np.ndarray  # running polynomial of all bytes

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans, such as whole lines."""
        return span_hashes(self.sums, starts, ends)

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Per row, the bytes for which ``wanted`` (one flag per byte) holds."""
        return per_row(wanted, self.offsets)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets from 0) of runs of rows with at most ``limit`` bytes, or one row."""
    if not len(column):
        return
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, row + SLICE_ROWS, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """Every word of every row; ``lower`` reads A-Z as a-z."""
    for first, data, offsets in slices(column, limit):
        inside = ~_SPACE[data]
        starting, ending = inside.copy(), inside.copy()
        starting[1:] &= ~inside[:-1]
        ending[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        starting[cuts] = inside[cuts]
        ending[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
        sums = running_sums(data, lower)
        hashes = span_hashes(sums, starts, ends)
        yield Words(first, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets), sums)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last size - 1 positions are left out."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for step in range(size):
        total = mix(total * np.uint64(_BASE) + hashes[step : step + len(total)])
    return total
