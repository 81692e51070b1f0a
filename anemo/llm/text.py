"""Byte and word arithmetic on Arrow text columns, many rows at a time.

Texts are UTF-8 bytes laid end to end, as Arrow stores them.  Fingerprints of
any byte range come from running sums of a polynomial in wrapping 64-bit
arithmetic, so one pass over the bytes answers every later range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U = np.uint64
BASES = (U(0x9E3779B97F4A7C15), U(0xD1342543DE82EF95))
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything but ASCII letters and digits and the bytes of other scripts' letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_POWERS: dict = {}


def slices(column: pa.Array, limit: int = 1 << 20):
    """Yield (first row, offsets, bytes) for runs of rows of about ``limit`` bytes; nulls are empty.

    A run holds whole rows, so one longer text is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary()
    column = column.cast(pa.large_string()).fill_null("").cast(kind) if not pa.types.is_large_binary(column.type) else column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _powers(base, n: int):
    """Powers of ``base`` and of its inverse, up to ``n``."""
    held = _POWERS.get(int(base))
    if held is None or len(held[0]) <= n:
        size = max(n + 1, 1 << 20)
        inverse = U(pow(int(base), -1, 1 << 64))
        held = tuple(np.concatenate([[U(1)], np.cumprod(np.full(size, b, U), dtype=U)]) for b in (base, inverse))
        _POWERS[int(base)] = held
    return held


class Prints:
    """Fingerprints of ranges of one sequence of bytes or 64-bit values."""

    def __init__(self, data: np.ndarray, which: int = 0):
        base = BASES[which]
        up, self.down = _powers(base, len(data))
        values = mixed(np.arange(1, 257, dtype=U) * base)[data] if data.dtype == np.uint8 else mixed(data ^ base)
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(values * up[: len(data)], out=self.sums[1:])

    def of(self, low, high) -> np.ndarray:
        return (self.sums[high] - self.sums[low]) * self.down[low]


def words(offsets: np.ndarray, data: np.ndarray, apart: np.ndarray = SPACES):
    """Start, end, fingerprint and row of every word; ``apart`` marks the bytes between words."""
    inside = ~apart[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return starts, ends, mixed(Prints(data).of(starts, ends)), rows


def shingles(prints: np.ndarray, rows: np.ndarray, size: int = 5):
    """Fingerprint and row of every run of ``size`` words; a shorter text is one run of all its words."""
    if not len(prints):
        return np.zeros(0, U), np.zeros(0, np.int64)
    sums = Prints(prints)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    count = np.diff(np.r_[first, len(rows)])
    end = np.repeat(first + count, count)
    at = np.arange(len(rows))
    keep = (at + size <= end) | ((at == np.repeat(first, count)) & (np.repeat(count, count) < size))
    at = at[keep]
    return mixed(sums.of(at, np.minimum(at + size, end[keep]))), rows[at]
