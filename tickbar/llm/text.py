"""Words and word shingles of Arrow text columns, hashed with numpy.

A word is a run of bytes without ASCII white space; A-Z count as a-z.  All
work is done on slices of about a megabyte, so memory does not depend on the
size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
#: ASCII letters, and all bytes of other characters.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole value."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * factor
    x = (x ^ (x >> np.uint64(32))) * factor
    return x ^ (x >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the latest size."""
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = tuple(
            np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _POWERS[size]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows; null texts are empty.

    A run holds about ``limit`` bytes, or one row that is longer.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """Hashes and places of the words of several texts that lie end to end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True, spaces: np.ndarray = _SPACES):
        size = 1 << max(21, int(len(data)).bit_length())
        powers, inverses = _powers(size)
        space = spaces[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.ones(len(data) + 1, bool)
        before[1:] = space
        self.starts = np.flatnonzero(~space & (before[:-1] | edge[:-1]))
        after = np.ones(len(data) + 1, bool)
        after[:-1] = space
        self.ends = np.flatnonzero(~space & (after[1:] | edge[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_BYTES if lower else _BYTES)[data] * powers[: len(data)], out=sums[1:])
        self._sums, self._inverses = sums, inverses
        self.hashes = self._hash(self.ends)
        #: Word number at which each text begins, and the end of the last one.
        self.bounds = np.searchsorted(self.starts, offsets)

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[self.starts]) * self._inverses[self.starts])

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words (or of shorter words)."""
        return self._hash(np.minimum(self.starts + size, self.ends))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and where each text's begin.

        A text of fewer words has its whole sequence as its one run; a text
        without words has none.
        """
        h, counts = self.hashes, self.counts
        if len(h) == 0:
            return h, np.zeros(len(counts) + 1, np.int64)
        number = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
        bounds = np.concatenate(([0], np.cumsum(number)))
        at = np.repeat(self.bounds[:-1] - bounds[:-1], number) + np.arange(bounds[-1])
        have = np.repeat(np.minimum(counts, width), number)
        total = have.astype(np.uint64) * _PLACES[-1]
        for k in range(width):
            inside = have > k
            total += np.where(inside, h[np.minimum(at + k, len(h) - 1)] * _PLACES[k], np.uint64(0))
        return mix(total), bounds
