"""Helpers on Arrow text columns, used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8(column: pa.Array) -> pa.Array:
    """The column as large strings, NULL read as the empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a NULL-free large string column, and the offset of each text plus the end."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64, count=len(column) + 1, offset=column.offset * 8)
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``max_bytes`` of text (one text at least), with their first row."""
    ends = np.cumsum(np.diff(byte_view(column)[1]) + 16)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def words(column: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words (runs without ASCII white space), and the number of words of each text.

    ``lower`` lower-cases A-Z only.
    """
    if lower:
        column = pc.ascii_lower(column)
    lists = pc.ascii_split_whitespace(column)
    flat = lists.flatten()
    per_text = np.diff(np.frombuffer(lists.buffers()[1], dtype=np.int32 if pa.types.is_list(lists.type) else np.int64,
                                     count=len(lists) + 1, offset=lists.offset * (4 if pa.types.is_list(lists.type) else 8)))
    empty = pc.equal(pc.binary_length(flat), 0)
    if pc.any(empty).as_py():  # white space at either end of a text leaves an empty word
        gone = np.bincount(np.repeat(np.arange(len(per_text)), per_text)[empty.to_numpy(zero_copy_only=False)],
                           minlength=len(per_text))
        per_text = per_text - gone
        flat = flat.filter(pc.invert(empty))
    return flat, per_text.astype(np.int64)


MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes evenly (a finaliser; distinct values stay distinct)."""
    h = h ^ (h >> np.uint64(32))
    h = h * MIX
    h = h ^ (h >> np.uint64(32))
    h = h * MIX
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any substring of ``data``, from one pass over its bytes.

    A polynomial in an odd base, modulo 2**64, over random codes of the bytes.
    """

    BASE = 0x9E3779B97F4A7C15
    CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(RollingHash._up) <= n:
            for name, base in (("_up", self.BASE), ("_down", pow(self.BASE, -1, 2**64))):
                powers = np.full(n + 1, base, np.uint64)
                powers[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.CODES[data] * self._up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._down[start])

    def of_all(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` bytes, by start."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self._down[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by start."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: span - width], values[width - span :]) if span < width else values
