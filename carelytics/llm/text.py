"""Word hashing over whole Arrow text columns, with numpy instead of a Python loop per word.

Texts are processed in slices of about a megabyte, so memory does not grow
with the Arrow batch; a text is never cut, and one longer than a slice gets a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240501)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)

IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

# ASCII letters and digits, and every character beyond ASCII.
IS_ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        _powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE))), dtype=np.uint64)
        _inverse_powers = np.cumprod(
            np.concatenate(([np.uint64(1)], np.full(size - 1, _BASE_INVERSE))), dtype=np.uint64
        )


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` holding about ``limit`` bytes of ``column`` each, and at least one row."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Words:
    """Words of a column of texts: hash, first and past-the-end byte, and the row each word is in.

    A word is a run of the bytes that ``inside`` marks, by default all but
    ASCII white space. With ``fold_case``, A-Z count as a-z in the hashes.
    Null texts have no words.
    """

    def __init__(self, column: pa.Array, fold_case: bool = True, inside: np.ndarray = IS_WORD_BYTE):
        column = pc.fill_null(column, "")
        lengths = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
        self.rows = len(column)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column), " ")
        self.data = data = np.frombuffer(joined[0].as_buffer() or b"", dtype=np.uint8)
        self.text_starts = np.cumsum(lengths + 1) - lengths - 1
        self.text_lengths = lengths
        flags = np.zeros(len(data) + 2, dtype=np.int8)
        flags[1:-1] = inside[data]
        edges = np.diff(flags)
        self.starts = np.flatnonzero(edges == 1)
        self.ends = np.flatnonzero(edges == -1)
        self.row = np.searchsorted(self.text_starts, self.starts, side="right") - 1
        self.counts = np.bincount(self.row, minlength=self.rows)
        self.firsts = np.cumsum(self.counts) - self.counts
        self._codes = _FOLDED_CODES if fold_case else _BYTE_CODES

    @property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span, equal for equal text wherever it stands."""
        return mix64(self.span_sums(starts, ends) + (ends - starts).astype(np.uint64))

    def span_sums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial of each byte span's codes. ``x + shift(y, length of x)`` is that of two spans x and y joined."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        _grow_powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(self._codes[self.data] * _powers[: len(self.data)], out=sums[1:])
        return (sums[ends] - sums[starts]) * _inverse_powers[starts]

    def codes(self, values: np.ndarray) -> np.ndarray:
        """The code of each byte value."""
        return self._codes[values]


def shift(sums: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Polynomials of spans as they count ``places`` bytes further on."""
    _grow_powers(int(places.max(initial=0)) + 1)
    return sums * _powers[places]


def gram_hashes(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words within a row, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= _GRAM_BASE
        total += hashes[i : i + n]
    first = np.flatnonzero(row[:n] == row[size - 1 :])
    return mix64(total[first]), first
