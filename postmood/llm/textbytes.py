"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Tasks see their texts as one byte buffer with row offsets, a few megabytes at a
time.  Hashes of any byte span come from one running sum over the buffer, so
words, word shingles and fixed-length strings are hashed without a Python loop.
Null texts count as empty throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for slices of usual size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        have = np.multiply.accumulate(table)
        if len(have) <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets (one more than rows)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8), bounds


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of runs of rows holding up to ``max_bytes``."""
    data, bounds = utf8(column)
    n, lo = len(bounds) - 1, 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        lo = hi


class SpanHasher:
    """Hashes of byte spans of one buffer; equal bytes give equal hashes anywhere."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, n), out=self.sums[1:])
        self.back = _power_table(_INVERSE, n + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position that has as many left in the buffer."""
        n = len(self.sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def byte_runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the maximal runs of marked bytes; runs end where a row ends."""
    if not len(inside):
        return (np.empty(0, np.int64),) * 3
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and row numbers of every run of ``size`` word hashes within a row.

    A row with some words, but fewer than ``size``, gives one shingle of all its words.
    """
    counts = np.bincount(rows, minlength=n_rows)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    keep = np.arange(len(words)) - first[rows] <= counts[rows] - size
    at = np.flatnonzero(keep)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[at + k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole[more] = whole[more] * np.uint64(_BASE) + words[first[short[more]] + k]
    hashes = np.concatenate((mix(out), mix(whole + counts[short].astype(np.uint64))))
    owner = np.concatenate((rows[at], short))
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]
