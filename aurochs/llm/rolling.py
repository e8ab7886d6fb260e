"""Polynomial hashes of byte and word windows, vectorised over many texts.

``prefix_sums`` turns a sequence into prefix hashes; ``window_hashes`` then
gives the hash of any window in constant time.  All arithmetic is modulo 2**64
with an odd base, whose powers can be inverted, so equal windows hash alike
wherever they start."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 1 << 21:  # a longer text's table is not kept
            _powers[base] = known
    return known[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, starts: np.ndarray, lengths) -> np.ndarray:
    return mix((sums[starts + lengths] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def rolling_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the window of ``length`` at every start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[length:] - sums[:n]) * powers(INVERSE, n))


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts end to end as UTF-8 bytes, with the offset of each
    text and of the end.  A null counts as empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    array = array.fill_null("").cast(pa.large_string())
    if not len(array):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(array.buffers()[1], dtype=np.int64)[array.offset:array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slabs(offsets: np.ndarray, size: int = 1 << 20):
    """Cut texts into runs ``(first, end)`` of about ``size`` bytes; a longer
    text is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end
        first = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (run without ASCII white space), and
    the index of each text's first word and of the end."""
    solid = ~SPACES[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | cut[:-1]))
    ends = np.flatnonzero(solid & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return window_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends - starts)


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` that lie within one text, where
    ``bounds`` holds the texts' offsets."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    n = max(0, len(ends) - length + 1)
    return np.flatnonzero(np.arange(n) + length <= ends[:n])
