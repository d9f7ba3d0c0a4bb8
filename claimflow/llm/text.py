"""Vectorised hashing of the words and word shingles of Arrow text columns.

All work is on the UTF-8 bytes of runs of whole rows, so it costs a few nanoseconds a byte and
bounded memory. Words are runs of bytes other than ASCII white space; A-Z count as a-z.
Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LETTERS = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]
_LETTERS[~_WORD] = 0
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _power(base: int, size: int) -> np.ndarray:
    """The powers 0 to size - 1 of ``base``, modulo 2**64."""
    if len(_powers[base]) < size:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:size]


def byte_runs(column: pa.Array, limit: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields first row, end row, the bytes, and the offset at which each row begins, with the end
    last. A null is an empty text; a longer text is a run of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte at which each word starts, and the word at which each row begins, end last."""
    inside = _WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[offsets < len(data)]
    starts[firsts] = inside[firsts]
    begin = np.flatnonzero(starts)
    return begin, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of the word at which each row begins, end last."""
    begin, bounds = _word_starts(data, offsets)
    if not len(begin):
        return np.empty(0, np.uint64), bounds
    sums = np.add.reduceat(_LETTERS[data] * _power(_BASE, len(data)), begin)
    return mix(sums * _power(pow(_BASE, -1, 2**64), len(data))[begin]), bounds


def affix_hashes(data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's first ``first`` and of its last ``last`` bytes, or all it has."""
    begin, _ = _word_starts(data, offsets)
    if not len(begin):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    sizes = np.add.reduceat(_WORD[data].astype(np.int64), begin)
    letters, head, tail = _LETTERS[data], np.zeros(len(begin), np.uint64), np.ones(len(begin), np.uint64)
    for k in range(first):
        head = head * np.uint64(_BASE) + np.where(k < sizes, letters[begin + np.minimum(k, sizes - 1)], 0)
    for k in range(last):
        tail = tail * np.uint64(_BASE) + np.where(k < sizes, letters[begin + np.maximum(sizes - 1 - k, 0)], 0)
    return mix(head), mix(tail)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, repeats included, and where each row begins.

    A row of fewer words, but not none, has one shingle: all its words.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))
    out = words.copy()
    for k in range(1, width):
        more = np.flatnonzero(left > k)
        out[more] = mix(out[more] * np.uint64(_BASE) + words[more + k])
    keep = left >= width
    keep[bounds[:-1][counts > 0]] = True
    sizes = np.where(counts >= width, counts - width + 1, counts > 0)
    return out[keep], np.concatenate([[0], np.cumsum(sizes)])


def list_column(matrix: np.ndarray) -> pa.Array:
    """An Arrow column with one list for each row of ``matrix``."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))
