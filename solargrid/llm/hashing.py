"""Hashed words and word shingles of whole Arrow text columns, computed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 4_000_000


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit code per byte, A-Z as a-z and white space 0; and which bytes are white space."""
    codes = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    codes[65:91] = codes[97:123]
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    codes[space] = 0
    return codes, space


_CODES, _SPACE = _byte_codes()
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(64, _BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def row_runs(bounds: np.ndarray, most_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs ``[first, last)`` of whole rows with about ``most_bytes`` of text, or one row if that is longer."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of a few MB: the first row's number, their bytes, the rows' bounds in them."""
    data, bounds = text_bytes(column)
    for first, last in row_runs(bounds):
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased, and each row's bounds in them."""
    global _POWERS
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    while lengths.max() > len(_POWERS):
        _POWERS = np.concatenate([_POWERS, _POWERS * _POWERS[-1]])
    # White space has code 0 and adds nothing, so a word may run on to the next one's start; a row's
    # leading white space follows the last word of the row before it.
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    summed = np.add.reduceat(_CODES[data[starts[0] :]] * _POWERS[place], starts - starts[0])
    return mix(summed), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, sorted, of all runs of ``size`` words; the whole sequence when it is shorter."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        runs = mix(runs * _BASE + words[k : k + count] + np.uint64(k + 1))
    return np.unique(runs)


def document_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, in row order."""
    for _, data, bounds in text_chunks(column):
        words, of_row = hashed_words(data, bounds)
        for a, b in zip(of_row[:-1], of_row[1:]):
            yield shingles(words[a:b], size)
