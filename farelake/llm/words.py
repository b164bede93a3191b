"""Vectorised word hashing over Arrow text columns.

Texts stay UTF-8 bytes: words are found by a table of separator bytes and
hashed together with running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer document is handled alone.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_LETTERS = np.random.Generator(np.random.PCG64(20240117)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything but ASCII letters, digits and the bytes of other scripts.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse, up to n."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Words:
    """The words of some documents, in order.

    hashes: one 64-bit hash per word. starts, ends: byte positions in ``data``.
    first: index of each document's first word, and the number of words at the end.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def documents(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offset; missing texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about ``size`` bytes: first row, end row, bytes and row offsets."""
    data, offsets = text_bytes(column)
    row, n = 0, len(column)
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words are runs of bytes that are no separators; document borders part words too."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    begins[borders] = inside[borders]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside
    stops[1:-1] &= ~inside[1:]
    stops[borders] = inside[borders - 1] if len(data) else False
    stops[0] = False
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    table = _LETTERS[_LOWER] if lower else _LETTERS
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    weighed = table[data]
    weighed *= _power("up", len(data) + 1)[: len(data)]
    np.cumsum(weighed, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words, and where each document's begin.

    A document of fewer words has one shingle of all of them; one without words has none.
    """
    n = np.diff(words.first)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    last = np.repeat(words.first[1:], count)
    out = np.full(len(at), 7, np.uint64)
    padded = np.append(words.hashes, np.uint64(0))
    for k in range(size):
        with np.errstate(over="ignore"):
            out *= _BASE
            out += np.where(at + k < last, padded[np.minimum(at + k, len(padded) - 1)], np.uint64(0))
    return mixed(out), first


def segment_min(values: np.ndarray, first: np.ndarray, empty) -> np.ndarray:
    """The least value of each segment; ``empty`` for segments without values."""
    out = np.full(len(first) - 1, empty, values.dtype)
    filled = np.flatnonzero(np.diff(first) > 0)
    if len(filled):
        out[filled] = np.minimum.reduceat(values, first[:-1][filled])
    return out
