"""Vectorised hashes over the bytes and words of many texts at once.

A polynomial hash of every prefix of a byte buffer gives the hash of any
stretch of it with one subtraction and one multiplication, so the hashes of
all windows of a batch cost a few passes of numpy over its bytes.  All
arithmetic is modulo 2**64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to exponent ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        def grow(base: int) -> np.ndarray:
            steps = np.full(max(n + 1, 1 << 21), base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers, _inverses = grow(_BASE), grow(_INVERSE)
    return _powers, _inverses


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit depending on all of its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def ascending(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting, which is several times faster than numpy's own hash table."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


class Stretches:
    """Hashes of any stretches of one byte buffer."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        powers, self._inverse = _powers_to(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
        values *= powers[:len(data)]
        np.cumsum(values, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch ``[start, end)``."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has them."""
        n = max(0, len(self._sums) - width)
        return mixed((self._sums[width:width + n] - self._sums[:n]) * self._inverse[:n])


class Texts(NamedTuple):
    """The bytes of several texts, one after another; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of several texts: their byte ranges, the text each lies in, and their hashes."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> Texts:
    """The UTF-8 bytes of a column of texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    column = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return Texts(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def words_of(texts: Texts, lower: bool = False) -> Words:
    """Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    data, offsets = texts
    n = len(data)
    ink = ~_IS_SPACE[data]
    first = ink.copy()
    first[1:] &= ~ink[:-1]
    last = ink.copy()
    last[:-1] &= ~ink[1:]
    edges = offsets[offsets < n]
    first[edges] = ink[edges]
    edges = offsets[offsets > 0] - 1
    last[edges] = ink[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(offsets, starts, side="right") - 1
    return Words(starts, ends, doc, Stretches(data, lower).hashes(starts, ends))


def word_runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and a mask of those that lie in one text; both as
    long as the number of runs that start early enough."""
    n = max(0, len(words.doc) - width + 1)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h *= _WORD_BASE
        h += words.hashes[i:i + n]
    return mixed(h), words.doc[:n] == words.doc[width - 1:width - 1 + n]


def batches_by_bytes(column: pa.Array, most: int) -> list[slice]:
    """Consecutive slices of a text column of about ``most`` bytes each; a longer text is alone in its slice."""
    offsets = text_bytes(column).offsets
    cuts, at = [], 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        cuts.append(slice(at, end))
        at = end
    return cuts
