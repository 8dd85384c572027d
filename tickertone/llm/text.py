"""Vectorised access to the UTF-8 bytes and words of Arrow text columns.

Every function works on whole buffers, so tasks never loop over characters or
words in Python. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 1 << 20

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space (space, tab, line ends) separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of words made of a-z, 0-9 and everything beyond ASCII.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[:48] = ALPHANUMERIC[58:97] = ALPHANUMERIC[123:128] = False


class Words(NamedTuple):
    """Words of a run of texts: byte ranges, 64-bit hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, end to end, and the offset of each text (one more than texts)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(sizes):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: One random 64-bit value for each byte, and an odd base with its inverse modulo 2**64.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(log2: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to 2**log2 of them."""
    out = []
    for base in (BASE, INVERSE):
        p = np.full(1 << log2, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


class RangeHashes:
    """Hashes of any ranges of a byte or value sequence, equal for equal content wherever it stands."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _powers(max(12, int(len(values)).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], dtype=np.uint64, out=self.sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        """Plainer hashes of all ranges of one length, in which only the upper half is well spread."""
        out = self.sums[length:] - self.sums[:-length]
        out *= self.inverse[: len(out)]
        return out

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def word_ranges(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes in ``alphabet`` that stay inside one text."""
    inside = alphabet[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = SPACED) -> Words:
    """Words of texts given as bytes with offsets, each with a hash of its bytes."""
    starts, ends = word_ranges(data, offsets, alphabet)
    return Words(starts, ends, RangeHashes(BYTE_VALUES[data]).of(starts, ends), np.searchsorted(starts, offsets))


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text number of each word, given where each text's words begin."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 where it has none."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]
