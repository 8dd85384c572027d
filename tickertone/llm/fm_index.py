"""Removal of repeated word passages with a compressed full-text index for each shard.

A shard's stretches of text are joined into one sequence of word numbers and indexed by its
Burrows-Wheeler transform in a wavelet tree: one bit vector for each bit of a word number, with
running counts. Every window of the stretches is then searched backwards, word by word, one rank a step;
the interval that is left after a whole window holds all places where it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickertone.llm.repeats import Kind, Symbols, as_words, cut_repeats, ranges

WINDOW = 20
#: Windows that are searched side by side.
AT_ONCE = 200_000

ADDED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


class WaveletTree:
    """A sequence of small numbers as bit vectors, highest bit first, each sorted stably by the bits above (a wavelet matrix)."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.vectors, self.counts, self.zeros = bits, [], [], []
        for bit in range(bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.concatenate((one, np.zeros(64 + -len(one) % 64, bool))), bitorder="little").view(np.uint64)
            self.vectors.append(packed)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1])
            self.zeros.append(len(one) - int(one.sum()))
            values = np.concatenate((values[~one], values[one]))
        #: Each number's place in the last order, where equal numbers stand together.
        self.begins = self._descend(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _descend(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in range(self.bits):
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = self.counts[level][word] + np.bitwise_count(self.vectors[level][word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = np.where(value >> (self.bits - 1 - level) & 1 == 1, self.zeros[level] + ones, at - ones)
        return at

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value stands before each end."""
        return self._descend(value, end) - self.begins[value]


class Index:
    """The transform of a sequence that ends with its only 0, searched backwards."""

    def __init__(self, text: np.ndarray, order: np.ndarray):
        self.tree = WaveletTree(text[order - 1], max(1, int(text.max()).bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))

    def edge(self, text: np.ndarray, ends: np.ndarray, length: int, start: int = 0) -> np.ndarray:
        """One edge of each interval: the lower from ``start`` 0, the upper from the number of suffixes.

        Where no interval is empty, as for words of the indexed text, the lower edge alone tells them apart.
        """
        at = np.full(len(ends), start, np.int64)
        for back in range(1, length + 1):
            word = text[ends - back]
            at = self.first[word] + self.tree.rank(word, at)
        return at

    def search(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with the ``length`` words before each end."""
        return self.edge(text, ends, length), self.edge(text, ends, length, int(self.first[-1]))


def earlier_windows(stretch: pa.Array, doc: np.ndarray, place: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each stretch, as bits, its windows that also start earlier, in a smaller document or before in the same."""
    symbols = as_words(stretch.cast(pa.string()))
    sizes = np.diff(symbols.bounds)
    vocabulary, number = np.unique(symbols.values, return_inverse=True)
    ends = np.cumsum(sizes + 1) - 1
    text = np.ones(len(number) + len(sizes) + 1, np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    text[np.arange(len(number)) + owner] = number + 2
    text[-1] = 0
    order = sorted_suffixes(text, window + 2)
    index = Index(text, order)
    many = np.maximum(sizes - window + 1, 0)
    of = np.repeat(np.arange(len(sizes)), many)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
    starts = (ends - sizes)[of] + offset
    low = np.concatenate([np.zeros(0, np.int64), *(index.edge(text, starts[i : i + AT_ONCE] + window, window) for i in range(0, len(starts), AT_ONCE))])
    at = np.lexsort((place[of] + offset, doc[of], low))
    new = np.concatenate(([True], low[at][1:] != low[at][:-1]))[: len(at)]
    head = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    later = (doc[of[at]] > doc[of[head]]) | (place[of[at]] + offset[at] > place[of[head]] + offset[head])
    out = np.zeros(len(sizes), np.int64)
    np.bitwise_or.at(out, of[at[later]], np.int64(1) << offset[at[later]])
    return out


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of at least ``depth`` words, by doubling the sorted length until it suffices."""
    rank, length = text.astype(np.int64), 1
    while True:
        following = np.concatenate((rank[length:], np.zeros(min(length, len(rank)), np.int64)))[: len(rank)]
        both = rank * (int(rank.max()) + 1) + following
        order = np.argsort(both, kind="stable")
        length *= 2
        new = np.concatenate(([0], np.cumsum(both[order][1:] != both[order][:-1])))
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        if length >= depth or new[-1] == len(text) - 1:
            return order


def _finish(symbols: Symbols, covered: np.ndarray) -> dict:
    total = np.concatenate(([0], np.cumsum(covered)))[symbols.bounds]
    left = np.flatnonzero(~covered)
    at, begins = ranges(symbols.starts[left], symbols.ends[left] + 1)
    joined = np.concatenate((symbols.data, [np.uint8(32)]))[at]
    joined[begins[1:] - 1] = 32
    bounds = begins[symbols.bounds - total]
    some = np.diff(bounds) > 0
    joined = np.delete(joined, bounds[1:][some] - 1)
    bounds = bounds - np.concatenate(([0], np.cumsum(some)))
    kept = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)).cast(pa.string())
    return {"n_words": np.diff(symbols.bounds), "n_removed": np.diff(total), "kept": kept}


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add n_words, n_removed and ``kept``, the words left, joined by a space, when windows that start earlier are cut."""
    kind = Kind(as_words, window, 4, inside=True)
    return cut_repeats(docs, kind, lambda stretch, doc, place: earlier_windows(stretch, doc, place, window), _finish, ADDED)
