"""Removal of benchmark passages from training texts with a generalised suffix automaton.

The normalised test items are built into one automaton that recognises every word
sequence inside them. Training texts stream through it, tracking the longest match
that ends at each word. A match as long as a window (ten words, or a whole item if it is shorter) is a hit;
hit words are cut from the text, and a text of which too large a share is hit is
marked for removal.

A null text or item has no words. Repeated items and repeated rows are treated like
any others, and extra columns pass through unchanged. Passages of an item without an id are
cut like all others, but add no id to those found. The automaton is broadcast; items too large for
one are dealt into groups, the texts pass each group's automaton in turn, and the hits are united.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.llm.staging import settled, text_bytes
from tickertone.llm.text import ALPHANUMERIC, LOWER, Words, mixed, pieces, utf8, words

WINDOW = 10
#: Size of the benchmark items in bytes that one automaton takes, about; each word costs some hundred bytes of memory.
AUTOMATON_BYTES = 4 << 20
#: Slots of the tables that skip words and word pairs which no item has.
SLOTS = 1 << 20

ADDED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("cleaned", T.StringType()),
])

#: What texts carry from one automaton to the next: the ids found, and the numbers of the hit words.
SO_FAR = T.StructType([T.StructField("items", T.ArrayType(T.StringType())), T.StructField("n_hit", T.ArrayType(T.LongType()))])


class Automaton:
    """Suffix automaton of several word sequences, with the items that own each window."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, sequence in items:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        #: Items by state: those with a full window there, and those shorter than a window that end there, by length.
        self.whole: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, sequence in items:
            if sequence and len(sequence) < window:
                state = self._holder(self._run(sequence), len(sequence))
                self.short.setdefault(state, {}).setdefault(len(sequence), set()).add(name)
            state = length = 0
            for word in sequence:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.whole.setdefault(self._holder(state, window), set()).add(name)
        #: The nearest state on the way to the root, itself included, at which short items end.
        self.nearest = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word``, parted from longer sequences that end there."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        added = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = added
            state = self.link[state]
        if state >= 0:
            self.link[added] = self._split(state, word)
        return added

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest match after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        found = self.next[state].get(word)
        return (0, 0) if found is None else (found, length + 1)

    def _run(self, sequence: list[int]) -> int:
        state = length = 0
        for word in sequence:
            state, length = self.step(state, length, word)
        return state

    def _holder(self, state: int, length: int) -> int:
        """The state for the last ``length`` words of what ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def hits(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """For each word at which windows end: its number, the longest window's length, their items."""
        state = length = 0
        for i, word in enumerate(sequence):
            state, length = self.step(state, length, word)
            longest, items = 0, set()
            if length >= self.window:
                longest = self.window
                items |= self.whole[self._holder(state, self.window)]
            at = self.nearest[state]
            while at:
                for n, names in self.short[at].items():
                    if n <= length:
                        longest, items = max(longest, n), items | names
                at = self.nearest[self.link[at]]
            if items:
                yield i, longest, items


class Index(NamedTuple):
    automaton: Automaton
    vocabulary: np.ndarray
    known: np.ndarray
    known_pairs: np.ndarray
    shortest: int


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(SLOTS)


def build_index(texts: pa.Array, names: list[str | None], window: int = WINDOW) -> Index:
    """The automaton of the items and tables of their words and word pairs."""
    data, offsets = utf8(texts)
    found = words(LOWER[data], offsets, ALPHANUMERIC)
    vocabulary, ids = np.unique(found.hashes, return_inverse=True)
    items = [(name, ids[a:b].tolist()) for name, a, b in zip(names, found.bounds[:-1], found.bounds[1:], strict=True)]
    known, known_pairs = np.zeros(SLOTS, bool), np.zeros(SLOTS, bool)
    known[vocabulary % np.uint64(SLOTS)] = True
    known_pairs[_pairs(found.hashes)] = True
    return Index(Automaton(items, window), vocabulary, known, known_pairs, min([window, *(len(s) for _, s in items if s)]))


def search(index: Index, found: Words) -> tuple[np.ndarray, list[set[str | None]]]:
    """Which words are hit, and the items found in each text."""
    n = len(found.hashes)
    inside = index.known[found.hashes % np.uint64(SLOTS)]
    joined = np.zeros(n + 1, bool)
    if n > 1:
        joined[1:-1] = inside[1:] & inside[:-1] & index.known_pairs[_pairs(found.hashes)]
        joined[found.bounds] = False
    first = np.flatnonzero(inside & ~joined[:-1])
    last = np.flatnonzero(inside & ~joined[1:]) + 1
    long = last - first >= index.shortest
    change, items = np.zeros(n + 1, np.int64), [set() for _ in range(len(found.bounds) - 1)]
    of = np.searchsorted(found.bounds, first, "right") - 1
    for a, b, doc in zip(first[long].tolist(), last[long].tolist(), of[long].tolist(), strict=True):
        at = np.searchsorted(index.vocabulary, found.hashes[a:b]).clip(max=len(index.vocabulary) - 1)
        sequence = np.where(index.vocabulary[at] == found.hashes[a:b], at, -1).tolist()
        for i, length, names in index.automaton.hits(sequence):
            change[a + i - length + 1] += 1
            change[a + i + 1] -= 1
            items[doc] |= names
    return np.cumsum(change)[:-1] > 0, items


def cut(column: pa.Array, raw: np.ndarray, offsets: np.ndarray, found: Words, hit: np.ndarray) -> pa.Array | list[str | None]:
    """The texts without their hit words."""
    total = np.concatenate(([0], np.cumsum(hit)))
    cleaned: list[str | None] = column.to_pylist() if hit.any() else column
    for doc in np.flatnonzero(np.diff(total[found.bounds])).tolist() if hit.any() else []:
        a, b = found.bounds[doc], found.bounds[doc + 1]
        edge = np.diff(np.concatenate(([0], hit[a:b], [0])))
        starts, ends = found.starts[a + np.flatnonzero(edge == 1)], found.ends[a + np.flatnonzero(edge == -1) - 1]
        parts = zip([offsets[doc], *ends], [*starts, offsets[doc + 1]], strict=True)
        cleaned[doc] = b"".join(raw[x:y].tobytes() for x, y in parts).decode()
    return cleaned


def find(index: Index, batch: pa.RecordBatch, text: str, first: bool, last: bool) -> list[pa.Array]:
    """The columns of ``ADDED`` for the last automaton, and of ``SO_FAR`` for those before."""
    column = batch.column(text)
    raw, offsets = utf8(column)
    found = words(LOWER[raw], offsets, ALPHANUMERIC)
    hit, items = search(index, found)
    if not first:
        for doc, (names, numbers) in enumerate(zip(batch.column("items").to_pylist(), batch.column("n_hit").to_pylist(), strict=True)):
            items[doc] |= set(names)
            hit[found.bounds[doc] + np.array(numbers, int)] = True
    names = pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))
    if not last:
        return [names, pa.array([np.flatnonzero(hit[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)], pa.list_(pa.int64()))]
    total = np.concatenate(([0], np.cumsum(hit)))[found.bounds]
    return [pa.array(np.diff(found.bounds), pa.int64()), pa.array(np.diff(total), pa.int64()), names, pa.array(cut(column, raw, offsets, found, hit), pa.string())]


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (ids of items found, sorted as text) and ``cleaned``, the text without hit words."""
    kept = [f for f in docs.schema if f.name not in ADDED.names]
    docs = docs.select(*(f"`{f.name}`" for f in kept))
    groups = text_bytes(benchmark, text) // AUTOMATON_BYTES + 1
    for group in range(groups):
        some = benchmark.where(F.col(text).isNotNull() & (F.pmod(F.xxhash64(text), F.lit(groups)) == group))
        items = some.select(F.col(item_id).cast("string").alias("name"), text).toArrow()
        index = build_index(items[text].combine_chunks(), items["name"].to_pylist(), window)
        docs = _pass(docs, index, kept, text, group == 0, group == groups - 1)
        if group < groups - 1:
            docs = settled(docs)
    return docs


def _pass(docs: DataFrame, index: Index, kept: list[T.StructField], text: str, first: bool, last: bool) -> DataFrame:
    shipped, added = docs.sparkSession.sparkContext.broadcast(index), ADDED if last else SO_FAR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            columns = [*batch.columns[: len(kept)], *find(shipped.value, batch, text, first, last)]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), *added.names])

    return docs.mapInArrow(run, T.StructType([*kept, *added]))
