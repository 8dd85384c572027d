"""Removal of repeated byte strings with a suffix array built by external induced sorting.

Each shard's stretches of text form one string. Its suffixes that begin a rise after a fall are sorted
first; the order of all others is induced from them, one pass through the first letters upwards and
one downwards. Only suffixes that begin a whole window, and those that their order depends on, are
sorted. They wait in one queue for each first letter, which goes to disk when memory is short.
Neighbours in the suffix array that share a whole window are the repeats.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickertone.llm.repeats import Kind, Symbols, as_bytes, cut_repeats, spans

#: Bytes in a window, and in its anchor: long enough to be rare outside of copies.
WINDOW = 50
ANCHOR = 16
#: Suffixes that queues hold in memory together before they go on in files.
IN_MEMORY = 32_000_000

ADDED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


class Queues:
    """First-in, first-out queues of suffixes by first letter, kept in memory up to a limit and then in files."""

    def __init__(self, letters: int, limit: int = IN_MEMORY):
        self.memory: list[list[np.ndarray]] = [[] for _ in range(letters)]
        self.files: dict[int, object] = {}
        self.limit, self.held = limit, 0

    def push(self, letters: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(letters, kind="stable")
        letters, suffixes = letters[order], suffixes[order]
        edges = (np.flatnonzero(letters[1:] != letters[:-1]) + 1).tolist()
        for first, last in zip([0, *edges], [*edges, len(letters)], strict=True):
            if first < last:
                self.memory[letters[first]].append(suffixes[first:last])
        self._hold(len(letters))

    def push_all(self, letter: int, suffixes: np.ndarray) -> None:
        """Queue suffixes that share their first letter."""
        self.memory[letter].append(suffixes)
        self._hold(len(suffixes))

    def _hold(self, more: int) -> None:
        self.held += more
        if self.held > self.limit:
            for letter, parts in enumerate(self.memory):
                if parts:
                    file = self.files.setdefault(letter, tempfile.TemporaryFile())
                    np.concatenate(parts).tofile(file)
                    parts.clear()
            self.held = 0

    def pop(self, letter: int) -> np.ndarray:
        """All that waits for a letter; more may be pushed afterwards."""
        parts, file = self.memory[letter], self.files.pop(letter, None)
        self.memory[letter] = []
        self.held -= sum(map(len, parts))
        if file is not None:
            file.seek(0)
            parts = [np.fromfile(file, np.int64), *parts]
            file.close()
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def heads(text: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, and past the end, the first letters that fit into 64 bits, as a number that sorts like them."""
    bits = 8 * text.itemsize
    out = np.concatenate((text, np.zeros(length + 64 // bits, text.dtype))).astype(np.uint64)
    while bits < 64:
        step = bits // (8 * text.itemsize)
        out = out[:-step] << np.uint64(bits) | out[step:]
        bits *= 2
    return out


def suffix_array(text: np.ndarray, depth: int, limit: int = IN_MEMORY, wanted: np.ndarray | None = None) -> np.ndarray:
    """Suffixes in order of their first ``depth`` letters, at least; the text must end with its only smallest letter, 0.

    With ``wanted``, a mask, only those suffixes are sure to be there, and others only as far as their order depends on them.
    """
    n, letters = len(text), int(text.max()) + 1
    rising = np.append(text[:-1] < text[1:], True)
    level = np.flatnonzero(text[:-1] == text[1:])
    if len(level):
        # A letter that repeats rises or falls as the last of its run does.
        last = np.flatnonzero(np.append(level[1:] != level[:-1] + 1, True))
        rising[level] = np.repeat(rising[level[last] + 1], np.diff(last, prepend=-1))
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    induced = np.ones(n, bool)
    if wanted is not None:
        # The order of a suffix depends on those behind it up to the next seed, and on nothing further.
        edges = np.concatenate(([0], seeds))
        some = np.logical_or.reduceat(wanted, edges)
        induced = np.repeat(some, np.diff(edges, append=n))
        seeds = seeds[some[:-1] | some[1:]]
    head, fit = heads(text, depth), 8 // text.itemsize
    there = head[seeds]
    order = np.argsort(there)
    seeds, there = seeds[order], there[order]
    same = np.append(False, there[1:] == there[:-1])
    for at in range(fit, depth, fit):
        some = np.flatnonzero(same | np.append(same[1:], False))
        if not len(some):
            break
        there = head[seeds[some] + at]
        order = np.lexsort((there, np.cumsum(~same)[some]))
        seeds[some], there = seeds[some][order], there[order]
        same[some[1:]] &= there[1:] == there[:-1]

    # The letter before each suffix, if that longer suffix is induced from it in the pass upwards or downwards; else 0.
    up, down = np.zeros(n, text.dtype), np.zeros(n, text.dtype)
    up[1:] = text[:-1] * (induced & ~rising)[:-1]
    down[1:] = text[:-1] * (induced & rising)[:-1]

    def induce(wave: np.ndarray, before: np.ndarray) -> None:
        first = before[wave]
        some = np.flatnonzero(first)
        queues.push(first[some], wave[some] - 1)

    out = []
    starts, queues, falling = Queues(letters, limit), Queues(letters, limit), Queues(letters, limit)
    starts.push(text[seeds], seeds)
    for letter in range(letters):
        while len(wave := queues.pop(letter)):
            falling.push_all(letter, wave)
            induce(wave, up)
        induce(starts.pop(letter), up)
    queues = Queues(letters, limit)
    for letter in range(letters - 1, -1, -1):
        while len(wave := queues.pop(letter)):
            out.append(wave)
            induce(wave, down)
        wave = falling.pop(letter)[::-1]
        out.append(wave)
        induce(wave, down)
    return np.concatenate([*out, [n - 1]])[::-1]


def earlier_windows(stretch: pa.Array, doc: np.ndarray, place: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each stretch, as bits, its windows that also start in a smaller document."""
    del place
    sizes = pc.binary_length(stretch).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.frombuffer(b"\0".join(stretch.to_pylist()) + b"\0\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(sizes + 1) - 1
    text[ends], text[-1] = 1, 0
    text = text.astype(np.min_scalar_type(text.max()))
    many = np.maximum(sizes - window + 1, 0)
    whole = np.append(np.repeat(np.tile([True, False], len(sizes)), np.stack((many, sizes + 1 - many), 1).ravel()), False)
    order = suffix_array(text, window + 2, wanted=whole)
    order = order[whole[order]]
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)[order]
    head, fit = heads(text, window), 8 // text.itemsize
    shared = np.arange(len(order)) > 0
    for at in [*range(0, window - fit, fit), window - fit]:
        some = np.flatnonzero(shared)
        shared[some] = head[order[some] + at] == head[order[some - 1] + at]
    out = np.zeros(len(sizes), np.int64)
    if len(order):
        lowest = np.minimum.reduceat(doc[owner], np.flatnonzero(~shared))
        hit = lowest[np.cumsum(~shared) - 1] < doc[owner]
        np.bitwise_or.at(out, owner[hit], np.int64(1) << (order[hit] - (ends - sizes)[owner[hit]]))
    return out


def _finish(symbols: Symbols, covered: np.ndarray) -> dict:
    total = np.concatenate(([0], np.cumsum(covered)))[symbols.bounds]
    kept = symbols.bounds - total
    left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(kept) - 1, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(symbols.data[~covered])])
    return {"n_bytes": np.diff(symbols.bounds), "n_removed": np.diff(total), "n_spans": spans(covered, symbols.bounds), "kept": left.cast(pa.binary())}


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add n_bytes, n_removed, n_spans and ``kept``, the bytes left when strings that start in an earlier document are cut."""
    kind = Kind(as_bytes, window, ANCHOR, inside=False)
    return cut_repeats(docs, kind, lambda stretch, doc, place: earlier_windows(stretch, doc, place, window), _finish, ADDED)


def _finish_text(symbols: Symbols, covered: np.ndarray) -> dict:
    """Texts left when a character goes as soon as one of its bytes does."""
    if len(covered):
        first = np.flatnonzero((symbols.data & 0xC0) != 0x80)
        covered = np.repeat(np.maximum.reduceat(covered, first), np.diff(np.append(first, len(covered))))
    total = np.concatenate(([0], np.cumsum(covered)))[symbols.bounds]
    left = pa.LargeStringArray.from_buffers(len(total) - 1, pa.py_buffer((symbols.bounds - total).astype(np.int64)), pa.py_buffer(symbols.data[~covered]))
    return {"n_removed": np.diff(total), "cleaned": left.cast(pa.string())}


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add n_removed (bytes) and ``cleaned``, the text without passages that start in an earlier document."""
    kind = Kind(as_bytes, window, ANCHOR, inside=False)
    added = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("cleaned", T.StringType())])
    return cut_repeats(docs, kind, lambda stretch, doc, place: earlier_windows(stretch, doc, place, window), _finish_text, added)
