"""Stretches of a text that repeat with a period, found through a grammar built by recompression.

A run is a stretch of consecutive words in which words ``q`` apart are equal, at least two
periods and ``least`` words long, that no neighbouring word continues; ``q`` is its smallest
period.

The words of a block of texts are compressed in rounds: stretches of one repeated symbol
become a symbol, then pairs across a random cut of the alphabet do. Equal passages are
compressed alike but for their ends, so how far two places agree is read off the grammar in
a few steps for each round. A run with period ``q`` covers two neighbours of the grid 0, q,
2q, ...; every such pair of equal words is extended both ways exactly. That makes n log n
pairs for a text of n words, all held in arrays.

A text is worked on by one task and whole. Null and blank texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickertone.llm.text import mixed, owners, pieces

#: Shortest run that counts, in words.
LEAST_WORDS = 12

#: Bytes of text compressed together, and pairs of grid places compared at once.
BLOCK_BYTES = 2 << 20
PAIRS_AT_ONCE = 4_000_000

#: The grammar is finished when no text has more symbols than this.
FEW_SYMBOLS = 8

ADDED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType()),
])


class Level(NamedTuple):
    """One round: its symbols, where each begins in the round below, and which of them each of those belongs to."""

    symbol: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    repeats: bool


def raised(below: np.ndarray, starts: np.ndarray, names: np.ndarray, repeats: bool) -> Level:
    """A round whose symbols begin at ``starts`` and are equal where ``names`` are."""
    first = np.append(starts, len(below))
    return Level(pd.factorize(names)[0].astype(np.int64), first, np.repeat(np.arange(len(starts)), np.diff(first)), repeats)


def grammar(symbol: np.ndarray, bounds: np.ndarray) -> list[Level]:
    """Compress texts until each has only a few symbols.

    ``symbol`` holds all texts, with a symbol of its own before the first and after each; ``bounds`` are their places.
    """
    levels, edge = [Level(symbol, np.arange(len(symbol) + 1), np.arange(len(symbol)), False)], bounds
    while np.diff(edge).max(initial=0) > FEW_SYMBOLS + 1:
        below = levels[-1].symbol
        starts = np.flatnonzero(np.append(True, below[1:] != below[:-1]))
        if len(starts) < len(below):
            many = np.diff(np.append(starts, len(below)))
            levels.append(raised(below, starts, below[starts] * (many.max() + 1) + many, True))
            edge, below = levels[-1].owner[edge], levels[-1].symbol
        left = (mixed(below.astype(np.uint64) + np.uint64(len(levels) * 0x9E3779B97F4A7C15 % (1 << 64))) & np.uint64(1)).astype(bool)
        inner = np.ones(len(below), bool)
        inner[edge] = False
        inner = inner[1:] & inner[:-1]
        pairs = max(inner & left[:-1] & ~left[1:], inner & ~left[:-1] & left[1:], key=np.count_nonzero)
        second = np.append(False, pairs)
        starts = np.flatnonzero(~second)
        joined = np.append(pairs, False)[starts]
        follower = np.where(joined, below[np.minimum(starts + 1, len(below) - 1)] + 1, 0)
        levels.append(raised(below, starts, below[starts] * (below.max() + 2) + follower, False))
        edge = levels[-1].owner[edge]
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    return [Level(v.symbol[::-1], (v.first[-1] - v.first)[::-1], (len(v.symbol) - 1 - v.owner)[::-1], v.repeats) for v in levels]


def agreement(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For how many symbols the sequence from each ``i`` on equals that from ``j`` on, for i < j."""
    x, y = i.copy(), j.copy()
    parted: list[np.ndarray] = []
    going = np.arange(len(i))
    for level, above in zip(levels[:-1], levels[1:], strict=True):
        a, b = x[going], y[going]
        same = level.symbol[a] == level.symbol[b]
        parted.append(going[~same])
        going, a, b = going[same], a[same], b[same]
        up_a, up_b = above.owner[a], above.owner[b]
        inside = (above.first[up_a] != a) | (above.first[up_b] != b)
        left_a, left_b = above.first[up_a + 1] - a, above.first[up_b + 1] - b
        stops = inside & (left_a != left_b)
        step = np.minimum(left_a, left_b)
        x[going], y[going] = np.where(stops, a + step, up_a + inside), np.where(stops, b + step, up_b + inside)
        parted[-1] = np.concatenate((parted[-1], going[stops]))
        going = going[~stops]
    parted.append(going)
    while len(going):
        going = going[levels[-1].symbol[x[going]] == levels[-1].symbol[y[going]]]
        x[going] += 1
        y[going] += 1
    back = np.zeros(0, np.int64)
    for height in range(len(levels) - 1, 0, -1):
        level, below = levels[height], levels[height - 1].symbol
        back = np.concatenate((back, parted[height]))
        up_a, up_b = x[back], y[back]
        a, b = level.first[up_a], level.first[up_b]
        step = np.minimum(level.first[up_a + 1] - a, level.first[up_b + 1] - b) if level.repeats else 1
        step = np.where(below[a] == below[b], step, 0)
        x[back], y[back] = a + step, b + step
    return x - i


def grid_pairs(bounds: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbours in the grid of every period of every text, as first place and period, in bounded parts."""
    size = np.diff(bounds) - 1
    size = np.where(size >= least, size, 0)
    text = np.repeat(np.arange(len(size)), size // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(size // 2) - size // 2, size // 2) + 1
    many = (size[text] - 1) // period
    total = np.cumsum(many)
    first = 0
    while first < len(many):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, "right")))
        some = many[first:last]
        q = np.repeat(period[first:last], some)
        k = np.arange(len(q)) - np.repeat(np.cumsum(some) - some, some)
        yield np.repeat(bounds[text[first:last]] + 1, some) + k * q, q
        first = last


def find_runs(word: np.ndarray, texts: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start and period, as places among all words.

    ``word`` numbers the words of all texts, and ``texts`` says where each text's begin.
    """
    count = len(texts) - 1
    bounds = texts + np.arange(count + 1)
    symbol = np.empty(len(word) + count + 1, np.int64)
    symbol[bounds] = np.arange(count + 1)
    symbol[np.arange(len(word)) + owners(texts) + 1] = word + count + 1
    levels = grammar(symbol, bounds)
    turned, size = mirrored(levels), len(symbol)
    found = [np.zeros((0, 3), np.int64)]

    def extend(i: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = i - agreement(turned, size - i - q, size - i)
        end = i + q + agreement(levels, i, i + q)
        runs = end - start >= np.maximum(least, 2 * q)
        found.append(np.unique(np.stack((start[runs], end[runs], q[runs]), 1), axis=0))
        return start, end

    for i, q in grid_pairs(bounds, least):
        equal = np.flatnonzero(symbol[i] == symbol[i + q])
        i, q = i[equal], q[equal]
        leads = np.append(True, (i[1:] != i[:-1] + q[1:]) | (q[1:] != q[:-1]))[: len(i)]
        # Places of one grid that follow each other mostly lie in the run of the first, and need no search then.
        _, end = extend(i[leads], q[leads])
        rest = ~leads & (i + q >= end[np.cumsum(leads) - 1]) if len(i) else leads
        extend(i[rest], q[rest])
    runs = np.concatenate(found)
    # A multiple of a period spans the same stretch; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    shift = np.searchsorted(bounds, runs[:, 0])
    return runs[:, 0] - shift, runs[:, 1] - shift, runs[:, 2]


def words_of(texts: pa.Array) -> pa.ListArray:
    """The words of each text between ASCII white space."""
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat = parts.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    bounds = kept[parts.offsets.to_numpy() - parts.offsets[0].as_py()].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), flat.filter(filled))


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Add n_words, ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    ``collapsed`` joins by one space the words that no run contains after its first period.
    """
    kept = [f for f in docs.schema if f.name not in ADDED.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, BLOCK_BYTES):
            words = words_of(piece.column(text))
            flat, texts = words.flatten(), words.offsets.to_numpy().astype(np.int64)
            start, end, period = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), texts, least)
            owner = np.searchsorted(texts, start, "right") - 1
            repeated = np.zeros(len(flat) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, end, -1)
            stays = np.cumsum(repeated)[: len(flat)] == 0
            left = np.concatenate(([0], np.cumsum(stays)))[texts].astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - texts[owner], end - start, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                *piece.columns, pa.array(np.diff(texts)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts))).astype(np.int32)), runs),
                pc.binary_join(pa.ListArray.from_arrays(pa.array(left), flat.filter(pa.array(stays))), " "),
            ], names=[*piece.schema.names, *ADDED.names])

    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, T.StructType([*kept, *ADDED]))
