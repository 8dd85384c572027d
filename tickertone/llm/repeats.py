"""Passages that stand in several texts: finding them across blocks of documents and cutting them out.

A window is a fixed number of consecutive symbols (bytes or words). Inside each window
the shortest-hashed run of a few symbols is its anchor, so equal windows have equal anchors wherever
they stand. Documents are dealt into blocks. A block first asks which of its anchors occur
again; then it sends each distinct stretch of text around such anchors once, to the shard that its
anchor names. There an index over the shard's stretches decides for every window whether it also starts earlier.
A passage in very many documents thus costs one row for each block, not for each document.

A line that many documents have beside different text gives one anchor many stretches. Where they are too many
for one place, each of their windows goes by its own hash to any shard, which keeps equal windows together.
Such a window needs no text: it is repeated if its hash is. An index takes in a bounded part of a shard at a time.

"Earlier" is a smaller doc_id, and with ``inside`` also a smaller position in the same document.
Texts that are null or shorter than a window lose nothing. Rows without a doc_id neither lose
anything nor count for others, and rows that repeat a doc_id are the same document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.llm.staging import in_blocks, text_bytes
from tickertone.llm.text import BYTE_VALUES, PIECE_BYTES, SPACED, RangeHashes, owners, pieces, utf8, words

#: Low bits that hold a position beside the hash when minima are searched.
PLACE = np.uint64((1 << 32) - 1)
#: An anchor with more stretches than this is crowded: its windows are dealt out one by one.
MOST_STRETCHES = 10_000
#: An index takes in anchors until their stretches hold so many bytes.
INDEX_BYTES = 4 << 20
#: There is at least one shard for so many bytes of text.
SHARD_BYTES = 16 << 20
#: Positions in a usual piece of text.
POSITIONS = np.arange(PIECE_BYTES + 1)


class Symbols(NamedTuple):
    """Symbols of a piece of texts: their bytes, where each text's begin, and a value for each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    values: np.ndarray


class Kind(NamedTuple):
    """What to look for: windows of ``window`` symbols, anchored by ``anchor`` symbols."""

    read: Callable[[pa.Array], Symbols]
    window: int
    anchor: int
    inside: bool


class Stretches(NamedTuple):
    """Runs of window starts with one anchor: first and last start, hashes of anchor (48 bits) and content, document, position.

    Positions are 0 where they don't decide what is earlier. A single window of a crowded anchor has its content's hash as anchor.
    """

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    doc: np.ndarray
    place: np.ndarray


def positions(n: int) -> np.ndarray:
    """The numbers below ``n``, only to be read: those of a usual piece are made once."""
    return POSITIONS[:n] if n <= len(POSITIONS) else np.arange(n)


def as_bytes(column: pa.Array) -> Symbols:
    data, offsets = utf8(column)
    at = positions(len(data) + 1)
    return Symbols(data, at[:-1], at[1:], offsets, BYTE_VALUES[data])


def as_words(column: pa.Array) -> Symbols:
    data, offsets = utf8(column)
    found = words(data, offsets, SPACED)
    return Symbols(data, found.starts, found.ends, found.bounds, found.hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from minima over twice as many at each step."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def stretches(kind: Kind, s: Symbols, ids: pa.Array, crowded: np.ndarray | None = None) -> Stretches:
    """All stretches of a piece of texts; those with an anchor in ``crowded`` are cut into single windows."""
    n, nothing = len(s.values), np.zeros(0, np.int64)
    if n < kind.window:
        return Stretches(nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64), nothing, nothing)
    hashes = RangeHashes(s.values)
    anchor = hashes.all_of(kind.anchor)
    anchor &= ~PLACE
    anchor |= positions(len(anchor)).view(np.uint64)
    least = sliding_minimum(anchor, kind.window - kind.anchor + 1)
    change = np.zeros(n + 1, np.int8)
    whole = np.diff(s.bounds) >= kind.window
    if ids.null_count:
        whole &= ids.is_valid().to_numpy(zero_copy_only=False)
    change[s.bounds[:-1][whole]] += 1
    change[s.bounds[1:][whole] - kind.window + 1] -= 1
    valid = np.cumsum(change[: len(least)], dtype=np.int8).view(bool)
    other = least[1:] != least[:-1]
    new, old = valid.copy(), valid.copy()
    new[1:] &= ~valid[:-1] | other
    old[:-1] &= ~valid[1:] | other
    first, last = np.flatnonzero(new), np.flatnonzero(old)
    at = (least[first] & PLACE).view(np.int64)
    names = hashes.of(at, at + kind.anchor) >> np.uint64(16)
    if crowded is not None and len(crowded):
        split = np.isin(names, crowded)
        single, _ = ranges(first[split], last[split] + 1)
        first, last, names = np.concatenate((first[~split], single)), np.concatenate((last[~split], single)), names[~split]
    content = hashes.of(first, last + kind.window)
    names = np.concatenate((names, content[len(names) :]))
    of = np.searchsorted(s.bounds, first, "right") - 1
    places = first - s.bounds[of] if kind.inside else np.zeros(len(first), np.int64)
    return Stretches(first, last, names, content, ids.to_numpy(zero_copy_only=False)[of].astype(np.int64), places)


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, one range after the other, and where each begins."""
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts), bounds


def sorted_by(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their values, and which of them are the first with their value."""
    order = np.argsort(values)
    there = values[order]
    return order, np.concatenate(([True], there[1:] != there[:-1]))[: len(order)]


def earliest(content: np.ndarray, doc: np.ndarray, place: np.ndarray, inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """One row with the earliest place for each distinct content, and for every row whether it stands later."""
    order, new = sorted_by(content)
    several = np.flatnonzero(~new | ~np.append(new[1:], True))
    some = order[several]
    order[several] = some[np.lexsort((place[some], doc[some], content[some]))]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.empty(len(order), bool)
    later[order] = (doc[order] > doc[head]) | inside & (place[order] > place[head])
    return order[new], later


def covered(s: Stretches, again: np.ndarray, n: int, window: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a repeated window; ``again`` has a bit for each window of a stretch."""
    change = np.zeros(n + 1, np.int8)
    some = np.flatnonzero(again)
    first, many, again = s.first[some], (s.last - s.first)[some] + 1, again[some]
    again = again & (np.int64(1) << many) - 1
    # Windows that follow each other are one run, which begins at a bit without the one below it.
    begins, ends = again & ~(again << 1), again & ~(again >> 1)
    for j in range(int(many.max()) if len(many) else 0):
        change[first[begins >> j & 1 == 1] + j] += 1
        change[first[ends >> j & 1 == 1] + j + window] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def packed(columns: dict, level: int = 1) -> bytes:
    """Columns as one compressed value; what a block sends to a shard travels and waits in few bytes."""
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(value: bytes) -> pa.Table:
    return pa.ipc.open_stream(value).read_all()


def cut_repeats(docs: DataFrame, kind: Kind, index: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray], finish: Callable[[Symbols, np.ndarray], dict], added: T.StructType, block_bytes: int = 12 << 20) -> DataFrame:
    """Mark the symbols of every text that repeated windows cover, and add the columns ``finish`` makes of them.

    ``index`` gets the distinct stretches of a shard with their documents and places and returns, as bits of a
    number for each, which of its windows start earlier elsewhere. ``finish`` gets a piece's symbols and which are covered.
    """
    kept = [f for f in docs.schema if f.name not in added.names and f.name != "block"]
    total, most, at_once = text_bytes(docs), MOST_STRETCHES, INDEX_BYTES
    blocks = in_blocks(docs.select(*(f"`{f.name}`" for f in kept)), size=block_bytes, total=total)
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, total // SHARD_BYTES)
    everything = (1 << (kind.window - kind.anchor + 1)) - 1

    def ask(table: pa.Table) -> pa.Table:
        found = [stretches(kind, kind.read(p["text"]), p["doc_id"]) for p in pieces(table.to_batches())]
        order, new = sorted_by(np.concatenate([s.content for s in found]))
        anchor, n = np.unique(np.concatenate([s.anchor for s in found])[order[new]], return_counts=True)
        return pa.table({"block": pa.array(np.full(len(anchor), table["block"][0].as_py()), pa.int32()), "anchor": anchor.view(np.int64), "n": pa.array(n, pa.int32())})

    def send(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        known, rows, stored = np.sort(repeated["anchor"].to_numpy().view(np.uint64)), [], []
        crowded = repeated["anchor"].to_numpy().view(np.uint64)[repeated["n"].to_numpy() > most]
        for piece in pieces(texts.to_batches()) if len(known) else []:
            symbols = kind.read(piece["text"])
            s = stretches(kind, symbols, piece["doc_id"], crowded)
            single = s.anchor == s.content
            some = np.flatnonzero(single | (known[np.searchsorted(known, s.anchor).clip(max=len(known) - 1)] == s.anchor))
            some = some[earliest(s.content[some], s.doc[some], s.place[some], kind.inside)[0]]
            starts = symbols.starts[s.first[some]]
            at, bounds = ranges(starts, np.where(single[some], starts, symbols.ends[s.last[some] + kind.window - 1]))
            rows.append(np.stack([s.anchor[some].view(np.int64), s.content[some].view(np.int64), s.doc[some], s.place[some]]))
            stored.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(bounds), pa.py_buffer(symbols.data[at])]).cast(pa.binary()))
        if len(crowded):
            # The shard sends these rows back, at place -1, so that the block knows its crowded anchors again.
            rows.append(np.stack([crowded.view(np.int64)] * 2 + [np.zeros(len(crowded), np.int64), np.full(len(crowded), -1)]))
            stored.append(pa.array([b""] * len(crowded), pa.binary()))
        anchor, content, doc, place = np.concatenate(rows, 1) if rows else np.zeros((4, 0), np.int64)
        some, _ = earliest(content, doc, place, kind.inside)
        number = texts["block"][0].as_py() if len(texts) else 0
        stored = pa.chunked_array(stored, pa.binary()).combine_chunks() if stored else pa.array([], pa.binary())
        shard = anchor[some] % shards
        some, shard = some[np.argsort(shard, kind="stable")], np.sort(shard)
        edges = np.flatnonzero(np.diff(shard, prepend=-1, append=shards))
        parts = [some[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({
            "block": pa.array([number] * len(parts), pa.int32()), "shard": pa.array(shard[edges[:-1]], pa.int32()),
            "packed": pa.array([packed({"anchor": anchor[p], "content": content[p], "doc": doc[p], "place": place[p], "stretch": stored.take(pa.array(p))}) for p in parts], pa.binary()),
        })

    def decide(table: pa.Table) -> pa.Table:
        parts = [unpacked(p) for p in table["packed"].to_pylist()]
        block = np.repeat(table["block"].to_numpy(), [len(p) for p in parts])
        parts = pa.concat_tables(parts).combine_chunks()
        anchor, content, doc, place = (parts[c].to_numpy() for c in ("anchor", "content", "doc", "place"))
        some, later = earliest(content, doc, place, kind.inside)
        found = np.zeros(len(some), np.int64)
        # Windows are equal only under equal anchors, so a stretch that has its anchor for itself needs no search.
        _, group, size = np.unique(anchor[some], return_inverse=True, return_counts=True)
        rivals = np.flatnonzero((size[group] > 1) & (anchor[some] != content[some]))
        if len(rivals):
            rivals = rivals[np.argsort(group[rivals], kind="stable")]
            stretch = pa.concat_arrays(parts["stretch"].chunks).take(pa.array(some[rivals]))
            sizes = pc.binary_length(stretch).to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.flatnonzero(np.diff(group[rivals], prepend=-1))
            turn = (np.cumsum(sizes) - sizes)[first] // at_once
            edges = [*first[np.flatnonzero(np.diff(turn, prepend=-1))], len(rivals)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = some[rivals[a:b]]
                found[rivals[a:b]] = index(stretch.slice(a, b - a), doc[part], place[part])
        again = np.where(place < 0, -1, np.where(later, everything, found[np.searchsorted(content[some], content)]))
        hit = np.flatnonzero(again)
        return pa.table({"block": block[hit], "content": content[hit], "again": again[hit]})

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        cuts = list(pieces(texts.to_batches()))
        marked = answers["again"].to_numpy() == -1
        crowded, answers = answers["content"].to_numpy()[marked].view(np.uint64), answers.filter(pa.array(~marked))
        found = [stretches(kind, kind.read(p["text"]), p["doc_id"], crowded) for p in cuts]
        content, doc, place = (np.concatenate([getattr(s, name) for s in found] or [np.zeros(0, np.int64)]) for name in ("content", "doc", "place"))
        _, later = earliest(content, doc, place, kind.inside)
        order = np.argsort(answers["content"].to_numpy())
        known, bits = answers["content"].to_numpy()[order], answers["again"].to_numpy()[order]
        again = np.zeros(len(content), np.int64)
        if len(known):
            at = np.searchsorted(known, content.view(np.int64)).clip(max=len(known) - 1)
            again = np.where(known[at] == content.view(np.int64), bits[at], 0)
        again, done, out = np.where(later, everything, again), 0, []
        for piece, s in zip(cuts, found, strict=True):
            symbols = kind.read(piece["text"])
            own = again[done : done + len(s.first)]
            done += len(s.first)
            values = finish(symbols, covered(s, own, len(symbols.values), kind.window))
            out.append(pa.table({**{f.name: piece[f.name] for f in kept}, **values}))
        return pa.concat_tables(out)

    spread = Window.partitionBy("anchor")
    asked = blocks.groupBy("block").applyInArrow(ask, "block int, anchor long, n int")
    repeated = asked.withColumn("n", F.sum("n").over(spread)).where("n > 1").select("block", "anchor", "n")
    sent = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(send, "block int, shard int, packed binary")
    answers = sent.groupBy("shard").applyInArrow(decide, "block int, content long, again long")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, T.StructType([*kept, *added]))


def spans(covered: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Longest covered runs in each text."""
    new = covered.copy()
    new[1:] &= ~covered[:-1]
    inner = bounds[:-1][np.diff(bounds) > 0]
    new[inner] = covered[inner]
    total = np.concatenate(([0], np.cumsum(new)))
    return total[bounds[1:]] - total[bounds[:-1]]
