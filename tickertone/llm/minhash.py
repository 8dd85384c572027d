"""Near-duplicate texts by a multi-index join of MinHash signatures.

A text is its set of word shingles. Forty minimum hashes make its signature, cut into
eight chunks of five. Two signatures that differ in at most 15 places differ in at
most one place of some chunk (pigeonhole), so each chunk is entered into the index
five times, each time without one place. Texts that meet anywhere in the index become
one candidate cluster, in which links are then decided on the full shingle sets. At
a similarity of 0.85 a pair fails to meet with a chance below 1 in 1,000,000, at 0.8 below 1 in 40,000.

Texts with equal sets are one candidate. Inside a cluster, texts that link to a common
centre need no comparison among each other; all other pairs are compared. The texts of a
large cluster are first held, in parts, against one of them that meets most others; only
those left over are then compared with all, in tiles. Nothing is capped or sampled.

A text without words is linked with nothing. Rows without a key stay alone, with a null
component. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.components import connected, roots
from tickertone.llm.staging import settled
from tickertone.llm.text import LOWER, mixed, pieces, utf8, words

SHINGLE = 3
CHUNKS, PLACES = 8, 5
LEAST_PERCENT = 85
#: Shingles compared in one task, at most, and texts held against all others at once.
TILE_SHINGLES = 4_000_000
CENTRES = 64
#: Numbers that a comparison holds at once, which bounds its memory; a text with more shared shingles stands alone.
CELLS = 8_000_000


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, in order, and where each text's begin."""
    data, offsets = utf8(column)
    found = words(LOWER[data], offsets)
    n = np.diff(found.bounds)
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate(([0], np.cumsum(many)))
    doc = np.repeat(np.arange(len(n)), many)
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], many) + np.repeat(found.bounds[:-1], many)
    h = np.zeros(len(at), np.uint64)
    for i in range(size):
        inside = at + i < found.bounds[doc + 1]
        h = np.where(inside, mixed(h * np.uint64(3) + found.hashes[np.minimum(at + i, len(found.hashes) - 1)] + np.uint64(1)), h) if len(at) else h
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    first = np.ones(len(h), bool)
    first[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return h[first], np.searchsorted(doc[first], np.arange(len(n) + 1))


def signatures(h: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index keys and a 128-bit digest of each non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    if not len(starts):
        return np.zeros((0, CHUNKS * PLACES), np.int64), np.zeros((0, 2), np.int64)
    with_seed = lambda k: h * np.uint64(2 * k + 0x9E3779B97F4A7C15) ^ np.uint64((k * 0xC2B2AE3D27D4EB4F) % (1 << 64))
    least = [mixed(np.minimum.reduceat(mixed_low(with_seed(k)), starts) + np.uint64(k)) for k in range(CHUNKS * PLACES)]
    keys = []
    for chunk in range(CHUNKS):
        total = sum(least[chunk * PLACES : (chunk + 1) * PLACES])
        keys += [mixed(total - least[chunk * PLACES + i] + np.uint64(chunk * PLACES + i)) for i in range(PLACES)]
    digest = [np.add.reduceat(mixed(h + np.uint64(k)), starts) for k in (1, 2)]
    return np.stack(keys, 1).view(np.int64), np.stack(digest, 1).view(np.int64)


def mixed_low(h: np.ndarray) -> np.ndarray:
    """A quick spread of 64-bit values, enough to pick a minimum at random."""
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        h, bounds = shingle_sets(batch["text"], size)
        n = np.diff(bounds)
        keys, digest = signatures(h, bounds)
        some = pa.array(np.where(n > 0, np.cumsum(n > 0) - 1, -1), mask=n == 0)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), CHUNKS * PLACES).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), *(pa.array(np.ascontiguousarray(digest[:, k])).take(some) for k in (0, 1)), lists.take(some)],
            names=["doc_id", "n_shingles", "d1", "d2", "keys"],
        )


def linked(h: np.ndarray, bounds: np.ndarray, percent: int = LEAST_PERCENT) -> np.ndarray:
    """The smallest text number that each text reaches over links between sets that are similar enough.

    The text most like the others is the first centre. What links to it is connected, so only
    the rest is still held against all.
    """
    n, size = len(bounds) - 1, np.diff(bounds)
    _, element, times = np.unique(h, return_inverse=True, return_counts=True)
    shared = times[element] > 1
    common = np.concatenate(([0], np.cumsum(shared)))[bounds]
    element = np.unique(element[shared], return_inverse=True)[1]
    width = int(element.max()) + 1 if len(element) else 0
    able = np.flatnonzero(100 * np.diff(common) >= percent * size)
    a, b = [], []

    def compare(centres: np.ndarray) -> np.ndarray:
        table = np.zeros((width + 1, len(centres)), np.int32)
        for k, c in enumerate(centres):
            table[element[common[c] : common[c + 1]], k] = 1
        total = np.empty((len(able), len(centres)), np.int32)
        lengths = common[able + 1] - common[able]
        ends, first = np.cumsum(lengths), 0
        while first < len(able):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + CELLS // len(centres), "right")))
            begin = ends[first:last] - lengths[first:last] - before
            at = np.arange(ends[last - 1] - before) + np.repeat(common[able[first:last]] - begin, lengths[first:last])
            total[first:last] = np.add.reduceat(table[element[at]], begin, axis=0)
            first = last
        similar = 100 * total >= percent * (size[able][:, None] + size[centres] - total)
        row, column = np.nonzero(similar)
        a.append(able[row])
        b.append(centres[column])
        return similar

    if len(able) > 1:
        weight = np.bincount(element, minlength=width)
        likeness = np.add.reduceat(weight[element], np.minimum(common[able], len(element) - 1)) / size[able] if len(element) else size[able]
        centre = able[np.argmax(likeness)]
        rest = able[~compare(np.array([centre]))[:, 0]]
        at_once = max(1, min(CENTRES, CELLS // max(width + 1, len(able))))
        for first in range(0, len(rest), at_once):
            compare(rest[first : first + at_once])
    return roots(n, np.concatenate([*a, [0]]).astype(int), np.concatenate([*b, [0]]).astype(int))


def _link(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links of the clusters or tiles in one group, as each text with the smallest it reaches."""
    table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
    ids, cluster = table["doc_id"].to_numpy(), table["cluster"].to_numpy()
    sets = [shingle_sets(piece["text"], size) for piece in pieces(table.combine_chunks().to_batches())]
    h = np.concatenate([s for s, _ in sets])
    bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(b) for _, b in sets]))))
    out, edges = np.empty(len(ids), np.int64), np.flatnonzero(np.diff(cluster)) + 1
    for first, last in zip([0, *edges], [*edges, len(ids)], strict=True):
        out[first:last] = first + linked(h[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], percent)
    apart = out != np.arange(len(ids))
    return pa.table({"a": ids[apart], "b": ids[out[apart]]})


def in_parts(crowd: DataFrame, index: DataFrame, compare: Callable[[DataFrame], DataFrame], tile_shingles: int) -> DataFrame:
    """Links of clusters too large for one task; ``crowd`` has doc_id, n_shingles, component and size of each member."""
    many = lambda size: F.ceil(size * 2 / tile_shingles).cast("int")
    part = lambda parts: F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    keys = index.join(crowd, "doc_id")
    meets = keys.join(keys.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("component", "doc_id").agg(F.sum("n").alias("n"))
    centres = settled(meets.groupBy("component").agg(F.max_by("doc_id", F.struct("n", -F.col("doc_id"))).alias("centre")))

    parts = many(F.col("size"))
    held = F.explode(F.when(F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(part(parts))))
    first = settled(compare(crowd.join(centres, "component").select("doc_id", "component", held.alias("part")).select("doc_id", F.xxhash64("component", "part").alias("cluster"))))

    root = connected(first).select(F.col("node").alias("doc_id"), F.col("component").alias("root"))
    reached = settled(crowd.join(root, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")))
    middle = reached.join(centres, "component").where("doc_id = centre").select("component", F.col("root").alias("middle"))
    reached = reached.join(middle, "component").withColumn("left_over", F.col("root") != F.col("middle"))
    sizes = reached.groupBy("component").agg(many(F.coalesce(F.sum(F.when(F.col("left_over"), F.col("n_shingles"))), F.lit(0))).alias("rest"), many(F.coalesce(F.sum(F.when(~F.col("left_over"), F.col("n_shingles"))), F.lit(0))).alias("joined"))
    own = F.when(F.col("left_over"), part(F.col("rest"))).otherwise(F.col("rest") + part(F.col("joined")))
    # Parts left over meet all parts, the others meet only those left over.
    others = F.sequence(F.lit(0), F.col("rest") - 1 + F.when(F.col("left_over"), F.col("joined")).otherwise(0))
    tiles = F.explode(F.transform(others, lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j"))))
    dealt = reached.join(sizes.where("rest > 0"), "component").withColumn("own", own).select("doc_id", "component", tiles.alias("tile"))
    return first.unionAll(compare(dealt.select("doc_id", F.xxhash64("component", "tile").alias("cluster"))))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = LEAST_PERCENT, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id and kept, true for the smallest id.

    Texts link if they share at least ``percent`` of all distinct shingles of ``shingle`` words that either has.
    """
    docs = docs.select("doc_id", "text")
    signed = settled(docs.mapInArrow(lambda batches: _sign(batches, shingle), "doc_id long, n_shingles long, d1 long, d2 long, keys array<long>"))
    apart = signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("first"))
    firsts = signed.join(apart, ["d1", "d2"]).where("doc_id = first").dropDuplicates(["d1", "d2"])
    index = firsts.select("doc_id", F.explode("keys").alias("key"))
    meeting = index.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key", "low")
    clusters = connected(index.join(meeting, "key").where("doc_id > low").select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    members = settled(firsts.select("doc_id", "n_shingles").join(clusters.withColumnRenamed("node", "doc_id"), "doc_id"))
    large = members.groupBy("component").agg(F.sum("n_shingles").alias("size")).where(F.col("size") * 2 > tile_shingles)
    crowd = settled(members.join(large, "component"))

    def compare(dealt: DataFrame, group: Column = F.col("cluster")) -> DataFrame:
        texts = docs.where("doc_id IS NOT NULL").join(dealt.withColumn("group", group), "doc_id")
        return texts.groupBy("group").applyInArrow(lambda table: _link(table, shingle, percent), "a long, b long")

    groups = 8 * (int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + (members.agg(F.sum("n_shingles")).first()[0] or 0) // tile_shingles)
    small = members.join(crowd, "doc_id", "left_anti").select("doc_id", F.xxhash64("component").alias("cluster"))
    links = compare(small, F.pmod("cluster", F.lit(groups)))
    if not crowd.isEmpty():
        links = links.unionAll(in_parts(crowd, index, compare, tile_shingles))
    found = connected(links).select(F.col("node").alias("first"), "component")
    whole = apart.join(found, "first", "left").select("d1", "d2", F.coalesce("component", "first").alias("component_id"))
    return signed.join(whole, ["d1", "d2"], "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
