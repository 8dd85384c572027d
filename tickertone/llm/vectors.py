"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors at cosine c lie at squared distance 2 - 2c. After a rotation the
dimensions are cut into blocks; in at least one block two such vectors lie no farther
apart than its share of that distance. So each block is joined by itself: the distance in
the block picks candidates, and the cosine of the whole vectors decides in double precision.

Vectors are dealt into parts by a hash, and every two parts meet in one tile, where the range
joins of all blocks run. Each link is counted at the first block in which it is close enough,
so links can be added up without listing them; equal vectors are joined once, with their
number. The work grows with the square of the distinct vectors, a few nanoseconds for each pair.

Vectors that are null, zero, or hold null or non-finite components link with nothing, and so do
rows without a key; vectors of other lengths than the first only link with their like.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.components import connected, roots
from tickertone.llm.staging import settled

LEAST_COSINE = 0.95
BLOCKS = 4
#: Vectors in one part, about.
TILE_ROWS = 8192
#: Vectors held against a whole part at once.
ROWS_AT_ONCE = 256
#: Room for rounding when candidates are picked in single precision.
SLACK = 1e-4


class Space(NamedTuple):
    """Rotation, the blocks' first dimensions and end, and the squared distance that each block may use."""

    rotation: np.ndarray
    edges: np.ndarray
    shares: np.ndarray


def space(dimensions: int, cosine: float, blocks: int = BLOCKS) -> Space:
    rotation, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(dimensions, dimensions)))
    edges = np.linspace(0, dimensions, min(blocks, dimensions) + 1).astype(int)
    return Space(rotation, edges, (2 - 2 * cosine) * np.diff(edges) / dimensions * (1 + 1e-9))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def pairs(at: Space, left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that link, each pair once, by range joins of all blocks."""
    a, b = unit(left), unit(right)
    x, y = a @ at.rotation, b @ at.rotation
    rows, columns = [np.zeros(0, int)], [np.zeros(0, int)]
    for block, share in enumerate(at.shares):
        p, q = (z[:, at.edges[block] : at.edges[block + 1]] for z in (x, y))
        # One product gives squared distances: |p|^2 + |q|^2 - 2pq.
        p = np.column_stack((-2 * p, (p * p).sum(1), np.ones(len(p)))).astype(np.float32)
        q = np.column_stack((q, np.ones(len(q)), (q * q).sum(1))).astype(np.float32).T.copy()
        for first in range(0, len(p), ROWS_AT_ONCE):
            found = np.flatnonzero(p[first : first + ROWS_AT_ONCE] @ q <= np.float32(share + SLACK))
            for part in np.array_split(found, len(found) // 200_000 + 1):
                i, j = first + part // len(b), part % len(b)
                keep = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
                i, j = i[keep], j[keep]
                apart = np.add.reduceat((x[i] - y[j]) ** 2, at.edges[:-1], axis=1) if len(i) else np.zeros((0, len(at.shares)))
                keep = (apart <= at.shares).argmax(1) == block
                rows.append(i[keep])
                columns.append(j[keep])
    return np.concatenate(rows), np.concatenate(columns)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, key: str = "vec_id", column: str = "embedding", tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per row of ``vectors``: the key, n_links, component_id and kept, true for the smallest key."""
    doubles = F.col(column).cast("array<double>")
    sound = F.col(key).isNotNull() & F.forall(doubles, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(doubles, lambda v: v != 0)
    rows = vectors.select(F.col(key).alias("id"), F.when(sound, doubles).alias("v")).withColumns({"d1": F.xxhash64("v"), "d2": F.xxhash64(F.lit(1), "v")})
    distinct = settled(rows.where("v IS NOT NULL").groupBy("d1", "d2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")))
    found = None
    for (dimensions,) in distinct.select(F.size("v")).distinct().collect():
        some = _join(distinct.where(F.size("v") == dimensions), space(dimensions, cosine), dimensions, cosine, tile_rows)
        found = some if found is None else found.unionAll(some)
    out = rows.select("id", "d1", "d2", F.col("v").isNotNull().alias("sound"))
    if found is None:
        return out.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = settled(found)
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    whole = distinct.select("id", "d1", "d2", "copies").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    whole = whole.select("d1", "d2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"), F.lit(True).alias("sound"))
    return out.join(whole, ["d1", "d2", "sound"], "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def _join(distinct: DataFrame, at: Space, dimensions: int, cosine: float, tile_rows: int) -> DataFrame:
    """For each vector and tile, how many others it links with there, copies included, and the smallest it reaches."""
    parts = -(-distinct.count() // tile_rows)
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda k: F.struct(F.least(part, k).alias("i"), F.greatest(part, k).alias("j")))

    def join(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id").combine_chunks()
        ids, copies, own = (tile[c].to_numpy() for c in ("id", "copies", "part"))
        vectors = tile["v"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        i, j = tile["i"][0].as_py(), tile["j"][0].as_py()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        a, b = pairs(at, vectors[left], vectors[right], cosine)
        a, b = left[a], right[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        n = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        some = n > 0
        return pa.table({"id": ids[some], "n": n[some], "root": ids[roots(len(ids), a, b)][some]})

    dealt = distinct.select("id", "copies", "v", part.alias("part"), F.explode(tiles).alias("tile")).select("id", "copies", "v", "part", "tile.i", "tile.j")
    return dealt.groupBy("i", "j").applyInArrow(join, "id long, n long, root long")
