"""Near-duplicate texts and vectors against comparing all pairs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from tickertone.llm import minhash, vectors
from tickertone.llm.components import connected


def groups_by_hand(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(60)]
    hub = [(1000, i) for i in range(1001, 1200)]
    found = connected(spark.createDataFrame(chain + hub + [(5, 5)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1200)}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("tile", [minhash.TILE_SHINGLES, 2_000])
def test_texts_link_as_by_comparing_all_pairs(spark, sf001, table, tile):
    real = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(80)]
    edited = []
    for _ in range(120):  # made-up copies with a few words changed, some just beyond the limit
        words = list(base)
        for at in rng.integers(0, 80, rng.integers(1, 5)):
            words[at] = f"x{rng.integers(0, 6)}"
        edited.append(" ".join(words))
    texts = [*ODD_TEXTS, *edited, *real]
    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and 0.8 < len(sets[i]) / max(len(sets[j]), 1) < 1.2 and 100 * (both := len(sets[i] & sets[j])) >= 85 * (len(sets[i]) + len(sets[j]) - both)]
    group = groups_by_hand(range(len(texts)), linked)
    found = minhash.near_duplicates(table(texts), tile_shingles=tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_texts_without_keys_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (7, "A b c d"), (9, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [(-1, -1, True), (-1, -1, True), (4, 4, True), (4, 4, True), (7, 4, False), (9, 9, True)]
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("tile", [vectors.TILE_ROWS, 50])
def test_vectors_link_as_by_comparing_all_pairs(spark, sf001, tile):
    real = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    near = [(10_000 + i, (centre + rng.normal(size=64) * s).tolist()) for i, s in enumerate(np.linspace(0.05, 0.35, 150))]
    odd = [(20_000, None), (20_001, [0.0] * 64), (20_002, [float("nan")] * 64), (20_003, [None, *centre[1:].tolist()]), (20_004, (centre * 3).tolist()), (20_005, centre.tolist()), (20_006, centre.tolist()), (20_007, [1.0, 2.0]), (20_008, [2.0, 4.0]), (20_009, []), (20_010, [float("inf")] * 64)]
    made = spark.createDataFrame(near + odd, "vec_id long, embedding array<double>")
    rows = real.withColumn("embedding", F.col("embedding").cast("array<double>")).unionByName(made)
    table = {r.vec_id: r.embedding for r in rows.collect()}
    sound = {k: np.array(v, float) for k, v in table.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    links = []
    for size in (2, 64):
        ids = [k for k, v in sound.items() if len(v) == size]
        x = np.stack([sound[k] for k in ids])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        links += [(ids[i], ids[j]) for i, j in zip(*np.nonzero(x @ x.T >= 0.95), strict=True) if i != j]
    group = groups_by_hand(table, links)
    many = {k: sum(a == k for a, _ in links) for k in {a for a, _ in links}}
    found = vectors.near_duplicate_vectors(rows, tile_rows=tile).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {k: (many.get(k, 0), group[k], group[k] == k) for k in table}
    assert len(found) == len(table)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(none).count() == 0


def test_comparing_a_full_group_takes_bounded_memory():
    """A group of two million shingles, all shared by two texts but none alike enough to link."""
    import tracemalloc

    each = 10_000
    half = np.arange(200 * each // 2, dtype=np.uint64).reshape(200, -1)
    sets = np.sort(np.concatenate((half, np.roll(half, 1, axis=0)), axis=1), axis=1)
    bounds = np.arange(201) * each
    tracemalloc.start()
    found = minhash.linked(sets.ravel(), bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == np.arange(200)).all()
    assert peak < 400 << 20
