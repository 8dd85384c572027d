"""The byte model and the word-frequency score against direct counts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickertone.llm import context_tree, queries


def test_single_tree_mixes_estimates_by_their_weight():
    # One binary choice, two contexts below the root: by hand, for counts (3, 1) and (0, 4).
    kt = lambda a, b: math.exp(context_tree.log_estimate(np.array([a + 0.0]), np.array([b + 0.0]))[0])
    root, leaves = kt(3, 5), kt(3, 1) * kt(0, 4)
    share = root / (root + leaves)
    assert math.isclose(kt(1, 0), 0.5, rel_tol=1e-5) and math.isclose(kt(1, 1), 1 / 8, rel_tol=1e-5)
    choices = [(np.array([[3.0]]), np.array([[5.0]])), (np.array([[3.0], [0.0]]), np.array([[1.0], [4.0]]))]
    found, _ = context_tree.weigh(choices, [np.zeros(1, int), np.zeros(2, int)])
    assert np.allclose(found[1][:, 0], [share * 5.5 / 9 + (1 - share) * 1.5 / 5, share * 5.5 / 9 + (1 - share) * 4.5 / 5], rtol=1e-5)


def test_next_bytes_share_one_probability(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").toArrow()["text"].combine_chunks()
    gram, n = context_tree.counted(context_tree.grams(texts)[0])
    top = context_tree.weigh_top(context_tree.summary(gram, n))
    contexts = np.concatenate((np.unique(gram >> np.uint64(8))[::50], np.array([0, 0xFF, 0xFFFFFFFFFF, 0x6568740000], np.uint64)))
    asked = (contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    assert np.allclose((10.0 ** context_tree.log_chances(top, gram, n, asked)).reshape(-1, 256).sum(1), 1, atol=1e-6)
    odd = pa.array(["the thing", None, "THE thing", "x" * 70_000])
    asked = np.unique(context_tree.grams(odd)[0])
    whole = context_tree.log_probabilities(asked, context_tree.log_chances(top, gram, n, asked), odd)
    assert whole[0] == whole[2] < whole[1] < 0


def test_rare_contexts_are_learnt_beside_much_other_text(spark):
    rng = np.random.default_rng(1)  # invented words, and one invented phrase that four of 700 texts have
    common = [" ".join(rng.choice(["the", "tone", "of", "this", "note", "is", "fine"], 500)) for _ in range(700)]
    phrase = "qzxj vkwq jzzp"
    rows = [(i, t + phrase * (i < 4)) for i, t in enumerate(common)] + [(-1, phrase)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = context_tree.score_texts(docs, F.col("doc_id") >= 0).where("held_out").first()
    assert found.score > -0.9 * len(phrase)


def test_shards_give_the_same_scores(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    found = []
    for shards in (1, 50):
        monkeypatch.setattr(context_tree, "LEAST_SHARDS", shards)
        found.append({r.doc_id: r.score for r in context_tree.score_texts(docs, queries.fold("doc_id", 7) != 2).collect()})
    assert found[0].keys() == found[1].keys() and all(math.isclose(found[0][k], found[1][k], rel_tol=1e-6) for k in found[0])


def test_scores_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(None, "the"), (-1, None), (-2, ""), (-3, " \n"), (-4, "Neverseen the"), (-4, "Neverseen the")], "doc_id long, text string")
    docs = docs.unionByName(odd)
    rows = docs.withColumn("learn", F.coalesce(queries.fold("doc_id", 7) != 2, F.lit(False))).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for r in rows if r.learn for w in split(r.text))
    total, size = sum(counts.values()), len(counts)
    expected = Counter((r.doc_id, not r.learn, len(w := split(r.text)), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + size + 1)) for x in w), 6)) for r in rows)
    found = context_tree.score_texts(docs, queries.fold("doc_id", 7) != 2).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held = [r for r in found if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > 1.05 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in found)


def test_empty_table(spark):
    assert context_tree.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
