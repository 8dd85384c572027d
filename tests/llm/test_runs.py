"""Periodic stretches of texts, against a search of every period and place."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tickertone.llm import queries, runs


def runs_by_hand(words, least=runs.LEAST_WORDS):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    """Made-up words from small alphabets, some with a periodic end or middle."""
    rng = random.Random(7)
    for size in [0, 1, 11, 12, 13, 24, *(rng.randrange(400) for _ in range(60))]:
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(size)]
        if size > 20:
            a, period = rng.randrange(size), rng.randint(1, size // 3)
            words[a:] = [words[a + i % period] if a + i % period < size else "x" for i in range(size - a)]
        yield words


def test_runs_equal_brute_force(table):
    texts = list(made_texts())
    found = runs.collapse_runs(table([" \n".join(t) for t in texts]).coalesce(2)).collect()
    assert len(found) == len(texts) and any(len(r.runs) > 1 for r in found)
    for row in found:
        words = texts[row.doc_id]
        expected = runs_by_hand(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == expected
        assert row.n_words == len(words)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows_repeated_keys_and_clashing_names(spark, odd_rows, table):
    found = {r.doc_id: r for r in runs.collapse_runs(odd_rows).collect()}
    for row in odd_rows.collect():
        words = (row.text or "").encode().split()
        assert found[row.doc_id].n_words == len(words)
        assert found[row.doc_id].source == "made up"
        if len(words) < 100:
            assert found[row.doc_id].runs == [] and found[row.doc_id].collapsed.encode() == b" ".join(words)
        else:
            assert [tuple(r) for r in found[row.doc_id].runs] == [(0, len(words), 1)] and found[row.doc_id].collapsed == "a"
    clashing = spark.createDataFrame([(None, "a", "x"), (1, "a", "x"), (1, "a", "x")], "doc_id long, text string, runs string")
    assert [r.n_words for r in runs.collapse_runs(clashing).collect()] == [1, 1, 1]
    assert runs.collapse_runs(table([])).count() == 0


def test_a_period_of_half_a_long_text_is_found():
    words = np.tile(np.random.default_rng(3).integers(0, 40, 150_000), 2)
    start, end, period = runs.find_runs(words, np.array([0, len(words)]))
    assert (start[0], end[0], period[0]) == (0, len(words), 150_000)


def test_digests_name_the_longest_run(table):
    text = "a b " * 10 + "stop " + "c d e " * 6 + "c d"
    row = queries.run_digests(table([text, None])).orderBy("doc_id").collect()
    listed = "0,20,2\n21,20,3\n"
    assert tuple(row[0])[:6] == (0, 2, 0, 20, 2, 10_000)
    assert row[0].runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b stop c d e").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None) and row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_result_does_not_depend_on_partitions(table):
    docs = table([" ".join(t) for t in made_texts()])
    one, many = (runs.collapse_runs(docs.repartition(n)).select("doc_id", F.col("runs").cast("string")) for n in (1, 7))
    assert sorted(one.collect()) == sorted(many.collect())
