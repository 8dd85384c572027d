"""Operators that judge each text by itself, against brute force, round trips and held-out labels."""

import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tickertone.llm import bpe, decontamination, quality, queries, toxicity, url_filter

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def test_ids_and_text_equal_the_tokenizers_own(spark, sf0001, odd_rows):
    own = Tokenizer.from_file(TOKENIZER)
    real = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    special = spark.createDataFrame([(-1, "a<|endoftext|>b don't I'LL 123")], "doc_id long, text string")
    for docs in (real.unionByName(special), odd_rows):
        found = bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER)
        assert found.columns == [*docs.columns, "ids", "decoded"]
        for row in found.collect():
            ids = own.encode(row.text or "", add_special_tokens=False).ids
            assert row.ids == ids
            assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_empty_tables(spark, table):
    empty = table([])
    model = toxicity.fit(queries_array([]), np.zeros(0, int))
    assert bpe.encode(empty, TOKENIZER).count() == 0
    assert toxicity.score_texts(empty, model).count() == 0
    assert quality.grade_texts(empty, quality.fit(queries_array([]), np.zeros(0, int))).count() == 0
    assert decontamination.decontaminate(empty, table(["a b c"], name="item_id")).count() == 0
    assert decontamination.decontaminate(table(["a b c"]), table([], name="item_id")).first().n_hit == 0
    assert url_filter.judge_urls(empty.withColumnRenamed("text", "url"), queries.REGION_RULES).count() == 0


def queries_array(texts):
    import pyarrow as pa

    return pa.array(texts, pa.string())


def rule_by_hand(url, rules):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if host and (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_urls_get_the_longest_fitting_rule(spark, sf001):
    odd = [None, "", "no scheme", "http://", "http://COM", "http://com/", "http://WWW.Example.com/en/a?b#c", "x://y://net/es/", "http://a.net/es", "http://a.net/es/1", "http://notexample.com/en/", "http://example.com?/en/", "http://u@a.com:80/x", "http://com/\n/en/"]
    made = spark.createDataFrame([(-i, u) for i, u in enumerate(odd)], "page_id long, url string")
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").unionByName(made)
    for row in url_filter.judge_urls(pages, queries.REGION_RULES).collect():
        assert (row.host, row.path, row.rule, row.verdict) == rule_by_hand(row.url, queries.REGION_RULES), row.url


def test_filter_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) AS key")
    listed = universe.where("hash(key) % 20 = 0")
    cascade = url_filter.build_cascade(universe, listed)
    a, b = url_filter._hashes(universe.key)
    rows = universe.select("key", a.alias("a"), b.alias("b")).toPandas()
    found = url_filter.member(cascade, rows.a.to_numpy(), rows.b.to_numpy())
    assert set(rows.key[found]) == {r.key for r in listed.collect()}
    assert len(cascade) > 1


def test_toxic_texts_are_found_in_the_held_out_fold(spark, odd_rows):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = queries.toxicity_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert found.predicted[found.toxic == 1].mean() >= 0.8
    assert found.predicted[found.toxic == 0].mean() <= 0.02
    scores = toxicity.score_texts(odd_rows, queries.toxicity_model(spark, tables)).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scores)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    net = toxicity.fit_net(rng.normal(size=(50, toxicity.INPUTS)).astype(np.float32), np.zeros((0, toxicity.WINDOW), int), np.zeros(0))
    net = {k: v.astype(np.float64) for k, v in net.items()}
    x, at = rng.normal(size=(50, toxicity.INPUTS)), rng.integers(-1, 49, (3, toxicity.WINDOW))
    slope = np.array([1.0, -2.0, 0.5])
    _, saved = toxicity.forward(net, x, at, keep=True)
    grad = toxicity.backward(net, saved, slope)
    for name, weights in net.items():
        spot = tuple(0 for _ in weights.shape)
        kept, out = weights[spot], []
        for d in (1e-2, -1e-2):
            weights[spot] = kept + d
            out.append(slope @ toxicity.forward(net, x, at)[0])
        weights[spot] = kept
        assert grad[name][spot] == pytest.approx((out[0] - out[1]) / 2e-2, rel=0.03, abs=1e-3)


def test_quality_grades_agree_with_held_out_labels(spark, sf001, odd_rows):
    found = queries.quality_grades(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert ((found.tail_probability >= 0.5) == (found.quality == 1)).mean() >= 0.9
    assert ((found.expected_grade >= 0) & (found.expected_grade <= 2)).all()


def hits_by_hand(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, hit, names = split(text), set(), set()
    for name, item in items:
        sequence = split(item)
        n = min(window, len(sequence))
        windows = {tuple(sequence[i : i + n]) for i in range(len(sequence) - n + 1)} if n else set()
        for i in range(len(found) - n + 1 if n else 0):
            if tuple(found[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(found), len(hit), sorted(names)


@pytest.mark.parametrize("limit", [decontamination.AUTOMATON_BYTES, 4_000])
def test_benchmark_passages_are_found_and_cut(spark, sf001, table, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", limit)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    items += [(-1, "b a b"), (-2, None), (-3, "one"), (-4, "a b a b a b a b a b a b a c"), (-4, "..."), (-5, "B-a, b!")]
    real = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    texts = [*real, *ODD_TEXTS[:8], "a b a b a b a b a b a b", "x a b a b a b a b a b a b a c y b a b", "One. two", "b a", items[0][1] + " rest"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(texts)
    for row in decontamination.decontaminate(docs, benchmark).collect():
        assert (row.n_words, row.n_hit, row["items"]) == hits_by_hand(row.text, items), row.text[:200]
        if row.doc_id == len(texts) - 3:
            assert row.cleaned == ". two"


def test_items_without_an_id_are_cut_too(spark, table):
    benchmark = spark.createDataFrame([(None, "one two three"), (7, "four five"), (8, None)], "item_id long, text string")
    found = decontamination.decontaminate(table(["a one two three b four five", "one two three"]), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.cleaned) for r in found] == [(7, 5, ["7"], "a  b "), (3, 3, [], "")]
