"""Behaviour of the valence and polarity scorers on small hand-made lexicons."""

import pytest
from pyspark.sql import functions as F

from tickertone.operators.polarity import polarity_records, with_polarity
from tickertone.operators.valence import valence_records, with_valence


def _clean(spark, bodies):
    rows = [(i, "stocks", 2024, 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "comment_id bigint, subreddit string, year int, month int, body string").withColumn(
        "retrieved_on", F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))


def _valence(spark, bodies):
    lexicon = spark.createDataFrame([("good", 1.9), ("bad", -2.5), (":)", 2.0)], "token string, mean_valence double")
    rows = valence_records(_clean(spark, bodies), lexicon).collect()
    return {r.comment_id: r for r in rows}


def test_valence_rules(spark):
    bodies = ["it is good", "it is not good", "it is very good", "it is GOOD ok", "it is good!!!",
              "nothing here", "good but bad", "so :)"]
    v = _valence(spark, bodies)
    base = v[0].compound
    assert base == pytest.approx(round(1.9 / (1.9 ** 2 + 15) ** 0.5, 4))
    assert v[1].compound < 0
    assert v[2].compound > base
    assert v[3].compound > base
    assert v[4].compound > base
    assert (v[5].compound, v[5].pos, v[5].neg, v[5].neu) == (0.0, 0.0, 0.0, 1.0)
    assert v[6].compound < 0
    assert v[7].compound > 0
    for r in v.values():
        if r.compound != 0:
            assert r.pos + r.neg + r.neu == pytest.approx(1.0, abs=0.002)


def _polarity(spark, bodies):
    words = spark.createDataFrame(
        [("good", "JJ", 0.9, 1.0), ("good", "JJ", 0.7, 1.0), ("bad", "JJ", -0.6, 1.0), ("very", "RB", 0.0, 1.5)],
        "word string, pos string, polarity double, intensity double",
    )
    rows = polarity_records(_clean(spark, bodies), words).collect()
    return {r.comment_id: r.polarity for r in rows}


def test_modifiers_and_negators_chain(spark):
    words = spark.createDataFrame(
        [("good", "JJ", 0.4, 1.0), ("bad", "JJ", -0.6, 1.0), ("very", "RB", 0.0, 1.5), ("hardly", "RB", 0.0, 0.0)],
        "word string, pos string, polarity double, intensity double",
    )
    expected = {
        "not very very good": 0.4 * 1.5 * -0.5,  # the last modifier counts, the negation reaches through both
        "not very good": 0.4 / 1.5 * -0.5,  # a negated modifier weakens
        "very not good": 0.4 * 1.5 * -0.5,
        "not a good": -0.2,
        "not the good": 0.4,
        "very so good": 0.6,
        "very much good": (0.0 + 0.4) / 2,
        "good stuff !": 0.5,
        "bad" + "!" * 20000: -1.0,
        "hardly" + "!" * 20000: 0.0,
        "not hardly good": 0.0,
        "don't good bad": (-0.2 - 0.6) / 2,
        "": 0.0,
        None: 0.0,
    }
    rows = polarity_records(_clean(spark, list(expected)), words).collect()
    assert {r.comment_id: r.polarity for r in rows} == pytest.approx(dict(enumerate(expected.values())))


def test_scoring_neither_explodes_nor_shuffles_and_splits_once(spark):
    clean = _clean(spark, ["it is good"])
    valence = with_valence(clean, spark.createDataFrame([("good", 1.9)], "token string, mean_valence double"))
    polarity = with_polarity(clean, spark.createDataFrame([("good", "JJ", 0.4, 1.0)], "word string, pos string, polarity double, intensity double"))
    for scored, splitter in ((valence, "split("), (polarity, "regexp_extract_all(")):
        plan = scored._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(splitter) == 1
        assert not any(word in plan for word in ("Generate", "Join", "Aggregate ["))


def test_valence_of_odd_bodies(spark):
    bodies = [None, "", "  ", "GOOD", "good " * 30000]
    v = _valence(spark, bodies)
    assert [tuple(v[i])[-4:] for i in range(3)] == [(0.0, 0.0, 0.0, 0.0)] * 3
    assert v[3].compound == pytest.approx(0.4404, abs=1e-4)
    assert v[4].compound == 1.0


def test_polarity_rules(spark):
    p = _polarity(spark, ["good stuff", "very good", "not good", "good!", "good and bad", "nothing", "very"])
    assert p[0] == pytest.approx(0.8)
    assert p[1] == pytest.approx(1.0)
    assert p[2] == pytest.approx(-0.4)
    assert p[3] == pytest.approx(1.0)
    assert p[4] == pytest.approx((0.8 - 0.6) / 2)
    assert p[5] == 0.0
    assert p[6] == 0.0
