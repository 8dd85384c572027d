"""Portfolios built with a scorer that the caller brings."""

import re

import pytest
from pyspark.sql import functions as F

from tickertone.operators import scorers
from tickertone.operators.records import RECORD_GROUP
from tickertone.plans import common, model_jobs, signal_jobs
from tickertone.sources.tables import read_polarity_words, read_tone_words, read_valence_words


def test_the_dictionary_as_a_custom_scorer_gives_the_dictionarys_weights(spark, sf0001):
    words = read_tone_words(spark, sf0001)
    found = model_jobs.custom_scorer_weights_job(spark, sf0001, scorers.dictionary_scores, words, "mine").collect()
    own = signal_jobs.dictionary_portfolio_weights_job(spark, sf0001).collect()
    assert {r.model for r in found} == {"mine"} and len(found) == len(own) > 0
    assert {tuple(r[1:5]): pytest.approx(tuple(r[5:])) for r in own} == {tuple(r[1:5]): tuple(r[5:]) for r in found}


def test_mean_word_values_equal_brute_force(spark, sf0001):
    clean = common.clean_rows(spark, sf0001)
    words = read_valence_words(spark, sf0001).select("token", "mean_valence")
    values = {r.token: r.mean_valence for r in words.collect()}
    expected = {}
    for r in clean.select(*RECORD_GROUP, "body").collect():
        hits = [values[t] for t in re.findall("[a-z]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.body)) if t in values]
        if hits:
            expected[r.comment_id, r.retrieved_on] = pytest.approx(sum(hits) / len(hits))
    found = {(r.comment_id, r.retrieved_on): r.sentiment for r in scorers.mean_word_values(clean, words).collect()}
    assert found == expected and len(found) > 100


def test_words_listed_twice_with_capitals_or_without_value(spark):
    rows = [(1, "good Bad GOOD"), (2, "fine"), (3, "nothing here"), (None, "good")]
    clean = spark.createDataFrame(rows, "comment_id long, body string").withColumns({
        "retrieved_on": F.lit("2024-01-01").cast("timestamp_ntz"), "subreddit": F.lit("stocks"), "year": F.lit(2024), "month": F.lit(1)})
    words = spark.createDataFrame([("good", 1.0), ("good", 2.0), ("Bad", -9.0), ("fine", None), (None, 3.0)], "w string, v double")
    assert {r.comment_id: r.sentiment for r in scorers.mean_word_values(clean, words).collect()} == {1: 1.5, None: 1.5}


def test_all_scorers_share_one_interface(spark, sf0001):
    clean, universe = common.clean_rows(spark, sf0001), common.universe(spark, sf0001)
    lists = [(scorers.valence_scores, read_valence_words), (scorers.polarity_scores, read_polarity_words), (scorers.dictionary_scores, read_tone_words)]
    mentions = []
    for scorer, read in lists:
        signals = scorers.scorer_signals(clean, universe, scorer, read(spark, sf0001), scorer.__name__)
        mentions.append(sorted((r.subreddit, r.month, r.ticker, r.mentions) for r in signals.collect()))
        assert signals.where("sentiment != 0").count() > 0
    assert mentions[0] == mentions[1] == mentions[2]
