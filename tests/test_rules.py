"""Hand-worked cases for ticker matching, dictionary tone, eligibility and weights."""

import pytest
from pyspark.sql import functions as F

from tickertone.operators.dictionary import word_sets
from tickertone.operators.records import score_records
from tickertone.operators.signals import eligible_signals
from tickertone.operators.tickers import symbol_universe
from tickertone.operators.weights import smoothed_weights

TICKER_CASES = [
    ("$NVDA and AMD, AMD!", ["AMD", "NVDA"]),
    ("nvda $tsla", []),
    ("NVDA's", ["NVDA"]),
    ("NVDA_X AMD2 2AMD", []),
    ("BRK.B", []),
    ("$AI $F", []),
    ("\U0001F680TSLA\U0001F680", ["TSLA"]),
    ("ÉAMD AMDé", []),
    ("AMD️", ["AMD"]),
    ("AMDXYZ", []),
    ("x²AMD", []),
]

TONE_CASES = [
    ("good gains, bad day", 2, 1, 1 / 3),
    ("good good bad", 2, 1, 1 / 3),
    ("not good", 1, 0, 1.0),
    ("gain's", 1, 0, 1.0),
    ("losses", 0, 1, -1.0),
    ("a loss", 0, 0, 0.0),
    ("declined", 0, 0, 0.0),
]


def _clean(spark, bodies):
    rows = [(i, None, "stocks", 2024, 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "comment_id bigint, retrieved_on timestamp_ntz, subreddit string, year int, month int, body string"
    ).withColumn("retrieved_on", F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))


def test_ticker_matching(spark):
    listings = spark.createDataFrame([(s,) for s in ["NVDA", "AMD", "TSLA", "BRK.B", "AI", "F", " amd\t"]], "symbol string")
    universe = symbol_universe(listings)
    assert sorted(r.symbol for r in universe.collect()) == ["AMD", "BRK.B", "NVDA", "TSLA"]
    bodies = [c[0] for c in TICKER_CASES]
    got = {r.comment_id: r.tickers for r in score_records(_clean(spark, bodies), universe=universe).collect()}
    for i, (body, expected) in enumerate(TICKER_CASES):
        assert got[i] == expected, body


def test_dictionary_tone(spark):
    words = spark.createDataFrame(
        [("GOOD", 2009, 0), ("GAIN", 2009, 0), ("bad", 0, 2009), ("LOSS", 0, 2009),
         ("DECLINE", 0, 2009), ("DECLINED", 0, 2009), ("WEAK", 0, -2020)],
        "word string, positive int, negative int",
    )
    sets = word_sets(words)
    flags = {r.word_key: (r.is_positive, r.is_negative) for r in sets.collect()}
    assert flags["BAD"] == (False, True) and flags["WEAK"] == (False, False)
    bodies = [c[0] for c in TONE_CASES]
    got = {r.comment_id: r for r in score_records(_clean(spark, bodies), words=sets).collect()}
    for i, (body, pos, neg, tone) in enumerate(TONE_CASES):
        assert (got[i].positive, got[i].negative) == (pos, neg), body
        assert got[i].sentiment == pytest.approx(tone), body


def test_repeated_rows_count_separately_but_score_alike(spark):
    clean = _clean(spark, ["good NVDA", "good NVDA", "bad NVDA"]).withColumn(
        "comment_id", F.when(F.col("comment_id") == 1, F.lit(0)).otherwise(F.col("comment_id"))
    )
    universe = spark.createDataFrame([("NVDA",)], "symbol string")
    sets = word_sets(spark.createDataFrame([("GOOD", 1, 0), ("BAD", 0, 1)], "word string, positive int, negative int"))
    recs = {r.comment_id: r for r in score_records(clean, universe, sets).collect()}
    assert recs[0].copies == 2 and recs[0].positive == 1 and recs[0].sentiment == 1.0
    assert recs[2].copies == 1 and recs[2].sentiment == -1.0


def test_eligibility(spark):
    rows = [("LM", "s", 2024, 1, "A", 1, 0.1, 10, 0.1, 10, 0.1),
            ("LM", "s", 2024, 1, "B", 1, 0.1, 9, 5.0, 9, 5.0),
            ("LM", "s", 2024, 1, "C", 1, 0.0, 50, 0.0, 50, -1.0)]
    df = spark.createDataFrame(rows, "model string, subreddit string, year int, month int, ticker string, "
                               "mentions bigint, sentiment double, total_mentions_sub bigint, "
                               "total_sentiment_sub double, total_mentions_all bigint, total_sentiment_all double")
    assert [r.ticker for r in eligible_signals(df).collect()] == ["A"]


def _weights(spark, scores):
    rows = [("LM", "s", 2024, 1, f"T{i:02d}", float(s)) for i, s in enumerate(scores)]
    picks = spark.createDataFrame(rows, "model string, subreddit string, year int, month int, ticker string, "
                                  "monthly_mention_sentiment_score double")
    return sorted(((r.ticker, r.weight, r.weight_pct) for r in smoothed_weights(picks).collect()))


def test_weights_worked_cases(spark):
    assert [(w, p) for _, w, p in _weights(spark, [3, 1, 0])] == [(0.57143, 57.14), (0.28571, 28.57), (0.14286, 14.29)]
    assert [p for _, _, p in _weights(spark, [2, 2, 2])] == [33.33, 33.33, 33.34]
    assert [w for _, w, _ in _weights(spark, [5, -2])] == [1.2, -0.2]


def test_weight_percent_rounds_the_scaled_double(spark):
    from tickertone.functions.numeric import round_half_even

    df = spark.createDataFrame([(0.04725,), (0.12835,)], "w double")
    got = [r.p for r in df.select(round_half_even(F.col("w") * 100, 2).alias("p")).collect()]
    assert got == [4.72, 12.84]


def test_percentages_total_100(spark):
    import random

    rng = random.Random(3)
    for n in (1, 2, 7, 15):
        scores = [round(rng.uniform(-0.9, 40), 6) for _ in range(n)]
        assert sum(p for _, _, p in _weights(spark, scores)) == pytest.approx(100.0, abs=1e-9)
