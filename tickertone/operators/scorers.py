"""Comment scorers behind one interface, so that any of them can drive the portfolios.

A scorer takes clean comment rows and its word list and returns one row for each record
(``RECORD_GROUP``) with a ``sentiment``. Records it has nothing to say about may be left
out; they count as 0.0. Everything after the score is the same for all scorers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.joins import broadcast_if_small
from tickertone.operators.dictionary import word_sets
from tickertone.operators.polarity import polarity_records
from tickertone.operators.records import RECORD_GROUP, score_records
from tickertone.operators.signals import monthly_signals, record_mentions
from tickertone.operators.valence import valence_records

Scorer = Callable[[DataFrame, DataFrame], DataFrame]

_LETTERS = r"[A-Za-z]+"


def dictionary_scores(clean: DataFrame, tone_words: DataFrame) -> DataFrame:
    """Tone of each record by the financial dictionary."""
    return score_records(clean, words=word_sets(tone_words)).select(*RECORD_GROUP, "sentiment")


def valence_scores(clean: DataFrame, valence_words: DataFrame) -> DataFrame:
    """Compound valence of each record."""
    return valence_records(clean, valence_words).select(*RECORD_GROUP, F.col("compound").alias("sentiment"))


def polarity_scores(clean: DataFrame, polarity_words: DataFrame) -> DataFrame:
    """Mean phrase polarity of each record."""
    return polarity_records(clean, polarity_words).select(*RECORD_GROUP, F.col("polarity").alias("sentiment"))


def mean_word_values(clean: DataFrame, words: DataFrame) -> DataFrame:
    """Mean value of the listed words in each record, every occurrence counted.

    ``words`` has a word and its value as its first two columns. Tokens are runs of ASCII
    letters in lower case and must equal the word exactly, so a listed word with capitals or
    signs is never found. A word listed more than once has the mean of its values.
    """
    word, value = words.columns[:2]
    listed = words.groupBy(F.col(word).alias("token")).agg(F.avg(value).alias("value")).dropna()
    tokens = F.transform(F.regexp_extract_all("body", F.lit(_LETTERS), 0), F.lower)
    found = clean.select(*RECORD_GROUP, F.explode(tokens).alias("token")).join(broadcast_if_small(listed), "token")
    return found.groupBy(*RECORD_GROUP).agg(F.avg("value").alias("sentiment"))


def scorer_signals(clean: DataFrame, universe: DataFrame, scorer: Scorer, words: DataFrame, model: str) -> DataFrame:
    """Monthly signals, before eligibility, with the sentiment that ``scorer`` gives by its ``words``."""
    records = score_records(clean, universe=universe).where(F.size("tickers") > 0)
    scored = records.join(scorer(clean, words), RECORD_GROUP, "left")
    return monthly_signals(record_mentions(scored.withColumn("sentiment", F.coalesce("sentiment", F.lit(0.0))), model))
