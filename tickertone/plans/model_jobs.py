"""Jobs for the valence and polarity scorers and for all three scorers in one plan.

Tickers and the dictionary tone come from one pass over the comments; the
valence and polarity scorers work inside each row. All three produce one
row per dump record, grouped by the same record key, so joining them is a join
of co-partitioned aggregates and the models meet as a ``model`` column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import TICKER_PATTERN
from tickertone.operators import signals as S
from tickertone.operators.comments import hash_sample
from tickertone.operators.dictionary import DICTIONARY_MODEL
from tickertone.operators.polarity import POLARITY_MODEL, polarity_records, with_polarity
from tickertone.operators.records import RECORD_GROUP, score_records
from tickertone.operators.reports import model_pick_agreement, sampled_signal_error
from tickertone.operators.scorers import Scorer, mean_word_values, scorer_signals
from tickertone.operators.valence import VALENCE_MODEL, valence_records, with_valence
from tickertone.operators.weights import smoothed_weights
from tickertone.plans import common
from tickertone.plans.signal_jobs import write_signal_table, write_weights_table
from tickertone.session import output_dir
from tickertone.sources.tables import read_polarity_words, read_valence_words


def valence_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """neg, neu, pos and compound valence scores of every clean comment row."""
    clean = common.clean_rows(spark, data_dir)
    return with_valence(clean.select("comment_id", "body"), read_valence_words(spark, data_dir)).drop("body")


def polarity_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean phrase polarity of every clean comment row."""
    clean = common.clean_rows(spark, data_dir)
    return with_polarity(clean.select("comment_id", "body"), read_polarity_words(spark, data_dir)).drop("body")


def names_candidates(clean: DataFrame) -> DataFrame:
    """Rows with a ticker candidate in their body. Others can't mention a ticker, so they need no scores."""
    return clean.where(F.col("body").rlike(TICKER_PATTERN))


def _ticker_records(spark: SparkSession, data_dir: str, clean: DataFrame) -> DataFrame:
    return score_records(clean, universe=common.universe(spark, data_dir)).where(F.size("tickers") > 0)


def valence_signal_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible signals with each comment scored by its valence compound, written per model."""
    clean = common.clean_rows(spark, data_dir)
    scores = valence_records(names_candidates(clean), read_valence_words(spark, data_dir)).drop("copies")
    records = _ticker_records(spark, data_dir, clean).join(scores, RECORD_GROUP)
    signals = S.eligible_signals(S.monthly_signals(S.record_mentions(records, VALENCE_MODEL, "compound")))
    return write_signal_table(signals, output_dir(spark, "valence_signal_table"), spark)


def polarity_signal_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible signals with each comment scored by its mean phrase polarity, written per model."""
    clean = common.clean_rows(spark, data_dir)
    scores = polarity_records(names_candidates(clean), read_polarity_words(spark, data_dir)).drop("copies")
    records = _ticker_records(spark, data_dir, clean).join(scores, RECORD_GROUP)
    signals = S.eligible_signals(S.monthly_signals(S.record_mentions(records, POLARITY_MODEL, "polarity")))
    return write_signal_table(signals, output_dir(spark, "polarity_signal_table"), spark)


def three_model_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that mention a ticker, with the three scorers' sentiments side by side."""
    clean = common.clean_rows(spark, data_dir)
    base = common.dictionary_records(spark, data_dir, clean).where(F.size("tickers") > 0)
    valence = valence_records(names_candidates(clean), read_valence_words(spark, data_dir)).drop("copies")
    polarity = polarity_records(names_candidates(clean), read_polarity_words(spark, data_dir)).drop("copies")
    return base.join(valence, RECORD_GROUP).join(polarity, RECORD_GROUP)


def three_model_mentions(records: DataFrame) -> DataFrame:
    """Unpivot the three sentiments into (model, sentiment) mention rows."""
    models = F.array(
        F.struct(F.lit(DICTIONARY_MODEL).alias("model"), F.col("sentiment").alias("score")),
        F.struct(F.lit(VALENCE_MODEL).alias("model"), F.col("compound").alias("score")),
        F.struct(F.lit(POLARITY_MODEL).alias("model"), F.col("polarity").alias("score")),
    )
    long = records.select("subreddit", "year", "month", "copies", "tickers", F.explode(models).alias("_m"))
    long = long.select("subreddit", "year", "month", "copies", "tickers",
                       F.col("_m.model").alias("model"), F.col("_m.score").alias("sentiment"))
    return S.record_mentions(long)


def three_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    mentions = three_model_mentions(three_model_records(spark, data_dir))
    return smoothed_weights(S.top_picks(S.eligible_signals(S.monthly_signals(mentions))))


def three_model_portfolio_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all three scorers from one plan, written as CSV per model."""
    folder = output_dir(spark, "three_model_portfolio_weights")
    return write_weights_table(three_model_weights(spark, data_dir), folder, spark)


def custom_scorer_weights_job(spark: SparkSession, data_dir: str, scorer: Scorer = mean_word_values, words: DataFrame | None = None, model: str = "custom") -> DataFrame:
    """Weights of portfolios built with the caller's own scorer and word list, written as CSV under ``model``.

    Without a word list, the valence words and their mean ratings are used.
    """
    words = words if words is not None else read_valence_words(spark, data_dir).select("token", "mean_valence")
    signals = scorer_signals(common.clean_rows(spark, data_dir), common.universe(spark, data_dir), scorer, words, model)
    return write_weights_table(smoothed_weights(S.top_picks(S.eligible_signals(signals))), output_dir(spark, "custom_scorer_weights"), spark)


def model_pick_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and month, how far each pair of scorers agree on picks and weights."""
    folder = output_dir(spark, "model_pick_agreement")
    weights = write_weights_table(three_model_weights(spark, data_dir), folder, spark)
    return model_pick_agreement(weights)


def sampled_signal_error_job(spark: SparkSession, data_dir: str, fraction: float = 0.07, seed: int = 30) -> DataFrame:
    """Monthly dictionary signals on the repeatable 7% sample against those on all clean comments."""
    folder = output_dir(spark, "sampled_signal_error")
    records = common.dictionary_records(spark, data_dir)
    path = os.path.join(folder, "records")
    records.write.mode("overwrite").parquet(path)
    records = spark.read.parquet(path)
    full = S.monthly_signals(S.record_mentions(records, DICTIONARY_MODEL))
    sampled = S.monthly_signals(S.record_mentions(hash_sample(records, fraction, seed), DICTIONARY_MODEL))
    return sampled_signal_error(full, sampled)
