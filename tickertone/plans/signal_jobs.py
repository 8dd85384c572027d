"""Jobs from clean comments to tickers, tone, signals, picks and weights.

The dictionary model drives the flagship: it is the scorer fully defined by
its word list. Jobs that write a stage table write header CSV partitioned by
model under the session's shared folder, replacing their earlier output, and
continue from the table as read back, so later stages never recompute earlier
ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import dictionary as D
from tickertone.operators import signals as S
from tickertone.operators.records import rows_with_records, score_records
from tickertone.operators.weights import WEIGHTS_FILE_COLUMNS, smoothed_weights
from tickertone.plans import common
from tickertone.session import output_dir
from tickertone.sources.files import (
    read_picks,
    read_signals,
    read_weights,
    write_stage_table,
)
from tickertone.sources.tables import read_symbol_listings, read_tone_words


def symbol_universe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tickers: both listings cleaned and merged, less ambiguous words and letters."""
    return common.universe(spark, data_dir)


def listing_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines that contribute no usable ticker, with the reason."""
    from tickertone.operators.tickers import listing_rejects
    return listing_rejects(read_symbol_listings(spark, data_dir))


def comment_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct valid tickers of each clean comment row that mentions any."""
    clean = common.clean_rows(spark, data_dir)
    records = score_records(clean, universe=common.universe(spark, data_dir))
    rows = rows_with_records(clean, records.where(F.size("tickers") > 0))
    return rows.select("comment_id", "subreddit", "year", "month", "tickers")


def dictionary_word_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative word sets of the tone dictionary."""
    return D.word_sets(read_tone_words(spark, data_dir))


def dictionary_token_stems_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased letter runs of each clean comment and their stems."""
    return D.token_stems(common.clean_rows(spark, data_dir))


def dictionary_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative dictionary hits and tone of every clean comment row."""
    clean = common.clean_rows(spark, data_dir)
    records = score_records(clean, words=common.words(spark, data_dir))
    return rows_with_records(clean, records).select("comment_id", "positive", "negative", "sentiment")


def ticker_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean comment row and ticker, with the comment's dictionary tone."""
    records = common.dictionary_records(spark, data_dir)
    rows = common.ticker_rows(spark, data_dir, records)
    return rows.select(
        "comment_id", "subreddit", "year", "month", F.explode("tickers").alias("ticker"), "sentiment"
    )


def monthly_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dictionary signals with whole-period totals, before eligibility."""
    return common.dictionary_signals(spark, data_dir).select(*S.SIGNAL_COLUMNS)


def community_ticker_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period mentions and summed tone per community and ticker."""
    return S.community_ticker_totals(common.dictionary_mentions(spark, data_dir)).drop("model")


def ticker_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period mentions and summed tone per ticker over both communities."""
    return S.ticker_totals(common.dictionary_mentions(spark, data_dir)).drop("model")


def eligible_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly signals whose community totals pass the eligibility rule."""
    return S.eligible_signals(common.dictionary_signals(spark, data_dir)).select(*S.SIGNAL_COLUMNS)


def signal_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and in-month rank of every eligible signal."""
    scores = S.signal_scores(S.eligible_signals(common.dictionary_signals(spark, data_dir)))
    return scores.select("subreddit", "year", "month", "ticker", "score", "rank")


# ------------------------------------------------------- stage-writing jobs

def write_signal_table(signals: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    path = os.path.join(folder, "signals")
    write_stage_table(signals.select(*S.SIGNAL_COLUMNS), path)
    return read_signals(spark, path)


def write_picks_table(picks: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    path = os.path.join(folder, "picks")
    write_stage_table(picks.select(*S.PICK_COLUMNS), path)
    return read_picks(spark, path)


def write_weights_table(weights: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    path = os.path.join(folder, "weights")
    write_stage_table(weights.select(*WEIGHTS_FILE_COLUMNS), path)
    return read_weights(spark, path)


def dictionary_signal_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible dictionary signals, written as header CSV per model."""
    folder = output_dir(spark, "dictionary_signal_table")
    eligible = S.eligible_signals(common.dictionary_signals(spark, data_dir))
    return write_signal_table(eligible, folder, spark)


def dictionary_top_picks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 best-scored eligible tickers per community and month, written as CSV."""
    folder = output_dir(spark, "dictionary_top_picks")
    return write_picks_table(common.dictionary_picks(spark, data_dir), folder, spark)


def dictionary_portfolio_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed weights of the dictionary picks, written as CSV per model."""
    folder = output_dir(spark, "dictionary_portfolio_weights")
    return write_weights_table(common.dictionary_weights(spark, data_dir), folder, spark)


def smoothed_weights_job(spark: SparkSession, data_dir: str, alphas=(1.0, 4.0), max_tickers: int = S.TOP_K) -> DataFrame:
    """Smoothed weights of the dictionary picks for several α at once, α as a column."""
    picks = common.dictionary_picks(spark, data_dir)
    alpha_values = F.array(*[F.lit(float(a)) for a in alphas])
    swept = picks.withColumn("alpha", F.explode(alpha_values))
    weights = smoothed_weights(swept, alpha="alpha", max_tickers=max_tickers, group=["alpha"] + S.PORTFOLIO_MONTH)
    return weights.select("alpha", "subreddit", "year", "month", "ticker", "weight", "weight_pct")


def flagship_weights_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw dump to each community's weighted monthly holdings, writing every stage.

    Reads every input with its declared schema, writes the signal, picks and
    weights tables partitioned by model (replacing the previous run's), and
    returns the weights as written. Each stage starts from the table the
    previous one wrote, so nothing is computed twice.
    """
    folder = output_dir(spark, "flagship_weights_from_raw")
    eligible = S.eligible_signals(common.dictionary_signals(spark, data_dir))
    signals = write_signal_table(eligible, folder, spark)
    picks = write_picks_table(S.top_picks(signals), folder, spark)
    return write_weights_table(smoothed_weights(picks), folder, spark)


def stage_tables_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals, picks and weights written as CSV per model into a new folder and read back."""
    folder = output_dir(spark, "stage_tables_roundtrip")
    eligible = S.eligible_signals(common.dictionary_signals(spark, data_dir))
    signals = write_signal_table(eligible, folder, spark)
    picks = write_picks_table(S.top_picks(signals), folder, spark)
    return write_weights_table(smoothed_weights(picks), folder, spark)

