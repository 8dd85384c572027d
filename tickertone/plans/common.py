"""Inputs the jobs share, read from a data folder and prepared once per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.partitioning import spread_if_narrow
from tickertone.operators.comments import keep_clean
from tickertone.operators.dictionary import DICTIONARY_MODEL, word_sets
from tickertone.operators.records import rows_with_records, score_records
from tickertone.operators.signals import eligible_signals, monthly_signals, record_mentions, top_picks
from tickertone.operators.tickers import symbol_universe
from tickertone.operators.weights import smoothed_weights
from tickertone.sources.tables import (
    read_daily_prices,
    read_forum_comments,
    read_symbol_listings,
    read_tone_words,
)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean dump rows with every column (the record key included), spread over enough tasks."""
    return spread_if_narrow(keep_clean(read_forum_comments(spark, data_dir)))


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_universe(read_symbol_listings(spark, data_dir))


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_sets(read_tone_words(spark, data_dir))


def dictionary_records(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Per clean record: copies, tickers and dictionary tone, in one pass."""
    clean = clean if clean is not None else clean_rows(spark, data_dir)
    return score_records(clean, universe(spark, data_dir), words(spark, data_dir))


def dictionary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_mentions(dictionary_records(spark, data_dir), DICTIONARY_MODEL)


def dictionary_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dictionary signals with totals, before eligibility."""
    return monthly_signals(dictionary_mentions(spark, data_dir))


def dictionary_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_picks(eligible_signals(dictionary_signals(spark, data_dir)))


def dictionary_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_weights(dictionary_picks(spark, data_dir))


def ticker_rows(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """Clean rows (copies included) that mention a ticker, with their record's results."""
    clean = clean_rows(spark, data_dir)
    return rows_with_records(clean, records.where("size(tickers) > 0"))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_daily_prices(spark, data_dir)
