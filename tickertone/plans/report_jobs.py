"""Report jobs: what the communities talk about and how their portfolios look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import reports as R
from tickertone.operators.dictionary import DICTIONARY_MODEL
from tickertone.operators.records import score_records
from tickertone.operators.signals import record_mentions
from tickertone.plans import common
from tickertone.plans.signal_jobs import write_picks_table, write_weights_table
from tickertone.session import output_dir


def busiest_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-mentioned tickers per community, with their share of its mentions."""
    records = score_records(common.clean_rows(spark, data_dir), universe=common.universe(spark, data_dir))
    return R.busiest_tickers(record_mentions(records, "mentions"))


def distinct_tickers_held_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks, distinct tickers and signal months of each community's dictionary portfolio."""
    return R.distinct_tickers_held(common.dictionary_weights(spark, data_dir))


def weight_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest holding and Herfindahl index of each community-month's dictionary weights."""
    weights = write_weights_table(common.dictionary_weights(spark, data_dir), output_dir(spark, "weight_concentration"), spark)
    return R.weight_concentration(weights)


def pick_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, the share of each month's picks that are new against the previous month."""
    picks = write_picks_table(common.dictionary_picks(spark, data_dir), output_dir(spark, "pick_turnover"), spark)
    return R.pick_turnover(picks)


def community_pick_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the tickers both communities pick and the Jaccard similarity of their picks."""
    return R.community_pick_overlap(common.dictionary_picks(spark, data_dir))


def community_month_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and month: comment volume, ticker coverage and mean dictionary tone."""
    records = common.dictionary_records(spark, data_dir)
    return R.community_month_summary(records, record_mentions(records, DICTIONARY_MODEL))


def word_like_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentioned tickers that are also tone-dictionary words: likely false positives."""
    mentions = record_mentions(common.dictionary_records(spark, data_dir), DICTIONARY_MODEL)
    return R.word_like_tickers(mentions, common.words(spark, data_dir))
