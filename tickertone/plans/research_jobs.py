"""Jobs that examine the signals and the portfolios built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.timefn import utc_date_from_micros
from tickertone.operators import research as R
from tickertone.operators import valuation as V
from tickertone.operators.comments import creation_micros
from tickertone.operators.records import rows_with_records, score_records
from tickertone.operators.signals import eligible_signals, top_picks
from tickertone.operators.tickers import DEFAULT_EXCLUSIONS, symbol_universe
from tickertone.plans import common, stored
from tickertone.plans.model_jobs import three_model_records
from tickertone.plans.valuation_jobs import KEYS, valued
from tickertone.sources.tables import read_symbol_listings


def _mentions(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """One row for each clean comment row and ticker in it, with one more column of the comment."""
    clean = common.clean_rows(spark, data_dir)
    records = score_records(clean, universe=common.universe(spark, data_dir)).where(F.size("tickers") > 0)
    return rows_with_records(clean, records, (column,)).select("subreddit", "year", "month", column, F.explode("tickers").alias("ticker"))


def sentiment_model_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and month, how closely the three scorers agree on comments that mention tickers."""
    return R.scorer_correlation(three_model_records(spark, data_dir))


def ticker_daily_attention_job(spark: SparkSession, data_dir: str, first: str = "2024-01-01", last: str = "2024-06-30") -> DataFrame:
    """Daily mentions of each ticker beside its returns, to test whether attention leads price."""
    day = utc_date_from_micros(creation_micros(F.col("created_utc"))).alias("day")
    mentions = _mentions(spark, data_dir, "created_utc").groupBy("ticker", day).agg(F.count("*").alias("mentions"))
    return R.daily_attention(mentions, V.clean_prices(common.prices(spark, data_dir)), first, last)


def portfolio_turnover_cost_job(spark: SparkSession, data_dir: str, cost: float = 0.001) -> DataFrame:
    """How much of each portfolio is traded every month, and what returns remain after costs."""
    tables = valued(spark, data_dir, "portfolio_turnover_cost")
    return R.turnover_cost(tables["holdings"], tables["capital"], KEYS, cost, V.CAPITAL).drop("model")


def mention_author_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tickers owe a month's mentions to few authors."""
    return R.author_concentration(_mentions(spark, data_dir, "author"))


def signal_decay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the signal survive ageing? Returns of each month's picks in that month and the two after it."""
    picks = top_picks(eligible_signals(stored.dictionary_signals(spark, data_dir)))
    return R.signal_decay(picks, V.clean_prices(common.prices(spark, data_dir)), V.BENCHMARKS)


def author_track_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose tips come true? Each author's praise and criticism against next month's returns."""
    clean = common.clean_rows(spark, data_dir)
    records = common.dictionary_records(spark, data_dir, clean).where(F.size("tickers") > 0)
    rows = rows_with_records(clean, records, ("author",)).select("author", "year", "month", "sentiment", F.explode("tickers").alias("ticker"))
    return R.author_track_record(rows, V.clean_prices(common.prices(spark, data_dir)))


def ticker_co_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tickers are discussed together."""
    return R.co_mentions(score_records(common.clean_rows(spark, data_dir), universe=common.universe(spark, data_dir)))


def exclusion_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which symbols are probably ordinary words, by how seldom they are written as cashtags."""
    listed = symbol_universe(read_symbol_listings(spark, data_dir), exclusions=())
    return R.exclusion_review(common.clean_rows(spark, data_dir), listed, DEFAULT_EXCLUSIONS)
