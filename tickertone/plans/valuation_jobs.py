"""Jobs that value the dictionary portfolios on daily prices and compare them with funds.

The jobs share one stored table of monthly signals for each input, so only the first of
them reads the comments. Each writes its weights as a stage table under the shared folder and
continues from it. Portfolios are keyed by (model, subreddit).
"""

from __future__ import annotations

import os

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import valuation as V
from tickertone.operators.dictionary import DICTIONARY_MODEL
from tickertone.operators.polarity import POLARITY_MODEL
from tickertone.operators.research import walk_forward
from tickertone.operators.signals import TOP_K, eligible_signals, top_picks, totals_so_far
from tickertone.operators.valence import VALENCE_MODEL
from tickertone.operators.weights import smoothed_weights
from tickertone.plans import common, stored
from tickertone.plans.signal_jobs import write_picks_table, write_weights_table
from tickertone.session import output_dir, shared_dir

CURVES_SCHEMA = "series string, date date, value double, growth double, model string"
KEYS = ["model", "subreddit"]
GROUP = ["model"]
COMMUNITIES = ("stocks", "wallstreetbets")


def _weights(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return write_weights_table(stored.weights_of(stored.dictionary_signals(spark, data_dir)), output_dir(spark, job), spark)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.clean_prices(common.prices(spark, data_dir))


def valued(spark: SparkSession, data_dir: str, job: str, **options) -> dict[str, DataFrame]:
    return V.value_portfolios(_weights(spark, data_dir, job), _prices(spark, data_dir), KEYS, **options)


def clean_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable close per ticker and trading day."""
    return _prices(spark, data_dir)


def price_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, its price coverage and the count of market days without a close."""
    return V.price_gaps(common.prices(spark, data_dir))


def holding_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which signal month's weights each community holds in which month."""
    return V.holding_schedule(_weights(spark, data_dir, "holding_schedule"), KEYS).drop("model")


def calendar_holding_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding schedule where month M's weights are always held in calendar month M+1."""
    return V.holding_schedule(_weights(spark, data_dir, "calendar_holding_schedule"), KEYS, lag="calendar").drop("model")


def held_price_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes of every ticker each community ever holds, over its valuation range."""
    return valued(spark, data_dir, "held_price_window")["window"].drop("model")


def priced_holdings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced holdings per community and month, renormalised weights and entry prices."""
    return valued(spark, data_dir, "priced_holdings")["holdings"].drop("model")


def position_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional shares bought of each priced holding at the start of each month."""
    t = valued(spark, data_dir, "position_shares")
    return V.position_shares(t["holdings"], t["capital"], KEYS).drop("model")


def portfolio_daily_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of each community's portfolio from 10,000, compounding month to month."""
    return valued(spark, data_dir, "portfolio_daily_values")["values"].drop("model")


def monthly_capital_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start capital, growth and end capital per community and holding month."""
    return valued(spark, data_dir, "monthly_capital")["capital"].drop("model")


def calendar_lag_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values when every signal month is held in the next calendar month."""
    return valued(spark, data_dir, "calendar_lag_values", lag="calendar")["values"].drop("model")


def renormalized_missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values dropping holdings unpriced at entry and carrying closes over gaps."""
    return valued(spark, data_dir, "renormalized_missing_values", missing="renormalize")["values"].drop("model")


def _curves(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    # The curves read the daily values several times (dates, series, values):
    # materialise them once in the shared checkpoint folder instead.
    shared_dir(spark)
    values = valued(spark, data_dir, job)["values"].checkpoint(eager=True)
    return V.curves(values, _prices(spark, data_dir), "subreddit", GROUP, portfolios=COMMUNITIES)


def dictionary_portfolio_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both community portfolios and the four funds on aligned dates, rebased to 1, written per model."""
    return _written_curves(spark, _curves(spark, data_dir, "dictionary_portfolio_curves"), "dictionary_portfolio_curves")


def _written_curves(spark: SparkSession, curves: DataFrame, job: str) -> DataFrame:
    path = os.path.join(output_dir(spark, job), "curves")
    curves.select("model", "series", "date", "value", "growth").write.partitionBy("model").parquet(path)
    return spark.read.schema(CURVES_SCHEMA).parquet(path).select("model", "series", "date", "value", "growth")


def three_model_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of all three scorers' portfolios beside each fund's: does any scorer beat the market?

    Writes the weights and the curves of all models. A portfolio without any value keeps its rows, with nulls.
    """
    weights = write_weights_table(stored.weights_of(stored.three_model_signals(spark, data_dir)), output_dir(spark, "three_model_backtest"), spark)
    shared_dir(spark)
    values = V.value_portfolios(weights, _prices(spark, data_dir), KEYS)["values"].checkpoint()
    curves = _written_curves(spark, V.curves(values, _prices(spark, data_dir), "subreddit", GROUP, portfolios=COMMUNITIES), "three_model_backtest")
    expected = [(m, s, b) for m in (DICTIONARY_MODEL, VALENCE_MODEL, POLARITY_MODEL) for s in COMMUNITIES for b in V.BENCHMARKS]
    rows = spark.createDataFrame(expected, "model string, series string, benchmark string")
    return rows.join(V.return_summary(curves, COMMUNITIES, GROUP), ["model", "series", "benchmark"], "left")


def lookahead_bias_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly growth with eligibility judged on the whole period, and only on the months up to each one.

    The first run knows at each month's end which tickers will be talked about later; the
    difference to the second is what that look-ahead adds to the back-test.
    """
    signals = stored.dictionary_signals(spark, data_dir)
    runs = signals.withColumn("model", F.lit("full")).unionByName(totals_so_far(signals).withColumn("model", F.lit("known")))
    weights = write_weights_table(stored.weights_of(runs), output_dir(spark, "lookahead_bias_report"), spark)
    capital = V.value_portfolios(weights, _prices(spark, data_dir), KEYS)["capital"]
    of_run = lambda run, column: F.max(F.when(F.col("model") == run, F.col(column)))
    return capital.groupBy("subreddit", "holding_month").agg(
        of_run("full", "growth").alias("full_growth"), of_run("known", "growth").alias("known_growth"),
        of_run("full", "end_capital").alias("full_capital"), of_run("known", "end_capital").alias("known_capital"),
    )


def portfolio_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's daily volatility, and its beta and correlation with each fund."""
    risk = V.risk_report(_curves(spark, data_dir, "portfolio_risk_report"), GROUP)
    expected = spark.createDataFrame([(s, b) for s in COMMUNITIES for b in V.BENCHMARKS], "series string, benchmark string")
    return expected.join(risk.drop("model"), ["series", "benchmark"], "left").withColumn("days", F.coalesce("days", F.lit(0)))


def benchmark_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four funds' closes on the portfolios' aligned dates, rebased to 1."""
    curves = _curves(spark, data_dir, "benchmark_curves")
    return curves.where(F.col("series").isin(list(V.BENCHMARKS))).select("series", "date", "value", "growth")


def aligned_community_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both communities' values side by side on one date axis, gaps left empty."""
    values = valued(spark, data_dir, "aligned_community_curves")["values"]
    wide = values.groupBy("model", "date").pivot("subreddit", list(COMMUNITIES)).agg(F.first("value"))
    return wide.select(
        "date", F.col("stocks").alias("stocks_value"), F.col("wallstreetbets").alias("wallstreetbets_value")
    ).orderBy("date")


def return_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's total return beside each fund's, and the excess."""
    curves = _curves(spark, data_dir, "return_summary")
    return V.return_summary(curves, COMMUNITIES, GROUP).select(
        "model", "series", "benchmark", "series_return", "benchmark_return", "excess"
    )


def max_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each portfolio and fund curve."""
    curves = _curves(spark, data_dir, "max_drawdown")
    return V.max_drawdown(curves, GROUP).select("series", "max_drawdown", "trough_date")


def monthly_excess_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and holding month, the portfolio's return beside each fund's."""
    t = valued(spark, data_dir, "monthly_excess_returns")
    return V.monthly_excess_returns(t["capital"], t["growth"], _prices(spark, data_dir), KEYS).drop("model")


SMOOTHING = (0.25, 1.0, 4.0, 16.0, 64.0)


def _swept_weights(spark: SparkSession, data_dir: str, job: str, alphas: Sequence[float]) -> DataFrame:
    """Weights of the same picks for each smoothing α, α as a column."""
    picks = write_picks_table(top_picks(eligible_signals(stored.dictionary_signals(spark, data_dir))), output_dir(spark, job), spark)
    swept = picks.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    return smoothed_weights(swept, alpha="alpha", max_tickers=TOP_K, group=["alpha"] + ["model", "subreddit", "year", "month"])


def smoothing_sweep_job(spark: SparkSession, data_dir: str, alphas: Sequence[float] = SMOOTHING) -> DataFrame:
    """Total return of each community portfolio for several smoothing α over the same picks."""
    weights = _swept_weights(spark, data_dir, "smoothing_sweep", alphas)
    keys = ["alpha"] + KEYS
    values = V.value_portfolios(weights, _prices(spark, data_dir), keys)["values"]
    last = values.groupBy(*keys).agg(F.max_by("value", "date").alias("_last"))
    portfolios = weights.select(*keys).distinct()
    return portfolios.join(last, keys, "left").select(
        "alpha", "subreddit", (F.col("_last") / F.lit(V.CAPITAL) - F.lit(1.0)).alias("total_return")
    )


def walk_forward_smoothing_job(spark: SparkSession, data_dir: str, alphas: Sequence[float] = SMOOTHING) -> DataFrame:
    """Would tuning the smoothing have paid? Each month traded with the α that had done best until then."""
    weights = _swept_weights(spark, data_dir, "walk_forward_smoothing", alphas)
    capital = V.value_portfolios(weights, _prices(spark, data_dir), ["alpha"] + KEYS)["capital"]
    return walk_forward(capital, "alpha", ["subreddit"], V.CAPITAL, first=1.0)
