"""Monthly signals, whole-period totals, eligibility, scores and top picks.

Any numeric per-comment score can serve as the sentiment, so the scorers are
interchangeable: every table carries a ``model`` column and every grouping and
window is keyed by it. The aggregates run on (model, community, month, ticker)
rows with partial aggregation; windows only ever run on those aggregated rows,
never on comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A portfolio: one scorer, one community, one signal month.
PORTFOLIO_MONTH = ["model", "subreddit", "year", "month"]
SIGNAL_KEY = PORTFOLIO_MONTH + ["ticker"]
MIN_MENTIONS = 10
TOP_K = 15
#: Scores and sums are compared after rounding to this many places, so float
#: noise from summation order cannot reorder ties or flip a sign test.
SCORE_DIGITS = 9

SIGNAL_COLUMNS = SIGNAL_KEY + [
    "mentions", "sentiment",
    "total_mentions_sub", "total_sentiment_sub", "total_mentions_all", "total_sentiment_all",
]
PICK_COLUMNS = SIGNAL_KEY + [
    "monthly_mentions", "monthly_sentiment",
    "total_mentions_sub", "total_sentiment_sub", "total_mentions_all", "total_sentiment_all",
    "monthly_mention_sentiment_score",
]


def record_mentions(records: DataFrame, model: str | None = None, sentiment_col: str = "sentiment") -> DataFrame:
    """Mentions from scored records: one row per (record, ticker), weighted by its copies.

    ``records`` has ``subreddit, year, month, copies, tickers`` and a sentiment
    column (optional: without one, sentiment is null); ``model`` labels it
    unless the records already carry a model column.
    """
    model_col = F.lit(model) if model is not None else F.col("model")
    sentiment = F.col(sentiment_col) if sentiment_col in records.columns else F.lit(None)
    return records.where(F.size("tickers") > 0).select(
        model_col.alias("model"), "subreddit", "year", "month",
        F.col("copies").alias("weight"),
        sentiment.cast("double").alias("sentiment"),
        F.explode("tickers").alias("ticker"),
    )


def monthly_partials(mentions: DataFrame) -> DataFrame:
    """Mention count and summed sentiment per (model, community, month, ticker).

    These sums add up across batches, so they are the state an incremental
    job keeps and merges.
    """
    weight = F.col("weight") if "weight" in mentions.columns else F.lit(1)
    return mentions.groupBy(*SIGNAL_KEY).agg(
        F.sum(weight).cast("long").alias("mentions"),
        F.sum(weight * F.col("sentiment")).alias("sentiment_sum"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add up partial sums that share a key (from several batches)."""
    return partials.groupBy(*SIGNAL_KEY).agg(
        F.sum("mentions").cast("long").alias("mentions"), F.sum("sentiment_sum").alias("sentiment_sum")
    )


def signals_from_partials(partials: DataFrame) -> DataFrame:
    """Mean sentiment and whole-period totals from per-month sums."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_sub = Window.partitionBy("model", "subreddit", "ticker").orderBy("year", "month").rowsBetween(*frame)
    by_all = Window.partitionBy("model", "ticker").orderBy("subreddit", "year", "month").rowsBetween(*frame)
    return partials.select(
        *SIGNAL_KEY,
        "mentions",
        (F.col("sentiment_sum") / F.col("mentions")).alias("sentiment"),
        F.sum("mentions").over(by_sub).cast("long").alias("total_mentions_sub"),
        F.sum("sentiment_sum").over(by_sub).alias("total_sentiment_sub"),
        F.sum("mentions").over(by_all).cast("long").alias("total_mentions_all"),
        F.sum("sentiment_sum").over(by_all).alias("total_sentiment_all"),
    )


def monthly_signals(mentions: DataFrame) -> DataFrame:
    """Mentions and mean sentiment per (model, community, month, ticker), with totals.

    ``mentions`` has ``model, subreddit, year, month, ticker, sentiment`` and an
    optional ``weight`` (how many identical mention rows the row stands for).
    ``total_*_sub`` span all months of the community and ticker,
    ``total_*_all`` all communities and months of the ticker. No filtering.
    The totals are windows over the aggregated rows, ordered so their sums
    are repeatable.
    """
    return signals_from_partials(monthly_partials(mentions))


def totals_so_far(signals: DataFrame) -> DataFrame:
    """Monthly signals whose community totals span only the months up to and including each row's own.

    Eligibility then rests on what was known at the month's end.
    """
    past = Window.partitionBy("model", "subreddit", "ticker").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return signals.withColumns({
        "total_mentions_sub": F.sum("mentions").over(past).cast("long"),
        "total_sentiment_sub": F.sum(F.col("mentions") * F.col("sentiment")).over(past),
    })


def community_ticker_totals(mentions: DataFrame) -> DataFrame:
    """Whole-period mentions and summed sentiment per (model, community, ticker)."""
    weight = F.col("weight") if "weight" in mentions.columns else F.lit(1)
    return mentions.groupBy("model", "subreddit", "ticker").agg(
        F.sum(weight).cast("long").alias("total_mentions_sub"),
        F.sum(weight * F.col("sentiment")).alias("total_sentiment_sub"),
    )


def ticker_totals(mentions: DataFrame) -> DataFrame:
    """Whole-period mentions and summed sentiment per (model, ticker), all communities."""
    weight = F.col("weight") if "weight" in mentions.columns else F.lit(1)
    return mentions.groupBy("model", "ticker").agg(
        F.sum(weight).cast("long").alias("total_mentions_all"),
        F.sum(weight * F.col("sentiment")).alias("total_sentiment_all"),
    )


def eligible_signals(signals: DataFrame, min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """Keep rows whose community totals show enough mentions and positive sentiment.

    Only the community totals are read: a month with one mention passes, as do
    a zero monthly sentiment and a negative overall total. The totals span the
    whole period, so later months decide earlier months' eligibility: a
    look-ahead that is part of the signal definition, kept on purpose.
    """
    return signals.where(
        (F.col("total_mentions_sub") >= min_mentions)
        & (F.round("total_sentiment_sub", SCORE_DIGITS) > 0)
    )


def score_order():
    """Best first: the score rounded to 9 places descending, then ticker ascending."""
    return [F.round("monthly_mention_sentiment_score", SCORE_DIGITS).desc(), F.col("ticker").asc()]


def signal_scores(eligible: DataFrame) -> DataFrame:
    """Score = mentions x mean sentiment, with its distinct rank in the month."""
    scored = eligible.withColumn("monthly_mention_sentiment_score", F.col("mentions") * F.col("sentiment"))
    w = Window.partitionBy(*PORTFOLIO_MONTH).orderBy(*score_order())
    return scored.select(
        *SIGNAL_KEY,
        F.col("monthly_mention_sentiment_score").alias("score"),
        F.row_number().over(w).alias("rank"),
    )


def top_picks(eligible: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-scored tickers per portfolio month, exactly ``k`` when available.

    Ties are broken by ticker, never by keeping extra rows; negative and zero
    scores are picked when too few positive ones exist. The rank filter on
    ``row_number`` lets Spark cut each window group early.
    """
    scored = eligible.withColumn("monthly_mention_sentiment_score", F.col("mentions") * F.col("sentiment"))
    w = Window.partitionBy(*PORTFOLIO_MONTH).orderBy(*score_order())
    return (
        scored.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .drop("_rank")
        .withColumnsRenamed({"mentions": "monthly_mentions", "sentiment": "monthly_sentiment"})
        .select(*PICK_COLUMNS)
    )
