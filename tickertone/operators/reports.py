"""Reports over mentions, picks and weights: what the forum talks about and how the portfolios look."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import safe_divide


def busiest_tickers(mentions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-mentioned tickers per community, with their share of its mentions.

    ``mentions`` has ``subreddit, ticker`` and an optional ``weight`` (copies).
    """
    weight = F.col("weight") if "weight" in mentions.columns else F.lit(1)
    counts = mentions.groupBy("subreddit", "ticker").agg(F.sum(weight).cast("long").alias("mentions"))
    ranked = Window.partitionBy("subreddit").orderBy(F.col("mentions").desc(), F.col("ticker"))
    whole = Window.partitionBy("subreddit")
    return (
        counts.withColumn("rank", F.row_number().over(ranked))
        .withColumn("share", F.col("mentions") / F.sum("mentions").over(whole))
        .where(F.col("rank") <= top)
        .select("subreddit", "rank", "ticker", "mentions", "share")
    )


def distinct_tickers_held(weights: DataFrame) -> DataFrame:
    """Per model and community: picks made, distinct tickers held and signal months."""
    return weights.groupBy("model", "subreddit").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count_distinct("ticker").alias("distinct_tickers"),
        F.count_distinct("year", "month").alias("months"),
    )


def weight_concentration(weights: DataFrame, group: Sequence[str] = ("subreddit", "year", "month")) -> DataFrame:
    """Holdings, largest weight percent (and its ticker) and Herfindahl index per month."""
    group = list(group)
    total = F.sum("weight").over(Window.partitionBy(*group))
    shares = weights.withColumn("_share", safe_divide(F.col("weight"), total))
    return shares.groupBy(*group).agg(
        F.count(F.lit(1)).alias("holdings"),
        F.max("weight_pct").alias("max_weight_pct"),
        F.min_by("ticker", F.struct(-F.col("weight_pct"), F.col("ticker"))).alias("top_ticker"),
        F.sum(F.col("_share") * F.col("_share")).alias("hhi"),
        F.count_if(F.col("_share").isNull()).alias("_undefined"),
    ).withColumn("hhi", F.when(F.col("_undefined") == 0, F.col("hhi"))).drop("_undefined")


def pick_turnover(picks: DataFrame) -> DataFrame:
    """Per community and signal month after its first: picks, new picks and turnover.

    A pick is new when its ticker was not picked in the community's previous
    signal month (a missing month is skipped).
    """
    months = picks.select("subreddit", "year", "month").distinct()
    order = Window.partitionBy("subreddit").orderBy("year", "month")
    linked = months.select(
        "subreddit", "year", "month",
        F.lag("year").over(order).alias("prev_year"), F.lag("month").over(order).alias("prev_month"),
    ).where(F.col("prev_year").isNotNull())
    previous = picks.select(
        "subreddit", F.col("year").alias("prev_year"), F.col("month").alias("prev_month"), "ticker",
        F.lit(True).alias("_held_before"),
    )
    return (
        picks.select("subreddit", "year", "month", "ticker")
        .join(linked, ["subreddit", "year", "month"])
        .join(previous, ["subreddit", "prev_year", "prev_month", "ticker"], "left")
        .groupBy("subreddit", "year", "month")
        .agg(F.count(F.lit(1)).alias("picks"), F.count_if(F.col("_held_before").isNull()).alias("new_picks"))
        .withColumn("turnover", F.col("new_picks") / F.col("picks"))
    )


def community_pick_overlap(picks: DataFrame, first: str = "stocks", second: str = "wallstreetbets") -> DataFrame:
    """Per month: tickers both communities pick, their count, and the Jaccard similarity."""
    per_ticker = (
        picks.where(F.col("subreddit").isin(first, second))
        .groupBy("year", "month", "ticker")
        .agg(F.count_distinct("subreddit").alias("_communities"))
    )
    return per_ticker.groupBy("year", "month").agg(
        F.count_if(F.col("_communities") == 2).alias("shared"),
        F.count(F.lit(1)).alias("_either"),
        F.sort_array(F.collect_list(F.when(F.col("_communities") == 2, F.col("ticker")))).alias("shared_tickers"),
    ).select("year", "month", "shared", (F.col("shared") / F.col("_either")).alias("jaccard"), "shared_tickers")


def community_month_summary(records: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per community and month: clean rows, rows with tickers, mentions, distinct tickers, mean tone.

    ``records`` are scored dictionary records (``copies``, ``tickers``,
    ``sentiment``); ``mentions`` their (record, ticker) rows with ``weight``.
    """
    by_month = records.groupBy("subreddit", "year", "month").agg(
        F.sum("copies").cast("long").alias("comments"),
        F.sum(F.when(F.size("tickers") > 0, F.col("copies")).otherwise(0)).cast("long").alias("with_tickers"),
        F.sum(F.col("copies") * F.size("tickers")).cast("long").alias("mentions"),
        (F.sum(F.col("copies") * F.col("sentiment")) / F.sum("copies")).alias("mean_sentiment"),
    )
    distinct = mentions.groupBy("subreddit", "year", "month").agg(F.count_distinct("ticker").alias("distinct_tickers"))
    return by_month.join(distinct, ["subreddit", "year", "month"], "left").select(
        "subreddit", "year", "month", "comments", "with_tickers", "mentions",
        F.coalesce("distinct_tickers", F.lit(0)).cast("long").alias("distinct_tickers"), "mean_sentiment",
    )


def word_like_tickers(mentions: DataFrame, words: DataFrame) -> DataFrame:
    """Mentioned tickers that are also dictionary words, with their mention counts."""
    weight = F.col("weight") if "weight" in mentions.columns else F.lit(1)
    counts = mentions.groupBy("ticker").agg(F.sum(weight).cast("long").alias("mentions"))
    return counts.join(words.withColumnRenamed("word_key", "ticker"), "ticker").select(
        "ticker", "mentions", "is_positive", "is_negative"
    )


def model_pick_agreement(weights: DataFrame) -> DataFrame:
    """Per community and month, how far the scorers' picks and weights agree.

    For each pair of models: tickers both pick, their Jaccard similarity, and
    the overlap of their weight percentages (sum over tickers of the smaller
    of the two, 100 when identical).
    """
    month = ["subreddit", "year", "month"]
    models = weights.select(*month, "model").distinct()
    pairs = (
        models.withColumnRenamed("model", "model_a")
        .join(models.withColumnRenamed("model", "model_b"), month)
        .where(F.col("model_a") < F.col("model_b"))
    )
    side = lambda k: pairs.join(
        weights.select(*month, F.col("model").alias(f"model_{k}"), "ticker", F.col("weight_pct").alias(f"pct_{k}")), [*month, f"model_{k}"])
    key = [*month, "model_a", "model_b", "ticker"]
    both = side("a").select(*key, "pct_a").join(side("b").select(*key, "pct_b"), key, "full_outer")
    return both.groupBy("subreddit", "year", "month", "model_a", "model_b").agg(
        F.count_if(F.col("pct_a").isNotNull() & F.col("pct_b").isNotNull()).alias("shared"),
        F.count(F.lit(1)).alias("_either"),
        F.sum(F.least(F.coalesce("pct_a", F.lit(0.0)), F.coalesce("pct_b", F.lit(0.0)))).alias("weight_overlap_pct"),
    ).select(
        "subreddit", "year", "month", "model_a", "model_b", "shared",
        (F.col("shared") / F.col("_either")).alias("jaccard"), "weight_overlap_pct",
    )


def sampled_signal_error(full: DataFrame, sampled: DataFrame) -> DataFrame:
    """How far monthly signals on a sample stray from those on all clean comments.

    Both inputs are ``monthly_signals`` outputs. Per signal row of the full
    data: the sample's mentions scaled back by the realised sampling rate of
    its community and month, the relative error of that estimate, and the
    sentiment difference (null where the sample never saw the ticker).
    """
    key = ["model", "subreddit", "year", "month", "ticker"]
    rate = (
        full.groupBy("model", "subreddit", "year", "month").agg(F.sum("mentions").alias("_full_total"))
        .join(sampled.groupBy("model", "subreddit", "year", "month").agg(F.sum("mentions").alias("_sample_total")),
              ["model", "subreddit", "year", "month"], "left")
        .withColumn("sample_rate", safe_divide(F.col("_sample_total").cast("double"), F.col("_full_total").cast("double")))
    )
    s = sampled.select(*key, F.col("mentions").alias("sample_mentions"), F.col("sentiment").alias("sample_sentiment"))
    return (
        full.select(*key, "mentions", "sentiment")
        .join(s, key, "left")
        .join(rate.select("model", "subreddit", "year", "month", "sample_rate"), ["model", "subreddit", "year", "month"], "left")
        .withColumn("estimated_mentions", safe_divide(F.coalesce("sample_mentions", F.lit(0)).cast("double"), F.col("sample_rate")))
        .withColumn("mention_error", safe_divide(F.col("estimated_mentions") - F.col("mentions"), F.col("mentions").cast("double")))
        .withColumn("sentiment_error", F.col("sample_sentiment") - F.col("sentiment"))
    )
