"""Questions about the signals: do scorers agree, does attention lead price, what does trading cost, who is talking, and who is right."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import safe_divide
from tickertone.functions.text import CASHTAG_PATTERN, ticker_candidates

#: Author name the forum puts on removed accounts.
DELETED_AUTHOR = "[deleted]"


def weighted_correlation(x: Column, y: Column, weight: Column) -> Column:
    """Pearson correlation of two scores as an aggregate, each row counting ``weight`` times.

    Null where a score is the same on all rows, which also covers a single one.
    """
    n = F.sum(weight)
    spread = lambda a, b: n * F.sum(weight * a * b) - F.sum(weight * a) * F.sum(weight * b)
    found = safe_divide(spread(x, y), F.sqrt(F.greatest(spread(x, x) * spread(y, y), F.lit(0.0))))
    varied = (F.min(x) != F.max(x)) & (F.min(y) != F.max(y))
    return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))


def scorer_correlation(records: DataFrame) -> DataFrame:
    """Per community and month, how closely three scorers agree on comments that mention tickers.

    ``records`` has ``copies`` and the scores ``sentiment``, ``compound`` and ``polarity``.
    """
    pairs = {"dictionary_valence": ("sentiment", "compound"), "dictionary_polarity": ("sentiment", "polarity"), "valence_polarity": ("compound", "polarity")}
    return records.groupBy("subreddit", "year", "month").agg(
        F.sum("copies").alias("comments"),
        *(weighted_correlation(F.col(a), F.col(b), F.col("copies")).alias(name) for name, (a, b) in pairs.items()),
    )


def daily_attention(mentions: DataFrame, prices: DataFrame, first: str, last: str) -> DataFrame:
    """Daily mentions of each ticker beside its return that day and on the next day with a close.

    ``mentions`` has one row for each ``ticker`` and ``day`` with their number. A ticker mentioned
    from ``first`` to ``last`` has a row for each day between on which it is mentioned or has a
    close above 0; returns may use closes outside.
    """
    within = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    mentions = mentions.where(within)
    series = Window.partitionBy("ticker").orderBy("day")
    returns = prices.where("close > 0").select("ticker", F.col("trade_date").alias("day"), "close").select(
        "ticker", "day", F.struct((safe_divide(F.col("close"), F.lag("close").over(series)) - 1).alias("earned")).alias("traded")
    )
    days = mentions.join(returns, ["ticker", "day"], "full").join(mentions.select("ticker").distinct(), "ticker", "left_semi")
    later = F.first("traded", ignorenulls=True).over(series.rowsBetween(1, Window.unboundedFollowing))
    return days.withColumn("next", later).where(within).select(
        "ticker", "day", F.coalesce("mentions", F.lit(0)).alias("mentions"),
        F.col("traded.earned").alias("daily_return"), F.col("next.earned").alias("next_return"),
    )


def turnover_cost(holdings: DataFrame, capital: DataFrame, keys: Sequence[str], cost: float, start: float) -> DataFrame:
    """Share of each portfolio traded at every rebalancing, and its returns when trading costs ``cost`` a unit of value.

    A month is compared with the portfolio's month before it in ``capital``, the first with cash.
    Price moves inside a month don't change the weights; the last month is not sold.
    """
    keys = list(keys)
    in_time = Window.partitionBy(*keys).orderBy("holding_month")
    months = capital.select(*keys, "holding_month", "growth", F.lead("holding_month").over(in_time).alias("next_month"))
    held = holdings.join(months, [*keys, "holding_month"]).where("position_weight IS NOT NULL")
    bought = held.select(*keys, "holding_month", "ticker", F.col("position_weight").alias("change"))
    sold = held.where("next_month IS NOT NULL").select(*keys, F.col("next_month").alias("holding_month"), "ticker", (-F.col("position_weight")).alias("change"))
    changes = bought.unionByName(sold).groupBy(*keys, "holding_month", "ticker").agg(F.abs(F.sum("change")).alias("change"))
    turnover = changes.groupBy(*keys, "holding_month").agg(F.sum("change").alias("turnover"))
    kept = (1 - F.lit(cost) * F.col("turnover")) * F.col("growth")
    return months.join(turnover, [*keys, "holding_month"], "left").withColumn("turnover", F.coalesce("turnover", F.lit(0.0))).select(
        *keys, "holding_month", "turnover", (F.col("growth") - 1).alias("gross_return"), (kept - 1).alias("net_return"),
        (F.lit(start) * F.product(kept).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("net_capital"),
    )


def author_concentration(mentions: DataFrame) -> DataFrame:
    """How far a ticker's monthly mentions in a community rest on one author.

    ``mentions`` has one row for each comment row and ticker, with its author. Removed and
    missing authors are counted apart. Equal authors are ordered by name. Counts are added up
    for each author first, so one who writes a third of all comments is no burden.
    """
    key = ["subreddit", "year", "month", "ticker"]
    known = F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR)
    counts = mentions.groupBy(*key, F.when(known, F.col("author")).alias("author")).agg(F.count("*").alias("n"))
    named = F.col("author").isNotNull()
    top = F.min(F.when(named, F.struct((-F.col("n")).alias("n"), "author")))
    return counts.groupBy(*key).agg(
        F.sum("n").alias("mentions"), F.coalesce(F.sum(F.when(~named, F.col("n"))), F.lit(0)).alias("unknown_mentions"),
        F.count("author").alias("authors"), top.alias("top"),
    ).select(
        *key, "mentions", "unknown_mentions", "authors", F.col("top.author").alias("top_author"),
        F.coalesce(-F.col("top.n") / F.col("mentions"), F.lit(0.0)).alias("top_share"),
    )


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Return of each ticker within each calendar month: its last close there over its first."""
    closes = prices.where("close > 0").groupBy("ticker", F.trunc("trade_date", "month").alias("calendar_month"))
    return closes.agg((F.max_by("close", "trade_date") / F.min_by("close", "trade_date") - 1).alias("earned"))


def signal_decay(picks: DataFrame, prices: DataFrame, funds: Sequence[str], ages: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """Mean return of each month's picks in that month and in later ones, beside those of ``funds``.

    ``picks`` has ``subreddit``, ``year``, ``month`` and ``ticker``. Age 0 is hindsight: the picks
    are only known when that month is over.
    """
    returns = monthly_returns(prices)
    aged = picks.withColumn("age", F.explode(F.array(*map(F.lit, ages)))).withColumn(
        "calendar_month", F.add_months(F.make_date("year", "month", F.lit(1)), F.col("age")))
    means = aged.join(returns, ["ticker", "calendar_month"], "left").groupBy("subreddit", "year", "month", "age", "calendar_month").agg(
        F.count("earned").alias("priced_picks"), F.avg("earned").alias("mean_return"))
    names = [f"{fund.lower()}_return" for fund in funds]
    beside = returns.where(F.col("ticker").isin(list(funds))).groupBy("calendar_month").agg(
        *(F.max(F.when(F.col("ticker") == fund, F.col("earned"))).alias(name) for fund, name in zip(funds, names)))
    return means.join(beside, "calendar_month", "left").select("subreddit", "year", "month", "age", "priced_picks", "mean_return", *names)


def author_track_record(mentions: DataFrame, prices: DataFrame, market: str = "SPY") -> DataFrame:
    """How each author's praise and criticism of tickers fared in the next month, against the market.

    ``mentions`` has one row for each comment row and ticker with ``author``, ``year``, ``month`` and
    ``sentiment``. All that an author says about a ticker in a month is one tip, so repeating it adds
    none; a balance of 0 is no tip. Authors that are missing or removed are left out.
    """
    balance = F.round(F.sum("sentiment"), 9)
    tips = mentions.where(F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR)).groupBy("author", "ticker", "year", "month").agg(
        F.signum(balance).alias("side")).where("side != 0").withColumn("calendar_month", F.add_months(F.make_date("year", "month", F.lit(1)), 1))
    returns = monthly_returns(prices)
    beside = returns.where(F.col("ticker") == market).select("calendar_month", F.col("earned").alias("market"))
    gain = F.col("side") * (F.col("earned") - F.col("market"))
    return tips.join(returns, ["ticker", "calendar_month"], "left").join(beside, "calendar_month", "left").groupBy("author").agg(
        F.count("*").alias("tips"), F.count(gain).alias("priced_tips"), F.count_if(gain > 0).alias("hits"), F.avg(gain).alias("mean_gain"))


def co_mentions(records: DataFrame) -> DataFrame:
    """Pairs of tickers named in the same comments, and how far their mentions overlap.

    ``records`` has the sorted distinct ``tickers`` of each record and its ``copies``. Comments that
    name the same tickers are added up first, so the pairs of a common set are made once.
    """
    sets = records.where(F.size("tickers") > 0).groupBy("tickers").agg(F.sum("copies").alias("n"))
    single = sets.select(F.explode("tickers").alias("ticker"), "n").groupBy("ticker").agg(F.sum("n").alias("mentions"))
    tickers = F.col("tickers")
    pairs = F.flatten(F.transform(tickers, lambda a, i: F.transform(
        F.slice(tickers, i + 2, F.size(tickers)), lambda b: F.struct(a.alias("ticker_a"), b.alias("ticker_b")))))
    together = sets.where(F.size("tickers") > 1).select(F.explode(pairs).alias("pair"), "n").groupBy("pair.ticker_a", "pair.ticker_b").agg(F.sum("n").alias("together"))
    for side in "ab":
        together = together.join(single.select(F.col("ticker").alias(f"ticker_{side}"), F.col("mentions").alias(f"mentions_{side}")), f"ticker_{side}")
    either = F.col("mentions_a") + F.col("mentions_b") - F.col("together")
    return together.select("ticker_a", "ticker_b", "together", "mentions_a", "mentions_b", (F.col("together") / either).alias("overlap"))


def exclusion_review(clean: DataFrame, listed: DataFrame, exclusions: Sequence[str]) -> DataFrame:
    """How often each listed symbol stands in comments, and how often with a '$' before it.

    A symbol that is rarely a cashtag is probably an ordinary word. ``listed`` has every ``symbol``,
    excluded or not. Counts are added up for each candidate before the symbols are looked up.
    """
    cashtags = F.regexp_extract_all("body", F.lit(CASHTAG_PATTERN), 1)
    found = clean.select(F.explode(F.array_distinct(ticker_candidates(F.col("body")))).alias("symbol"), cashtags.alias("cashtags"))
    counts = found.groupBy("symbol").agg(F.count("*").alias("mentions"), F.count_if(F.array_contains("cashtags", F.col("symbol"))).alias("cashtag_mentions"))
    return counts.join(listed, "symbol").select(
        "symbol", "mentions", "cashtag_mentions", (F.col("cashtag_mentions") / F.col("mentions")).alias("cashtag_share"),
        F.col("symbol").isin(list(exclusions)).alias("excluded"))


def walk_forward(capital: DataFrame, setting: str, keys: Sequence[str], start: float, first: float) -> DataFrame:
    """Trade each month with the setting whose capital was greatest at the end of the month before.

    ``capital`` has ``growth`` and ``end_capital`` of every setting, portfolio and ``holding_month``.
    ``first`` is traded until any setting has a capital; of equals, to 6 places, the smallest wins.
    ``hindsight_capital`` is the greatest capital that one setting alone had reached.
    """
    keys = list(keys)
    in_time = Window.partitionBy(*keys).orderBy("holding_month")
    best = F.min(F.when(F.col("end_capital").isNotNull(), F.struct((-F.round("end_capital", 6)).alias("order"), F.col(setting))))
    months = capital.groupBy(*keys, "holding_month").agg(best[setting].alias("best"), F.max("end_capital").alias("hindsight_capital"))
    chosen = months.select(*keys, "holding_month", "hindsight_capital", F.coalesce(F.lag("best").over(in_time), F.lit(first)).alias(setting))
    grown = F.product("growth").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return chosen.join(capital.select(*keys, "holding_month", setting, "growth"), [*keys, "holding_month", setting]).select(
        *keys, "holding_month", setting, "growth", (F.lit(start) * grown).alias("end_capital"), "hindsight_capital")
