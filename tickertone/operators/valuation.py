"""Back-test of monthly rebalanced portfolios on daily closes.

A portfolio is identified by ``keys`` (by default the community; add ``model``
or ``alpha`` to value many portfolios in one plan). The month-by-month
simulation has a closed form, so it is expressed with joins, aggregates and
windows instead of a loop. For holding month m with first trading day d0:

    g(m, d)    = sum_i w_i * close_i(d) / close_i(d0)     (missing terms skipped)
    capital(m) = capital0 * prod over earlier months k of g(k, last day of k)
    value(m, d) = capital(m) * g(m, d)

The move from one month's last close to the next month's first close is not
earned (each month restarts from its own entry prices), a holding without a
close on d0, or with a close of 0, loses its share of the capital, and a month without trading days
passes the capital on unchanged. All tables here are small (picks and the
prices of held tickers), and every window is partitioned by the portfolio key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import safe_divide, usable

#: Funds every portfolio is compared with.
BENCHMARKS = ("SPY", "QQQ", "SMH", "XLK")
CAPITAL = 10_000.0
DEFAULT_KEYS = ("subreddit",)


def clean_prices(daily_prices: DataFrame) -> DataFrame:
    """One close per (ticker, trade_date), repeats removed, null and NaN closes dropped."""
    return (
        daily_prices.where(usable(F.col("close")))
        .select("ticker", "trade_date", "close")
        .dropDuplicates(["ticker", "trade_date"])
    )


def price_gaps(daily_prices: DataFrame) -> DataFrame:
    """Per ticker: first and last priced day, priced days, and market days missing between.

    Market days are all distinct trade dates in the table. A ticker's missing
    days are market days between its first and last priced day without a
    usable close.
    """
    priced = daily_prices.where(usable(F.col("close"))).select("ticker", "trade_date").distinct()
    span = (
        daily_prices.select("ticker").distinct()
        .join(priced.groupBy("ticker").agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count(F.lit(1)).alias("priced_days"),
        ), "ticker", "left")
    )
    market = daily_prices.select(F.col("trade_date").alias("market_day")).distinct()
    # A range join of each ticker's span to the market calendar: the calendar is
    # one row per trading day (a few hundred a year), joined on a month bucket.
    span_months = span.where(F.col("first_date").isNotNull()).withColumn(
        "bucket", F.explode(F.sequence(F.trunc("first_date", "month"), F.trunc("last_date", "month"), F.expr("INTERVAL 1 MONTH")))
    )
    market_b = market.withColumn("bucket", F.trunc("market_day", "month"))
    days_in_span = (
        span_months.join(market_b, "bucket")
        .where(F.col("market_day").between(F.col("first_date"), F.col("last_date")))
        .groupBy("ticker").agg(F.count(F.lit(1)).alias("span_days"))
    )
    return (
        span.join(days_in_span, "ticker", "left")
        .select(
            "ticker", "first_date", "last_date",
            F.coalesce("priced_days", F.lit(0)).cast("long").alias("priced_days"),
            F.coalesce(F.col("span_days") - F.col("priced_days"), F.lit(0)).cast("long").alias("missing_days"),
        )
    )


def _signal_date() -> F.Column:
    return F.make_date(F.col("year"), F.col("month"), F.lit(1))


def holding_schedule(weights: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, lag: str = "next_signal") -> DataFrame:
    """Which signal month's weights are held in which calendar month, and normalised weights.

    ``lag='next_signal'``: weights are held during the next signal month present
    for the portfolio (a missing month is skipped, not held); the last signal
    month's weights during the calendar month after it. ``lag='calendar'``:
    always the calendar month after the signal month. ``norm_weight`` is the
    weight over the month's weight sum, null if that sum is 0.
    """
    keys = list(keys)
    months = weights.select(*keys, "year", "month").distinct().withColumn("_signal", _signal_date())
    if lag == "next_signal":
        w = Window.partitionBy(*keys).orderBy("_signal")
        holding = F.coalesce(F.lead("_signal").over(w), F.add_months("_signal", 1))
    elif lag == "calendar":
        holding = F.add_months("_signal", 1)
    else:
        raise ValueError(f"unknown lag {lag!r}")
    schedule = months.withColumn("holding_month", holding).drop("_signal")
    month_total = F.sum("weight").over(Window.partitionBy(*keys, "year", "month"))
    return (
        weights.join(schedule, [*keys, "year", "month"])
        .select(
            *keys,
            F.col("year").alias("signal_year"),
            F.col("month").alias("signal_month"),
            "holding_month",
            "ticker",
            safe_divide(F.col("weight"), month_total).alias("norm_weight"),
        )
    )


def held_price_window(weights: DataFrame, prices: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Closes of every ticker a portfolio ever holds, over its valuation range.

    The range runs from the first day of the first signal month to, but
    excluding, the first day of the second month after the last signal month.
    ``prices`` is a clean price table (``clean_prices``).
    """
    keys = list(keys)
    ranges = weights.groupBy(*keys).agg(
        F.min(_signal_date()).alias("_start"),
        F.add_months(F.max(_signal_date()), 2).alias("_end"),
    )
    tickers = weights.select(*keys, F.upper("ticker").alias("ticker")).distinct()
    return (
        tickers.join(ranges, keys)
        .join(prices, "ticker")
        .where((F.col("trade_date") >= F.col("_start")) & (F.col("trade_date") < F.col("_end")))
        .select(*keys, "ticker", "trade_date", "close")
    )


def trading_days(window: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """A portfolio's trading days: dates on which any ticker it holds has a close."""
    keys = list(keys)
    return window.select(*keys, "trade_date").distinct().withColumn("holding_month", F.trunc("trade_date", "month"))


def priced_holdings(schedule: DataFrame, window: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Held tickers that have prices, weights renormalised over them, and entry prices.

    A holding is priced when its ticker has any close in the portfolio's price
    window. ``entry_date`` is the portfolio's first trading day in the holding
    month (null if none); ``entry_close`` the ticker's close that day, null when
    it has none (that holding's capital is then lost).
    """
    keys = list(keys)
    priced_tickers = window.select(*keys, "ticker").distinct()
    priced = schedule.join(priced_tickers, [*keys, "ticker"], "left_semi")
    share = F.sum("norm_weight").over(Window.partitionBy(*keys, "holding_month"))
    entries = trading_days(window, keys).groupBy(*keys, "holding_month").agg(F.min("trade_date").alias("entry_date"))
    entry_close = window.select(*keys, "ticker", F.col("trade_date").alias("entry_date"), F.col("close").alias("entry_close"))
    return (
        priced.withColumn("position_weight", safe_divide(F.col("norm_weight"), share))
        .join(entries, [*keys, "holding_month"], "left")
        .join(entry_close, [*keys, "ticker", "entry_date"], "left")
        .select(*keys, "holding_month", "ticker", "position_weight", "entry_date", "entry_close")
    )


def _daily_growth(schedule: DataFrame, window: DataFrame, keys: list[str], missing: str) -> DataFrame:
    """g(m, d) for every trading day d inside a holding month m of each portfolio."""
    holdings = priced_holdings(schedule, window, keys)
    held_months = schedule.select(*keys, "holding_month").distinct()
    days = trading_days(window, keys).join(held_months, [*keys, "holding_month"], "left_semi")
    closes = window.withColumn("holding_month", F.trunc("trade_date", "month"))

    if missing == "skip":
        terms = (
            holdings.join(closes, [*keys, "ticker", "holding_month"])
            .select(*keys, "trade_date",
                    safe_divide(F.col("position_weight") * F.col("close"), F.col("entry_close")).alias("term"))
        )
        sums = terms.groupBy(*keys, "trade_date").agg(F.sum("term").alias("g"))
        return days.join(sums, [*keys, "trade_date"], "left").select(
            *keys, "holding_month", "trade_date", F.coalesce("g", F.lit(0.0)).alias("g")
        )
    if missing == "renormalize":
        kept = holdings.where(F.col("entry_close").isNotNull())
        kept = kept.withColumn(
            "position_weight",
            safe_divide(F.col("position_weight"), F.sum("position_weight").over(Window.partitionBy(*keys, "holding_month"))),
        )
        grid = kept.join(days, [*keys, "holding_month"]).join(
            closes.select(*keys, "ticker", "trade_date", "close"), [*keys, "ticker", "trade_date"], "left"
        )
        carried = F.last("close", ignorenulls=True).over(
            Window.partitionBy(*keys, "holding_month", "ticker").orderBy("trade_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        terms = grid.select(*keys, "holding_month", "trade_date",
                            safe_divide(F.col("position_weight") * carried, F.col("entry_close")).alias("term"))
        sums = terms.groupBy(*keys, "holding_month", "trade_date").agg(F.sum("term").alias("g"), F.count(F.lit(1)).alias("n"))
        return days.join(sums, [*keys, "holding_month", "trade_date"], "left").select(
            *keys, "holding_month", "trade_date",
            F.when(F.coalesce("n", F.lit(0)) == 0, F.lit(1.0)).otherwise(F.coalesce("g", F.lit(0.0))).alias("g"),
        )
    raise ValueError(f"unknown missing-price rule {missing!r}")


def monthly_capital(daily_growth: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, capital: float = CAPITAL) -> DataFrame:
    """Start capital, growth on the last trading day, and end capital per holding month."""
    keys = list(keys)
    growth = daily_growth.groupBy(*keys, "holding_month").agg(F.max_by("g", "trade_date").alias("growth"))
    earlier = Window.partitionBy(*keys).orderBy("holding_month").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(float(capital)) * F.coalesce(F.product("growth").over(earlier), F.lit(1.0))
    return growth.select(
        *keys, "holding_month",
        start.alias("start_capital"),
        "growth",
    ).withColumn("end_capital", F.col("start_capital") * F.col("growth"))


def daily_values(daily_growth: DataFrame, capital_table: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """value(m, d) = start capital of m x g(m, d), one row per portfolio and trading day."""
    keys = list(keys)
    return daily_growth.join(capital_table.select(*keys, "holding_month", "start_capital"), [*keys, "holding_month"]).select(
        *keys, F.col("trade_date").alias("date"), "holding_month", (F.col("start_capital") * F.col("g")).alias("value")
    )


def value_portfolios(
    weights: DataFrame,
    prices: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    lag: str = "next_signal",
    missing: str = "skip",
    capital: float = CAPITAL,
) -> dict[str, DataFrame]:
    """Schedule, price window, priced holdings, growth, capital and daily values in one plan.

    ``weights`` has the portfolio ``keys`` and ``year, month, ticker, weight``;
    ``prices`` is a clean price table. Returns the intermediate tables by name.
    """
    keys = list(keys)
    schedule = holding_schedule(weights, keys, lag)
    window = held_price_window(weights, prices, keys)
    growth = _daily_growth(schedule, window, keys, missing)
    capital_table = monthly_capital(growth, keys, capital)
    return {
        "schedule": schedule,
        "window": window,
        "holdings": priced_holdings(schedule, window, keys),
        "growth": growth,
        "capital": capital_table,
        "values": daily_values(growth, capital_table, keys),
    }


def position_shares(holdings: DataFrame, capital_table: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Fractional shares bought of each priced holding at the start of its month."""
    keys = list(keys)
    return holdings.join(capital_table.select(*keys, "holding_month", "start_capital"), [*keys, "holding_month"], "left").select(
        *keys, "holding_month", "ticker",
        safe_divide(F.col("start_capital") * F.col("position_weight"), F.col("entry_close")).alias("shares"),
    )


# ------------------------------------------------------------- comparisons

def _require_group(group: Sequence[str]) -> list[str]:
    group = list(group)
    if not group:
        raise ValueError("give at least one grouping column, such as the model")
    return group


def _benchmark_array(benchmarks: Sequence[str]) -> F.Column:
    return F.array(*[F.lit(b) for b in benchmarks])


def curves(
    values: DataFrame,
    prices: DataFrame,
    series_key: str = "subreddit",
    group: Sequence[str] = ("model",),
    benchmarks: Sequence[str] = BENCHMARKS,
    portfolios: Sequence[str] = (),
) -> DataFrame:
    """Portfolio and benchmark values on the portfolios' aligned dates, rebased to 1.

    Aligned dates are the union of all portfolios' valuation dates within
    ``group`` (e.g. a model). Every series gets every aligned date: a portfolio
    its value, a benchmark its close, null where absent (no filling).
    ``growth`` is the value over the series' value on the earliest aligned
    date, null when either is null. A portfolio named in ``portfolios`` appears even
    if it has no value at all. Unlike the portfolios, benchmarks keep the
    move between months.
    """
    group = _require_group(group)
    dates = values.select(*group, "date").distinct()
    portfolio_series = values.select(*group, F.col(series_key).alias("series")).distinct()
    named = dates.select(*group).distinct().withColumn("series", F.explode(_benchmark_array([*benchmarks, *portfolios])))
    spine = portfolio_series.unionByName(named).distinct().join(dates, group)
    bench_values = (
        prices.where(F.col("ticker").isin(list(benchmarks)))
        .select(F.col("ticker").alias("series"), F.col("trade_date").alias("date"), F.col("close").alias("value"))
    )
    # Benchmark closes apply to every group; portfolio values are per group.
    port_values = values.select(*group, F.col(series_key).alias("series"), "date", "value")
    joined = spine.join(port_values, [*group, "series", "date"], "left").withColumnRenamed("value", "_pv").join(
        bench_values, ["series", "date"], "left"
    )
    value = F.coalesce(F.col("_pv"), F.col("value"))
    first = F.first(F.col("_value")).over(Window.partitionBy(*group, "series").orderBy("date"))
    return (
        joined.select(*group, "series", "date", value.alias("_value"))
        .withColumn("growth", safe_divide(F.col("_value"), first))
        .withColumnRenamed("_value", "value")
    )


def total_returns(curve: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Growth on each series' latest date with a growth, minus 1 (null if none)."""
    group = list(group)
    return curve.groupBy(*group, "series").agg(
        (F.max_by(F.col("growth"), F.when(F.col("growth").isNotNull(), F.col("date"))) - F.lit(1.0)).alias("total_return")
    )


def return_summary(curve: DataFrame, portfolios: Sequence[str], group: Sequence[str] = ("model",), benchmarks: Sequence[str] = BENCHMARKS) -> DataFrame:
    """Each portfolio's total return beside each benchmark's, and the excess.

    Benchmarks are pivoted into columns and joined on ``group`` (e.g. the
    model), then unpivoted again: no cross join of the two return tables.
    """
    group = _require_group(group)
    returns = total_returns(curve, group)
    bench_wide = returns.where(F.col("series").isin(list(benchmarks)))
    bench_wide = bench_wide.groupBy(*group).pivot("series", list(benchmarks)).agg(F.first("total_return"))
    ports = returns.where(F.col("series").isin(list(portfolios))).withColumnRenamed("total_return", "series_return")
    pairs = ports.join(bench_wide, group)
    pairs = pairs.withColumn("_bench", F.explode(F.array(*[
        F.struct(F.lit(b).alias("benchmark"), F.col(f"`{b}`").alias("benchmark_return")) for b in benchmarks
    ])))
    return pairs.select(
        *group, "series", F.col("_bench.benchmark").alias("benchmark"), "series_return",
        F.col("_bench.benchmark_return").alias("benchmark_return"),
    ).withColumn("excess", F.col("series_return") - F.col("benchmark_return"))


def max_drawdown(curve: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Largest fall from a running peak of growth, and the earliest date it is reached."""
    group = list(group)
    series = curve.select(*group, "series").distinct()
    valid = curve.where(F.col("growth").isNotNull())
    peak = F.max("growth").over(
        Window.partitionBy(*group, "series").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    falls = valid.withColumn("dd", F.lit(1.0) - safe_divide(F.col("growth"), peak))
    worst = falls.groupBy(*group, "series").agg(
        F.max("dd").alias("max_drawdown"),
        F.min_by("date", F.struct(-F.col("dd"), F.col("date"))).alias("_trough"),
    )
    return series.join(worst, [*group, "series"], "left").select(
        *group, "series", "max_drawdown",
        F.when(F.col("max_drawdown") > 0, F.col("_trough")).alias("trough_date"),
    )


def monthly_excess_returns(capital_table: DataFrame, growth: DataFrame, prices: DataFrame,
                           keys: Sequence[str] = DEFAULT_KEYS, benchmarks: Sequence[str] = BENCHMARKS) -> DataFrame:
    """Per portfolio, holding month and benchmark: both returns over the same trading days."""
    keys = list(keys)
    bounds = growth.groupBy(*keys, "holding_month").agg(
        F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last")
    )
    rows = (
        capital_table.join(bounds, [*keys, "holding_month"])
        .withColumn("benchmark", F.explode(_benchmark_array(benchmarks)))
    )
    bench = prices.where(F.col("ticker").isin(list(benchmarks))).select(
        F.col("ticker").alias("benchmark"), "trade_date", "close"
    )
    first = bench.select("benchmark", F.col("trade_date").alias("_first"), F.col("close").alias("_c0"))
    last = bench.select("benchmark", F.col("trade_date").alias("_last"), F.col("close").alias("_c1"))
    return (
        rows.join(first, ["benchmark", "_first"], "left").join(last, ["benchmark", "_last"], "left")
        .select(
            *keys, "holding_month", "benchmark",
            (F.col("growth") - F.lit(1.0)).alias("portfolio_return"),
            (safe_divide(F.col("_c1"), F.col("_c0")) - F.lit(1.0)).alias("benchmark_return"),
        )
        .withColumn("excess", F.col("portfolio_return") - F.col("benchmark_return"))
    )


def risk_report(curve: DataFrame, group: Sequence[str] = ("model",), benchmarks: Sequence[str] = BENCHMARKS) -> DataFrame:
    """Volatility of each portfolio and benchmark, and the portfolio's beta and correlation with it.

    A daily return is a value over the series' value on the aligned date before, minus 1. Each
    pair uses the ``days`` on which both have one. Volatility is the sample standard deviation,
    not annualised. With fewer than two days, or where a variance is 0, there is no figure.
    """
    group = _require_group(group)
    before = F.lag("value").over(Window.partitionBy(*group, "series").orderBy("date"))
    returns = curve.select(*group, "series", "date", (safe_divide(F.col("value"), before) - 1).alias("earned"))
    benchmark = F.col("series").isin(list(benchmarks))
    funds = returns.where(benchmark).withColumnsRenamed({"series": "benchmark", "earned": "fund"})
    pairs = returns.where(~benchmark).join(funds, [*group, "date"])
    both = F.col("earned").isNotNull() & F.col("fund").isNotNull()
    x, y = F.when(both, F.col("earned")), F.when(both, F.col("fund"))
    enough = F.col("days") > 1
    return (
        pairs.groupBy(*group, "series", "benchmark")
        .agg(F.count_if(both).alias("days"), F.stddev_samp(x).alias("_x"), F.stddev_samp(y).alias("_y"), F.covar_samp(x, y).alias("_xy"))
        .select(
            *group, "series", "benchmark", "days",
            F.when(enough, F.col("_x")).alias("volatility"),
            F.when(enough, F.col("_y")).alias("benchmark_volatility"),
            F.when(enough, safe_divide(F.col("_xy"), F.col("_y") * F.col("_y"))).alias("beta"),
            F.when(enough, safe_divide(F.col("_xy"), F.col("_x") * F.col("_y"))).alias("correlation"),
        )
    )
