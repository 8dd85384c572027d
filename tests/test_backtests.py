"""Back-tests of several scorers, look-ahead and risk, against plain Python over the same weights and prices."""

import datetime as dt
import statistics

import pytest

from tickertone.operators import signals as S
from tickertone.operators import valuation as V
from tickertone.plans import stored
from tickertone.plans import valuation_jobs as J
from tickertone.plans.common import prices


def valued_by_hand(weights, closes):
    """Daily values of one portfolio: {month number: {ticker: weight}} and {ticker: {date: close}}."""
    months = sorted(weights)
    at = lambda m: dt.date(m // 12, m % 12 + 1, 1)
    days = sorted({d for m in weights.values() for t in m for d in closes.get(t, {}) if at(months[0]) <= d < at(months[-1] + 2)})
    capital, values, by_month = V.CAPITAL, {}, {}
    for k, signal in enumerate(months):
        held = months[k + 1] if k + 1 < len(months) else signal + 1
        inside = [d for d in days if at(held) <= d < at(held + 1)]
        priced = {t: w for t, w in weights[signal].items() if any(d in closes.get(t, {}) for d in days)}
        for day in inside:
            parts = [w / sum(priced.values()) * closes[t][day] / closes[t][inside[0]] for t, w in priced.items() if day in closes[t] and closes[t].get(inside[0])]
            values[day] = capital * sum(parts)
        if inside:
            by_month[at(held)] = (values[inside[-1]] / capital, values[inside[-1]])
            capital = values[inside[-1]]
    return values, by_month


@pytest.fixture(scope="module")
def closes(spark, sf001):
    found = {}
    for r in V.clean_prices(prices(spark, sf001)).collect():
        found.setdefault(r.ticker, {})[r.trade_date] = r.close
    return found


def portfolios(weights):
    found = {}
    for r in weights.collect():
        found.setdefault((r.model, r.subreddit), {}).setdefault(r.year * 12 + r.month - 1, {})[r.ticker] = r.weight
    return found


def test_three_models_returns_equal_a_plain_loop(spark, sf001, closes):
    held = portfolios(stored.weights_of(stored.three_model_signals(spark, sf001)))
    values = {key: valued_by_hand(w, closes)[0] for key, w in held.items()}
    rows = J.three_model_backtest_job(spark, sf001).collect()
    assert len(rows) == 24 and {r.model for r in rows} == {"LM", "VADER", "TextBlob"}
    for r in rows:
        days = sorted({d for (m, _), v in values.items() if m == r.model for d in v})
        own = values[r.model, r.series]
        grown = own[max(own)] / own[days[0]] - 1 if own.get(days[0]) else None
        fund = [closes[r.benchmark][d] for d in days if d in closes[r.benchmark]]
        market = fund[-1] / fund[0] - 1 if days[0] in closes[r.benchmark] else None
        assert (r.series_return, r.benchmark_return) == (pytest.approx(grown), pytest.approx(market))
        assert r.excess == (None if None in (grown, market) else pytest.approx(grown - market))
    summary = {(r.series, r.benchmark): tuple(r[3:]) for r in J.return_summary_job(spark, sf001).collect()}
    assert summary == {(r.series, r.benchmark): pytest.approx(tuple(r[3:])) for r in rows if r.model == "LM"}


def test_stored_signals_are_read_until_an_input_changes(spark, sf0001, tmp_path, monkeypatch):
    names = ("forum_comments", "symbol_listings", "tone_words", "daily_prices")
    for name in names:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    first = sorted(stored.dictionary_signals(spark, str(tmp_path)).collect())
    with monkeypatch.context() as patched:
        patched.setattr(stored.common, "dictionary_signals", lambda *_: pytest.fail("the comments were read again"))
        assert sorted(stored.dictionary_signals(spark, str(tmp_path)).collect()) == first
        assert J.return_summary_job(spark, str(tmp_path)).count() == 8
    spark.read.parquet(f"{sf0001}/forum_comments.parquet").write.mode("append").parquet(f"{tmp_path}/forum_comments.parquet")
    again = {tuple(r[:5]): r.mentions for r in stored.dictionary_signals(spark, str(tmp_path)).collect()}
    assert again == {tuple(r[:5]): 2 * r.mentions for r in first}


def test_known_totals_only_count_the_past(spark, sf001, closes):
    rows = stored.dictionary_signals(spark, sf001).collect()
    known = {}
    for r in rows:
        past = [x for x in rows if (x.subreddit, x.ticker) == (r.subreddit, r.ticker) and (x.year, x.month) <= (r.year, r.month)]
        known[r.subreddit, r.month, r.ticker] = (sum(x.mentions for x in past), pytest.approx(sum(x.mentions * x.sentiment for x in past), abs=1e-9))
    found = S.totals_so_far(stored.dictionary_signals(spark, sf001)).collect()
    assert {(r.subreddit, r.month, r.ticker): (r.total_mentions_sub, r.total_sentiment_sub) for r in found} == known

    report = {(r.subreddit, r.holding_month): r for r in J.lookahead_bias_report_job(spark, sf001).collect()}
    runs = {"full": stored.dictionary_signals(spark, sf001), "known": S.totals_so_far(stored.dictionary_signals(spark, sf001))}
    seen = set()
    for run, signals in runs.items():
        for (_, community), weights in portfolios(stored.weights_of(signals)).items():
            for month, (growth, capital) in valued_by_hand(weights, closes)[1].items():
                row = report[community, month]
                assert (row[f"{run}_growth"], row[f"{run}_capital"]) == (pytest.approx(growth), pytest.approx(capital))
                seen.add((run, community, month))
    assert len(seen) == sum((r.full_growth is not None) + (r.known_growth is not None) for r in report.values())


def test_risk_equals_the_textbook_formulas(spark, sf001):
    curves = {}
    for r in J.dictionary_portfolio_curves_job(spark, sf001).orderBy("date").collect():
        curves.setdefault(r.series, []).append(r.value)
    returns = {s: [b / a - 1 if a and b is not None else None for a, b in zip(v, v[1:])] for s, v in curves.items()}
    rows = J.portfolio_risk_report_job(spark, sf001).collect()
    assert len(rows) == 8
    for r in rows:
        both = [(x, y) for x, y in zip(returns[r.series], returns[r.benchmark]) if x is not None and y is not None]
        x, y = zip(*both)
        assert r.days == len(both) > 2
        assert r.volatility == pytest.approx(statistics.stdev(x)) and r.benchmark_volatility == pytest.approx(statistics.stdev(y))
        assert r.beta == pytest.approx(statistics.covariance(x, y) / statistics.variance(y))
        assert r.correlation == pytest.approx(statistics.correlation(x, y))


def test_risk_without_movement_or_days_has_no_figures(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("LM", "stocks", day(1), 1.0), ("LM", "stocks", day(2), 2.0), ("LM", "stocks", day(3), 0.0), ("LM", "stocks", day(4), 3.0)]
    rows += [("LM", "SPY", day(n), 5.0) for n in (1, 2, 3, 4)] + [("LM", "QQQ", day(n), v) for n, v in ((1, 1.0), (2, None), (3, 2.0), (4, 3.0))]
    curve = spark.createDataFrame(rows, "model string, series string, date date, value double")
    found = {r.benchmark: r for r in V.risk_report(curve).collect()}
    assert found["SPY"].days == 2 and found["SPY"].benchmark_volatility == 0 and found["SPY"].beta is None and found["SPY"].correlation is None
    assert found["QQQ"].days == 0 and found["QQQ"].volatility is None and found["QQQ"].beta is None


def test_a_close_of_zero_loses_the_holding_instead_of_failing(spark):
    weights = spark.createDataFrame([("s", 2024, 1, "A", 0.5), ("s", 2024, 1, "B", 0.5)], "subreddit string, year int, month int, ticker string, weight double")
    days = [dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    closes = spark.createDataFrame([("A", days[0], 0.0), ("A", days[1], 4.0), ("B", days[0], 2.0), ("B", days[1], 3.0)], "ticker string, trade_date date, close double")
    for missing in ("skip", "renormalize"):
        tables = V.value_portfolios(weights, closes, missing=missing)
        assert [r.value for r in tables["values"].orderBy("date").collect()] == [5000.0, 7500.0]
        shares = V.position_shares(tables["holdings"], tables["capital"]).collect()
        assert {r.ticker: r.shares for r in shares} == {"A": None, "B": 2500.0}
