"""Curve, share and sweep jobs against plain loops over the tables they start from."""

import math
from collections import defaultdict

import pytest

from tickertone.operators import valuation as V
from tickertone.plans import signal_jobs, valuation_jobs


@pytest.fixture(scope="module")
def closes(spark, sf0001):
    found = defaultdict(dict)
    for r in valuation_jobs.clean_prices_job(spark, sf0001).collect():
        found[r.ticker][r.trade_date] = r.close
    return found


@pytest.fixture(scope="module")
def valued_days(spark, sf0001):
    """Days on which each community's portfolio has a value, and those values."""
    found = defaultdict(dict)
    for r in valuation_jobs.portfolio_daily_values_job(spark, sf0001).collect():
        found[r.subreddit][r.date] = r.value
    return found


def test_benchmarks_start_at_one_and_keep_gaps(spark, sf0001, closes, valued_days):
    days = sorted({day for values in valued_days.values() for day in values})
    expected = {}
    for fund in V.BENCHMARKS:
        first = closes[fund].get(days[0])
        for day in days:
            close = closes[fund].get(day)
            expected[fund, day] = (close, None if None in (close, first) else pytest.approx(close / first))
    assert {(r.series, r.date): (r.value, r.growth) for r in valuation_jobs.benchmark_curves_job(spark, sf0001).collect()} == expected


def test_falls_are_measured_from_the_highest_point_before(spark, sf0001):
    curves = defaultdict(list)
    for r in valuation_jobs.dictionary_portfolio_curves_job(spark, sf0001).collect():
        curves[r.series].append((r.date, r.growth))
    found = {r.series: (r.max_drawdown, r.trough_date) for r in valuation_jobs.max_drawdown_job(spark, sf0001).collect()}
    assert found.keys() == curves.keys()
    for series, points in curves.items():
        known = sorted(p for p in points if p[1] is not None)
        if not known:
            assert found[series] == (None, None)
            continue
        top, worst, trough = -math.inf, 0.0, None
        for day, growth in known:
            top = max(top, growth)
            if 1 - growth / top > worst:
                worst, trough = 1 - growth / top, day
        assert found[series] == (pytest.approx(worst), trough)


def test_excess_is_over_the_same_trading_days(spark, sf0001, closes, valued_days):
    growth = {(r.subreddit, r.holding_month): r.growth for r in valuation_jobs.monthly_capital_job(spark, sf0001).collect()}
    expected = {}
    for community, values in valued_days.items():
        months = defaultdict(list)
        for day in values:
            months[day.replace(day=1)].append(day)
        for month, days in months.items():
            for fund in V.BENCHMARKS:
                first, last = closes[fund].get(min(days)), closes[fund].get(max(days))
                own = growth[community, month] - 1
                market = None if None in (first, last) else last / first - 1
                expected[community, month, fund] = (pytest.approx(own), market and pytest.approx(market), None if market is None else pytest.approx(own - market))
    found = valuation_jobs.monthly_excess_returns_job(spark, sf0001).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected) > 10


def test_shares_spend_the_capital(spark, sf0001):
    capital = {(r.subreddit, r.holding_month): r.start_capital for r in valuation_jobs.monthly_capital_job(spark, sf0001).collect()}
    expected = {}
    for r in valuation_jobs.priced_holdings_job(spark, sf0001).collect():
        bought = r.entry_close and capital[r.subreddit, r.holding_month] * r.position_weight / r.entry_close
        expected[r.subreddit, r.holding_month, r.ticker] = bought and pytest.approx(bought)
    assert {tuple(r)[:3]: r.shares for r in valuation_jobs.position_shares_job(spark, sf0001).collect()} == expected


def test_sweep_at_the_usual_setting_equals_the_portfolio(spark, sf0001, valued_days):
    found = valuation_jobs.smoothing_sweep_job(spark, sf0001).collect()
    assert len(found) == len(valuation_jobs.SMOOTHING) * len(valued_days)
    usual = {r.subreddit: r.total_return for r in found if r.alpha == 1.0}
    assert usual == pytest.approx({c: values[max(values)] / V.CAPITAL - 1 for c, values in valued_days.items()})


def test_weights_for_several_settings_follow_the_formula(spark, sf0001):
    scores = defaultdict(dict)
    for r in signal_jobs.dictionary_portfolio_weights_job(spark, sf0001).collect():
        scores[r.subreddit, r.year, r.month][r.ticker] = r.monthly_mention_sentiment_score
    months = defaultdict(dict)
    for r in signal_jobs.smoothed_weights_job(spark, sf0001).collect():
        months[r.alpha, r.subreddit, r.year, r.month][r.ticker] = r
    assert len(months) == 2 * len(scores)
    for (alpha, *month), rows in months.items():
        own = scores[tuple(month)]
        total = sum(own.values()) + alpha * len(own)
        assert {t: r.weight for t, r in rows.items()} == pytest.approx({t: (s + alpha) / total for t, s in own.items()}, abs=5.1e-6)
        assert sum(r.weight_pct for r in rows.values()) == pytest.approx(100)
