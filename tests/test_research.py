"""Research reports against plain Python over the same comments, prices and holdings."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from tickertone.functions.timefn import epoch_micros_from_text
from tickertone.operators import research as R
from tickertone.operators import valuation as V
from tickertone.plans import common, model_jobs, research_jobs, valuation_jobs


@pytest.fixture(scope="module")
def commented(spark, sf0001):
    """Clean comment rows with their tickers."""
    records = common.dictionary_records(spark, sf0001).where("size(tickers) > 0").select("comment_id", "retrieved_on", "tickers")
    clean = common.clean_rows(spark, sf0001)
    return clean.join(records, ["comment_id", "retrieved_on"]).withColumn("at", epoch_micros_from_text(clean.created_utc)).collect()


def test_scorers_correlate_as_by_the_library_formula(spark, sf0001):
    scores = defaultdict(list)
    for r in model_jobs.three_model_records(spark, sf0001).collect():
        scores[r.subreddit, r.year, r.month] += [(r.sentiment, r.compound, r.polarity)] * r.copies
    found = research_jobs.sentiment_model_correlation_job(spark, sf0001).collect()
    assert len(found) == len(scores)
    for r in found:
        x, y, z = zip(*scores[r.subreddit, r.year, r.month])
        assert r.comments == len(x)
        for value, a, b in ((r.dictionary_valence, x, y), (r.dictionary_polarity, x, z), (r.valence_polarity, y, z)):
            assert value == (pytest.approx(statistics.correlation(a, b), abs=1e-9) if len(set(a)) > 1 and len(set(b)) > 1 else None)


def test_scores_that_never_change_have_no_correlation(spark):
    rows = [("s", 2024, 1, 3, 0.1, 0.5, 0.2), ("s", 2024, 1, 1, 0.1, 0.7, 0.4), ("t", 2024, 1, 5, 0.1, 0.2, 0.3)]
    records = spark.createDataFrame(rows, "subreddit string, year int, month int, copies long, sentiment double, compound double, polarity double")
    assert sorted(tuple(r)[3:] for r in R.scorer_correlation(records).collect()) == [(4, None, None, pytest.approx(1.0)), (5, None, None, None)]


def test_attention_and_returns_equal_a_plain_loop(spark, sf0001, commented):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    mentions, closes = Counter(), defaultdict(dict)
    for r in commented:
        day = r["at"] is not None and dt.date(1970, 1, 1) + dt.timedelta(days=r["at"] // 86_400_000_000)
        mentions.update((t, day) for t in r.tickers if day and first <= day <= last)
    for r in V.clean_prices(common.prices(spark, sf0001)).where("close > 0").collect():
        closes[r.ticker][r.trade_date] = r.close
    expected = {}
    for ticker in {t for t, _ in mentions}:
        traded = sorted(closes[ticker])
        earned = {d: closes[ticker][d] / closes[ticker][traded[i - 1]] - 1 if i else None for i, d in enumerate(traded)}
        for day in {d for t, d in mentions if t == ticker} | {d for d in traded if first <= d <= last}:
            after = earned.get(next((d for d in traded if d > day), None))
            approx = lambda v: None if v is None else pytest.approx(v, abs=1e-12)
            expected[ticker, day] = (mentions[ticker, day], approx(earned.get(day)), approx(after))
    found = research_jobs.ticker_daily_attention_job(spark, sf0001).collect()
    assert len(found) == len(expected) and {(r.ticker, r.day): tuple(r[2:]) for r in found} == expected


def test_turnover_and_costs_equal_a_plain_loop(spark, sf0001):
    weights, capital = defaultdict(dict), defaultdict(dict)
    for r in valuation_jobs.priced_holdings_job(spark, sf0001).collect():
        weights[r.subreddit, r.holding_month][r.ticker] = r.position_weight or 0
    for r in valuation_jobs.monthly_capital_job(spark, sf0001).collect():
        capital[r.subreddit][r.holding_month] = r
    for cost in (0.001, 0.0):
        found = {(r.subreddit, r.holding_month): r for r in research_jobs.portfolio_turnover_cost_job(spark, sf0001, cost).collect()}
        assert len(found) == sum(map(len, capital.values())) > 5
        for community, months in capital.items():
            before, money = {}, V.CAPITAL
            for month in sorted(months):
                now, r = weights[community, month], found[community, month]
                traded = sum(abs(now.get(t, 0) - before.get(t, 0)) for t in {*now, *before})
                earned = (1 - cost * traded) * months[month].growth - 1
                money *= 1 + earned
                assert tuple(r[2:]) == (pytest.approx(traded), pytest.approx(months[month].growth - 1), pytest.approx(earned), pytest.approx(money))
                assert cost or r.net_capital == pytest.approx(months[month].end_capital)
                before = now


def test_authors_behind_mentions_equal_a_plain_count(spark, sf0001, commented):
    counts = defaultdict(Counter)
    for r in commented:
        for ticker in r.tickers:
            counts[r.subreddit, r.year, r.month, ticker][None if r.author in (None, "[deleted]") else r.author] += 1
    expected = {}
    for key, authors in counts.items():
        unknown, total = authors.pop(None, 0), sum(authors.values())
        top = min(authors, key=lambda a: (-authors[a], a), default=None)
        expected[key] = (total + unknown, unknown, len(authors), top, pytest.approx(authors[top] / (total + unknown)) if top else 0)
    found = {tuple(r[:4]): tuple(r[4:]) for r in research_jobs.mention_author_concentration_job(spark, sf0001).collect()}
    assert found == expected and any(v[3] is None for v in expected.values()) is any(not v[2] for v in expected.values())
