"""Reports on how picks, tips and settings fared later, and the monthly releases."""

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset, assert_same_rows, duck_views
from tickertone.operators import research as R
from tickertone.operators import valuation as V
from tickertone.plans import common, reference_sql, release_jobs, research_jobs, valuation_jobs
from tickertone.streaming.tables import version_path


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_equal_their_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(research_jobs.signal_decay_job(spark, data), reference_sql.SIGNAL_DECAY_SQL, data)
    assert_same_rows(research_jobs.ticker_co_mentions_job(spark, data), reference_sql.TICKER_CO_MENTIONS_SQL, data)
    assert_same_rows(research_jobs.exclusion_review_job(spark, data), reference_sql.EXCLUSION_REVIEW_SQL, data)


def test_tips_equal_a_plain_loop(spark, sf001):
    clean = common.clean_rows(spark, sf001)
    records = common.dictionary_records(spark, sf001, clean).select("comment_id", "retrieved_on", "tickers", "sentiment")
    said, closes = defaultdict(float), defaultdict(dict)
    for r in clean.select("comment_id", "retrieved_on", "author", "year", "month").join(records, ["comment_id", "retrieved_on"]).collect():
        if r.author not in (None, "[deleted]"):
            for ticker in r.tickers:
                said[r.author, ticker, r.year, r.month] += r.sentiment
    for r in V.clean_prices(common.prices(spark, sf001)).where("close > 0").collect():
        closes[r.ticker, r.trade_date.year, r.trade_date.month][r.trade_date] = r.close
    expected = defaultdict(list)
    for (author, ticker, year, month), balance in said.items():
        if round(balance, 9) == 0:
            continue
        own, market = (closes.get((t, year, month + 1)) for t in (ticker, "SPY"))
        earned = lambda c: c[max(c)] / c[min(c)] - 1
        expected[author].append((1 if balance > 0 else -1) * (earned(own) - earned(market)) if own and market else None)
    found = research_jobs.author_track_record_job(spark, sf001).collect()
    assert len(found) == len(expected) > 100
    for r in found:
        priced = [gain for gain in expected[r.author] if gain is not None]
        mean = pytest.approx(sum(priced) / len(priced), abs=1e-12) if priced else None
        assert tuple(r)[1:] == (len(expected[r.author]), len(priced), sum(gain > 0 for gain in priced), mean)


def test_each_month_trades_the_setting_that_led_before(spark):
    months = [dt.date(2024, m, 1) for m in (2, 3, 4)]
    growth = {1.0: (1.0, 1.1, 1.0), 4.0: (1.2, 0.5, 2.0), 16.0: (1.2, 1.0, 0.5)}
    rows = []
    for alpha, by_month in growth.items():
        capital = 100.0
        for month, g in zip(months, by_month):
            capital *= g
            rows.append((alpha, "s", month, g, capital))
    rows += [(alpha, "t", months[0], 1.0, None) for alpha in growth]
    capital = spark.createDataFrame(rows, "alpha double, subreddit string, holding_month date, growth double, end_capital double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in R.walk_forward(capital, "alpha", ["subreddit"], 100.0, first=1.0).collect()}
    assert found == {
        ("s", months[0]): (1.0, 1.0, 100.0, 120.0),
        ("s", months[1]): (4.0, 0.5, 50.0, 120.0),  # 4 and 16 were equal, the smaller one wins
        ("s", months[2]): (16.0, 0.5, 25.0, 120.0),
        ("t", months[0]): (1.0, 1.0, 100.0, None),
    }


def test_one_setting_alone_walks_forward_as_itself(spark, sf0001):
    own = {(r.subreddit, r.holding_month): r.end_capital for r in valuation_jobs.monthly_capital_job(spark, sf0001).collect()}
    found = valuation_jobs.walk_forward_smoothing_job(spark, sf0001, alphas=(1.0,)).collect()
    assert {(r.subreddit, r.holding_month): r.end_capital for r in found} == pytest.approx(own)
    assert all(r.hindsight_capital == pytest.approx(r.end_capital) for r in found)


def test_releases_know_nothing_that_arrived_later(spark, sf001):
    found = release_jobs.publish(spark, sf001, tempfile.mkdtemp(prefix="releases-")).drop("released_on").collect()
    expected = []
    for day in release_jobs.RELEASES:
        con = duck_views(sf001)
        con.execute(f"CREATE OR REPLACE VIEW forum_comments AS SELECT * FROM read_parquet('{sf001}/forum_comments.parquet') WHERE retrieved_on < TIMESTAMP '{day}'")
        expected += [r[1:] for r in con.execute(reference_sql.DICTIONARY_PORTFOLIO_WEIGHTS_SQL).fetchall() if r[3] == day.month - 1]
    assert len(found) > 50 and as_multiset(found) == as_multiset(expected)


def test_releases_are_published_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="releases-")
    release_jobs.publish(spark, sf0001, root, release_jobs.RELEASES[:2])
    stored = version_path(root, 202402)
    # Changed by hand, so that publishing it again would show.
    changed = [tuple(r) for r in spark.read.parquet(stored).withColumn("weight", F.lit(-1.0)).collect()]
    spark.createDataFrame(changed, release_jobs.RELEASE_SCHEMA).write.mode("overwrite").parquet(stored)
    later = release_jobs.publish(spark, sf0001, root)
    assert {tuple(r) for r in later.where("month = 1").collect()} == set(changed)
    whole = release_jobs.publish(spark, sf0001, tempfile.mkdtemp(prefix="releases-"))
    assert as_multiset(later.where("month > 1").collect()) == as_multiset(whole.where("month > 1").collect())
