"""The signal chain's jobs agree with the plain row-by-row reference SQL."""

import pytest

from tickertone.plans import comment_jobs as CJ
from tickertone.plans import reference_sql as R
from tickertone.plans import signal_jobs as J
from tests.conftest import assert_same_rows

CASES = [
    (CJ.clean_comments_job, R.CLEAN_COMMENTS_SQL),
    (J.symbol_universe_job, R.SYMBOL_UNIVERSE_SQL),
    (J.comment_tickers_job, R.COMMENT_TICKERS_SQL),
    (J.dictionary_word_sets_job, R.DICTIONARY_WORD_SETS_SQL),
    (J.dictionary_sentiment_job, R.DICTIONARY_SENTIMENT_SQL),
    (J.ticker_mentions_job, R.TICKER_MENTIONS_SQL),
    (J.monthly_signals_job, R.MONTHLY_SIGNALS_SQL),
    (J.community_ticker_totals_job, R.COMMUNITY_TICKER_TOTALS_SQL),
    (J.ticker_totals_job, R.TICKER_TOTALS_SQL),
    (J.eligible_signals_job, R.ELIGIBLE_SIGNALS_SQL),
    (J.signal_scores_job, R.SIGNAL_SCORES_SQL),
    (J.dictionary_top_picks_job, R.DICTIONARY_TOP_PICKS_SQL),
    (J.dictionary_portfolio_weights_job, R.DICTIONARY_PORTFOLIO_WEIGHTS_SQL),
    (J.flagship_weights_from_raw_job, R.DICTIONARY_PORTFOLIO_WEIGHTS_SQL),
    (J.stage_tables_roundtrip_job, R.DICTIONARY_PORTFOLIO_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
