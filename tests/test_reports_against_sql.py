"""Audits and reports hold the rows their plain SQL states, on ordinary and on odd tables."""

import pytest

from tests.conftest import assert_same_rows
from tickertone.plans import comment_jobs, report_jobs, report_sql, signal_jobs, valuation_jobs

REPORTS = [
    (comment_jobs.partition_mismatches_job, report_sql.PARTITION_MISMATCHES_SQL),
    (comment_jobs.late_arrival_report_job, report_sql.LATE_ARRIVAL_REPORT_SQL),
    (valuation_jobs.price_gaps_job, report_sql.PRICE_GAPS_SQL),
    (report_jobs.word_like_tickers_job, report_sql.WORD_LIKE_TICKERS_SQL),
    (report_jobs.community_month_summary_job, report_sql.COMMUNITY_MONTH_SUMMARY_SQL),
    (report_jobs.weight_concentration_job, report_sql.WEIGHT_CONCENTRATION_SQL),
    (report_jobs.distinct_tickers_held_job, report_sql.DISTINCT_TICKERS_HELD_SQL),
    (report_jobs.pick_turnover_job, report_sql.PICK_TURNOVER_SQL),
    (report_jobs.community_pick_overlap_job, report_sql.COMMUNITY_PICK_OVERLAP_SQL),
    (signal_jobs.dictionary_token_stems_job, report_sql.DICTIONARY_TOKEN_STEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_report_equals_its_sql(spark, folder, job, sql, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), sql, data)
