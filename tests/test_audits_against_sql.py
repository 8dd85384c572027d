"""Dump, listing and price audits agree with the plain reference SQL."""

import pytest

from tickertone.plans import comment_jobs as CJ
from tickertone.plans import reference_sql as R
from tickertone.plans import report_jobs as RJ
from tickertone.plans import signal_jobs as SJ
from tickertone.plans import valuation_jobs as VJ
from tests.conftest import assert_same_rows

CASES = [
    (CJ.quarantine_comments_job, R.QUARANTINE_COMMENTS_SQL),
    (CJ.cleaning_audit_job, R.CLEANING_AUDIT_SQL),
    (CJ.sample_comments_hash_job, R.SAMPLE_COMMENTS_HASH_SQL),
    (CJ.upsert_comments_job, R.UPSERT_COMMENTS_SQL),
    (VJ.clean_prices_job, R.CLEAN_PRICES_SQL),
    (SJ.listing_rejects_job, R.LISTING_REJECTS_SQL),
    (RJ.busiest_tickers_job, R.BUSIEST_TICKERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, job, sql, folder):
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data), sql, data)
