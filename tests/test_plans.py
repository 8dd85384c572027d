"""Physical plans: no Python evaluation, broadcast lookups, filters pushed to the scan."""

from tickertone.plans import common


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_signal_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(common.dictionary_signals(spark, sf001))
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_cleaning_filters_reach_the_scan(spark, sf001):
    plan = _plan(common.clean_rows(spark, sf001))
    assert "PushedFilters:" in plan
    assert "In(subreddit" in plan and "EqualTo(year,2024)" in plan and "IsNotNull(body)" in plan
