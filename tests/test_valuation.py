"""Valuation on small hand-built price tables, against hand-worked values and a plain loop."""

import datetime as dt

import pytest

from tickertone.operators import valuation as V

D = dt.date


def _weights(spark, rows):
    return spark.createDataFrame(rows, "subreddit string, year int, month int, ticker string, weight double")


def _prices(spark, rows):
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def _worked_example(spark, bbb_on_march_1=True):
    # January weights AAA 0.6, BBB 0.4 (held in February); February weights AAA 0.25,
    # BBB 0.25, CCC 0.5 held in March, CCC has no prices at all.
    weights = _weights(spark, [
        ("s", 2024, 1, "AAA", 0.6), ("s", 2024, 1, "BBB", 0.4),
        ("s", 2024, 2, "AAA", 0.25), ("s", 2024, 2, "BBB", 0.25), ("s", 2024, 2, "CCC", 0.5),
    ])
    rows = [
        ("AAA", D(2024, 2, 1), 10.0), ("BBB", D(2024, 2, 1), 20.0),
        ("AAA", D(2024, 2, 29), 12.0), ("BBB", D(2024, 2, 29), 19.0),
        ("AAA", D(2024, 3, 1), 15.0),
        ("AAA", D(2024, 3, 28), 18.0), ("BBB", D(2024, 3, 28), 18.0),
    ]
    if bbb_on_march_1:
        rows.append(("BBB", D(2024, 3, 1), 20.0))
    return weights, _prices(spark, rows)


def _values(spark, weights, prices, **options):
    out = V.value_portfolios(weights, prices, ["subreddit"], **options)
    return {r["date"]: r["value"] for r in out["values"].collect()}, out


def test_worked_example_values(spark):
    weights, prices = _worked_example(spark)
    values, out = _values(spark, weights, prices)
    assert values == pytest.approx({
        D(2024, 2, 1): 10000.0, D(2024, 2, 29): 11000.0, D(2024, 3, 1): 11000.0, D(2024, 3, 28): 11550.0,
    })
    capital = {r["holding_month"]: (r["start_capital"], r["growth"], r["end_capital"]) for r in out["capital"].collect()}
    assert capital[D(2024, 2, 1)] == pytest.approx((10000.0, 1.1, 11000.0))


def test_missing_entry_close_loses_that_capital(spark):
    weights, prices = _worked_example(spark, bbb_on_march_1=False)
    values, _ = _values(spark, weights, prices)
    assert values[D(2024, 3, 1)] == pytest.approx(5500.0)
    assert values[D(2024, 3, 28)] == pytest.approx(6600.0)


def test_renormalize_drops_unpriced_entries(spark):
    weights, prices = _worked_example(spark, bbb_on_march_1=False)
    values, _ = _values(spark, weights, prices, missing="renormalize")
    # Only AAA is kept in March: 11,000 x 18 / 15.
    assert values[D(2024, 3, 1)] == pytest.approx(11000.0)
    assert values[D(2024, 3, 28)] == pytest.approx(13200.0)


def test_gap_month_is_skipped_and_december_rolls_over(spark):
    weights = _weights(spark, [("s", 2023, 10, "AAA", 1.0), ("s", 2023, 12, "AAA", 1.0)])
    schedule = V.holding_schedule(weights, ["subreddit"]).collect()
    held = sorted((r["signal_month"], r["holding_month"]) for r in schedule)
    assert held == [(10, D(2023, 12, 1)), (12, D(2024, 1, 1))]
    calendar = V.holding_schedule(weights, ["subreddit"], lag="calendar").collect()
    assert sorted((r["signal_month"], r["holding_month"]) for r in calendar) == [(10, D(2023, 11, 1)), (12, D(2024, 1, 1))]


def _loop_values(weights, prices, capital=10000.0):
    """The month-by-month simulation written as a plain loop, for comparison."""
    by_month = {}
    for sub, y, m, t, w in weights:
        by_month.setdefault((y, m), {})[t] = w
    months = sorted(by_month)
    nxt = months[1:] + [(months[-1][0] + (months[-1][1] == 12), months[-1][1] % 12 + 1)]
    close = {(t, d): c for t, d, c in prices}
    held = {t for m in by_month.values() for t in m}
    start, end = D(months[0][0], months[0][1], 1), D(nxt[-1][0] + (nxt[-1][1] == 12), nxt[-1][1] % 12 + 1, 1)
    days = sorted({d for (t, d) in close if t in held and start <= d < end})
    out = {}
    for prev, cur in zip(months, nxt):
        w = by_month[prev]
        total = sum(w.values())
        w = {t: v / total for t, v in w.items()}
        priced = {t: v for t, v in w.items() if any((t, d) in close for d in days)}
        s = sum(priced.values())
        priced = {t: v / s for t, v in priced.items()}
        mdays = [d for d in days if (d.year, d.month) == cur]
        if not mdays:
            continue
        d0 = mdays[0]
        shares = {t: capital * v / close[(t, d0)] for t, v in priced.items() if (t, d0) in close}
        for d in mdays:
            out[d] = sum(n * close[(t, d)] for t, n in shares.items() if (t, d) in close)
        capital = out[mdays[-1]]
    return out


def test_closed_form_equals_plain_loop(spark):
    import random

    rng = random.Random(7)
    tickers = ["AAA", "BBB", "CCC", "DDD", "EEE"]
    weights = []
    for m in (1, 2, 4, 5):
        for t in rng.sample(tickers, 3):
            weights.append(("s", 2024, m, t, rng.uniform(0.05, 1.0)))
    prices = []
    day = D(2024, 1, 1)
    while day < D(2024, 7, 1):
        if day.weekday() < 5:
            for t in tickers:
                if rng.random() > 0.1:
                    prices.append((t, day, round(rng.uniform(5, 50), 2)))
        day += dt.timedelta(days=1)
    got, _ = _values(spark, _weights(spark, weights), _prices(spark, prices))
    expected = _loop_values(weights, prices)
    assert set(got) == set(expected)
    for d, v in expected.items():
        assert got[d] == pytest.approx(v, rel=1e-9)
