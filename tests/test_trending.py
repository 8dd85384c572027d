"""Trending tickers kept current by a stream that is stopped midway and started again."""

import datetime as dt
import os
import time
from collections import Counter, defaultdict

import pytest

from tests.test_streaming import _arrival_files
from tickertone.functions.timefn import epoch_micros_from_text
from tickertone.plans import common
from tickertone.streaming import jobs


def trends_by_hand(spark, data_dir):
    records = common.dictionary_records(spark, data_dir).where("size(tickers) > 0")
    clean = common.clean_rows(spark, data_dir)
    rows = clean.join(records.select("comment_id", "retrieved_on", "tickers", "sentiment"), ["comment_id", "retrieved_on"])
    mentions, tone = Counter(), defaultdict(float)
    for r in rows.withColumn("at", epoch_micros_from_text(rows.created_utc)).collect():
        if r["at"] is not None:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=r["at"] // 86_400_000_000)
            for ticker in r.tickers:
                key = r.subreddit, day - dt.timedelta(days=day.weekday()), ticker
                mentions[key] += 1
                tone[key] += r.sentiment
    first = {s: min(w for t, w, _ in mentions if t == s) for s, _, _ in mentions}
    found = defaultdict(list)
    for (s, week, ticker), n in mentions.items():
        before = mentions.get((s, week - dt.timedelta(days=7), ticker), 0)
        if week > first[s] and n > before:
            found[s, week].append((before - n, ticker, n, before, tone[s, week, ticker] / n))
    return {(s, week, i + 1): (t, n, b, pytest.approx(m)) for (s, week), best in found.items() for i, (_, t, n, b, m) in enumerate(sorted(best)[:10])}


def test_a_stopped_stream_goes_on_without_loss_or_doubles(spark, sf0001, tmp_path):
    source = os.path.join(_arrival_files(spark, sf0001, parts=5), "*")
    folders = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    query = jobs.start_weekly_mentions(spark, source, sf0001, *folders, files_per_batch=1, available_now=False)
    for _ in range(600):
        if query.lastProgress and query.lastProgress["batchId"] >= 0:
            break
        time.sleep(0.1)
    assert query.isActive
    query.stop()
    jobs.start_weekly_mentions(spark, source, sf0001, *folders, files_per_batch=2)
    found = {(r.subreddit, r.week, r["rank"]): tuple(r[3:]) for r in jobs.current_trends(spark, folders[0]).collect()}
    assert found == trends_by_hand(spark, sf0001) and len(found) > 20


def test_weeks_apart_are_not_compared(spark):
    day = lambda month, n: dt.date(2024, month, n)
    rows = [("s", day(1, 1), "A", 1), ("s", day(1, 8), "A", 3), ("s", day(1, 22), "A", 2), ("s", day(1, 22), "B", 2), ("s", day(1, 29), "A", 2), ("t", day(1, 8), "A", 9)]
    weeks = spark.createDataFrame([(*r, 0.0) for r in rows], "subreddit string, week date, ticker string, mentions long, sentiment_sum double")
    found = sorted(tuple(r)[:6] for r in jobs.trending_tickers(weeks).collect())
    assert found == [("s", day(1, 8), 1, "A", 3, 1), ("s", day(1, 22), 1, "A", 2, 0), ("s", day(1, 22), 2, "B", 2, 0)]
