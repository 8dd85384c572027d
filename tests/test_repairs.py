"""Rules that once lost rows or mixed up results."""

import pytest
from pyspark.sql import functions as F

from tickertone.operators import polarity, reports
from tickertone.plans import signal_jobs, valuation_jobs
from tickertone.sources.tables import read_forum_comments
from tickertone.streaming import jobs


def test_every_exclamation_mark_counts(spark):
    words = spark.createDataFrame([("good", "JJ", 0.3, 0.5, 1.0)], "word string, pos string, polarity double, subjectivity double, intensity double")
    bodies = ["it is good", "it is good!!!", "it is good!!!!!!"]
    clean = spark.createDataFrame(list(enumerate(bodies)), "comment_id long, body string").select("*", F.lit("2024-01-01").cast("timestamp_ntz").alias("retrieved_on"), F.lit("stocks").alias("subreddit"), F.lit(2024).alias("year"), F.lit(1).alias("month"))
    found = {r.comment_id: r.polarity for r in polarity.polarity_records(clean, words).collect()}
    assert found[0] == pytest.approx(0.3) and found[0] < found[1] < found[2] <= 1


def test_agreement_of_half_shared_picks(spark):
    rows = [(m, "stocks", 2024, 1, t, 50.0) for m, picks in (("LM", "AB"), ("VADER", "BC")) for t in picks]
    found = reports.model_pick_agreement(spark.createDataFrame(rows, "model string, subreddit string, year int, month int, ticker string, weight_pct double")).collect()
    assert [(r.model_a, r.model_b, r.shared, r.weight_overlap_pct) for r in found] == [("LM", "VADER", 1, 50.0)]
    assert found[0].jaccard == pytest.approx(1 / 3)


def test_returns_name_every_community_and_fund(spark, sf0001):
    rows = valuation_jobs.return_summary_job(spark, sf0001).collect()
    assert len(rows) == 8 and {r.series for r in rows} == {"stocks", "wallstreetbets"}


def test_one_job_on_two_inputs_keeps_both_results(spark, sf0001, sf001):
    first, second = (signal_jobs.dictionary_top_picks_job(spark, d) for d in (sf0001, sf001))
    assert first.count() > 0 and second.count() > 0


def test_a_comment_from_the_future_hides_no_others(spark, sf001, tmp_path):
    dump = read_forum_comments(spark, sf001).cache()
    future = dump.where("subreddit = 'wallstreetbets' AND body IS NOT NULL").limit(1).withColumn("created_utc", F.lit("4102444800"))
    parts = dump.randomSplit([1.0] * 4, 3)
    for i, part in enumerate(parts):
        (part.unionByName(future) if i == 0 else part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/dump")
    universe = jobs.symbol_universe(jobs.read_symbol_listings(spark, sf001))
    key = ["day", "subreddit", "ticker", "mentions"]
    expected = {tuple(r) for r in jobs.daily_ticker_counts(dump.unionByName(future), universe).select(*key).collect()}
    jobs.start_daily_ticker_counts(spark, f"{tmp_path}/dump", sf001, f"{tmp_path}/table", f"{tmp_path}/state", files_per_batch=1)
    last = jobs.read_version(spark, f"{tmp_path}/table", jobs._schema(spark, "day date, subreddit string, ticker string, mentions bigint"))
    assert {tuple(r) for r in last.select(*key).collect()} == expected
    dump.unpersist()
