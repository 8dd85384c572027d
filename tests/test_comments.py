"""Cleaning accounts for every row; samples and merges behave as promised."""

import math

from pyspark.sql import functions as F

from tickertone.operators import comments as C
from tickertone.sources.tables import read_forum_comments


def test_clean_and_quarantine_account_for_every_row(spark, odd):
    raw = read_forum_comments(spark, odd)
    total = raw.count()
    assert C.clean_comments(raw).count() + C.quarantine_comments(raw).count() == total
    audit = C.cleaning_audit(raw)
    assert audit.agg(F.sum("rows")).first()[0] == total
    kept = audit.where("reason = 'kept'").agg(F.sum("rows")).first()[0]
    assert kept == C.clean_comments(raw).count()


def test_cleaning_rules_in_order(spark):
    rows = [
        (1, "Stocks", 2024, 1, "long enough body"),
        (2, "stocks", None, 1, "long enough body"),
        (3, "stocks", 2024, 7, "long enough body"),
        (4, "stocks", 2024, 1, None),
        (5, "stocks", 2024, 1, "[deleted]"),
        (6, "stocks", 2024, 1, "too short!"),
        (7, "stocks", 2024, 1, "just enough"),
        (8, "wallstreetbets", 2024, 6, "[deleted] lol"),
        (9, "stocks", 2024, 1, " [deleted]"),
    ]
    raw = spark.createDataFrame(rows, "comment_id bigint, subreddit string, year int, month int, body string")
    reasons = {r.comment_id: r.reason for r in raw.select("comment_id", C.cleaning_reason().alias("reason")).collect()}
    assert reasons == {1: "community", 2: "period", 3: "period", 4: "null_body", 5: "deleted",
                       6: "too_short", 7: None, 8: None, 9: "too_short"}


def test_hash_sample_ignores_partitioning(spark, sf001):
    clean = C.clean_comments(read_forum_comments(spark, sf001))
    a = sorted(r.comment_id for r in C.hash_sample(clean.repartition(1)).collect())
    b = sorted(r.comment_id for r in C.hash_sample(clean.repartition(7, "body")).collect())
    assert a == b and 0 < len(a) < clean.count()


def test_hash_sample_rule(spark):
    import hashlib

    ids = spark.range(0, 2000).withColumnRenamed("id", "comment_id")
    got = {r.comment_id for r in C.hash_sample(ids).collect()}
    expected = {i for i in range(2000)
                if int(hashlib.md5(f"{i}:30".encode()).hexdigest()[:8], 16) < 0.07 * 2 ** 32}
    assert got == expected


def test_bernoulli_sample_within_bounds(spark, sf001):
    clean = C.clean_comments(read_forum_comments(spark, sf001))
    n = clean.count()
    k = C.bernoulli_sample(clean).count()
    assert abs(k - 0.07 * n) <= 4 * math.sqrt(0.07 * 0.93 * n) + 3


def test_upsert_batches_and_replays(spark, odd):
    dump = read_forum_comments(spark, odd)
    once = {tuple(r) for r in C.latest_records(dump).collect()}
    cut = dump.agg(F.percentile_approx("retrieved_on", 0.5)).first()[0]
    first = dump.where(F.col("retrieved_on") <= F.lit(cut))
    second = dump.where(F.col("retrieved_on") > F.lit(cut))
    table = C.merge_latest(None, first)
    table = C.merge_latest(table, second)
    table = C.merge_latest(table, second)
    assert {tuple(r) for r in table.collect()} == once
    assert table.count() == dump.select("comment_id").distinct().count()
