"""Streaming jobs survive stops and replays: the final tables equal the batch results."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickertone.operators import comments as C
from tickertone.sources.tables import read_forum_comments
from tickertone.plans.comment_jobs import merge_into_keyed_table
from tickertone.streaming import jobs as S
from tickertone.streaming.tables import committed_versions


def _arrival_files(spark, data_dir, parts=4):
    """Split the dump into files in retrieval order, as a landing folder would receive them."""
    landing = tempfile.mkdtemp(prefix="landing-")
    dump = read_forum_comments(spark, data_dir)
    cuts = dump.agg(F.percentile_approx("retrieved_on", [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None] + list(cuts) + [None]
    for i in range(parts):
        part = dump
        if bounds[i] is not None:
            part = part.where(F.col("retrieved_on") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("retrieved_on") <= F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    return landing


def test_clean_stream_restarts_without_loss_or_doubles(spark, sf0001):
    landing = _arrival_files(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    source = os.path.join(landing, "*")
    for _ in range(2):
        S.start_clean_comments(spark, source, out, ckpt, files_per_batch=1)
    got = Counter(tuple(r) for r in S.read_clean_sink(spark, out).collect())
    expected = Counter(tuple(r) for r in C.clean_comments(read_forum_comments(spark, sf0001)).collect())
    assert got == expected


def test_upsert_stream_equals_batch_merge(spark, sf0001):
    landing = _arrival_files(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    S.start_upsert_comments(spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1)
    S.start_upsert_comments(spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1)
    got = Counter(tuple(r) for r in S.read_comment_table(spark, table).collect())
    expected = Counter(tuple(r) for r in C.latest_records(read_forum_comments(spark, sf0001)).collect())
    assert got == expected


def test_upsert_stream_stopped_midway_replays_its_batch(spark, sf0001, monkeypatch):
    landing = _arrival_files(spark, sf0001, parts=6)
    work = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    run = lambda: S.start_upsert_comments(spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1, merge_every=2)
    merge = S.merge_batch

    def stops_after_writing(batch, root, number, *rest):
        written = merge(batch, root, number, *rest)
        if number == 3:
            raise RuntimeError("stopped before the batch was recorded")
        return written

    monkeypatch.setattr(S, "merge_batch", stops_after_writing)
    with pytest.raises(Exception, match="stopped before"):
        run()
    monkeypatch.setattr(S, "merge_batch", merge)
    run()
    got = Counter(tuple(r) for r in S.read_comment_table(spark, table).collect())
    assert got == Counter(tuple(r) for r in C.latest_records(read_forum_comments(spark, sf0001)).collect())


def test_batches_write_only_their_rows_and_replaced_folders_go(spark, sf0001):
    landing = _arrival_files(spark, sf0001, parts=6)
    work = tempfile.mkdtemp(prefix="stream-")
    table = os.path.join(work, "table")
    S.start_upsert_comments(spark, os.path.join(landing, "*"), table, os.path.join(work, "ckpt"), files_per_batch=1, merge_every=2)
    assert committed_versions(spark, os.path.join(table, "merged")) == [3, 5]
    assert committed_versions(spark, os.path.join(table, "batches")) == [4, 5]
    stored = spark.read.parquet(os.path.join(table, "batches", "version=000000000004"))
    arrived = spark.read.parquet(os.path.join(landing, "part-4"))
    assert stored.count() <= arrived.count()


def test_batch_merge_adds_only_newer_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="keyed-")
    dump = read_forum_comments(spark, sf0001)
    cut = dump.agg(F.percentile_approx("retrieved_on", 0.5)).first()[0]
    for batch in (dump.where(F.col("retrieved_on") > F.lit(cut)), dump.where(F.col("retrieved_on") <= F.lit(cut)), dump):
        merged = merge_into_keyed_table(spark, root, batch)
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, C.latest_records(dump).collect()))
    assert spark.read.parquet(os.path.join(root, "batches", "version=000000000002")).count() == 0


def test_monthly_signal_stream_equals_batch(spark, sf0001):
    from tickertone.plans import common

    landing = _arrival_files(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    S.start_monthly_signals(spark, os.path.join(landing, "*"), sf0001, state, ckpt, files_per_batch=1)
    from tickertone.streaming.tables import read_version
    from tickertone.operators.signals import signals_from_partials

    partials = read_version(spark, state, spark.createDataFrame([], S._PARTIALS_SCHEMA).schema)
    got = {(r.subreddit, r.year, r.month, r.ticker): (r.mentions, round(r.sentiment, 9), r.total_mentions_sub)
           for r in signals_from_partials(partials).collect()}
    batch = common.dictionary_signals(spark, sf0001)
    expected = {(r.subreddit, r.year, r.month, r.ticker): (r.mentions, round(r.sentiment, 9), r.total_mentions_sub)
                for r in batch.collect()}
    assert got == expected
