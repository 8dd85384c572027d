"""Structured Streaming versions of the extraction, mention, signal and merge jobs.

The comment dump is read as a file stream with its declared schema, in
arrival order (``maxFilesPerTrigger`` files per micro-batch, oldest first).
Progress lives in a checkpoint under the session's shared folder, so a query
stopped at any point resumes where it left off:

* clean comments are appended through the file sink, whose commit log makes
  each micro-batch land exactly once, partitioned by year and month;
* per-comment scoring needs a group-by per comment record, so mentions,
  monthly signals and the keyed merge run on each micro-batch with
  ``foreachBatch``; each batch's output is written under its batch id
  (overwriting), so a replayed batch replaces, never doubles, its output;
* daily ticker counts of each micro-batch are added to a keyed table; a comment
  counts by its own delay, so no odd creation time can hide another comment.

The registered jobs run with ``availableNow``: they process everything that
has arrived and stop, which is how a scheduled incremental run uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone import schemas
from tickertone.functions.joins import broadcast_if_small
from tickertone.functions.text import ticker_candidates
from tickertone.functions.timefn import MICROS_PER_DAY, ntz_epoch_micros, utc_date_from_micros
from tickertone.operators.comments import CLEAN_COLUMNS, keep_clean, latest_records
from tickertone.operators.dictionary import DICTIONARY_MODEL, word_sets
from tickertone.operators.records import rows_with_records, score_records
from tickertone.operators.signals import (
    SIGNAL_COLUMNS,
    merge_partials,
    monthly_partials,
    record_mentions,
    signals_from_partials,
)
from tickertone.operators.comments import creation_micros
from tickertone.operators.tickers import symbol_universe
from tickertone.session import source_output_dir
from tickertone.sources.tables import read_symbol_listings, read_tone_words
from tickertone.streaming.tables import drop_folders, merge_batch, read_keyed, read_version, write_version

#: Partial-sum state of the streaming monthly signals.
_PARTIALS_SCHEMA = "model string, subreddit string, year int, month int, ticker string, mentions bigint, sentiment_sum double"


def comment_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """The comment dump as a stream of Parquet files, with the declared schema.

    ``source`` is a folder or a glob of Parquet files; files are taken oldest
    first, ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(schemas.FORUM_COMMENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(source)
    )


def _run(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream. A continuous run goes on until the caller stops the returned query; else it has ended."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=processing_time or "1 minute").start()
    if available_now:
        query.awaitTermination()
    return query


def _job_dir(spark: SparkSession, job: str, source: str) -> str:
    return source_output_dir(spark, job, source)


def _dump_source(data_dir: str) -> str:
    return os.path.join(data_dir, "forum_comments*.parquet")


# ------------------------------------------------------------ clean comments

def start_clean_comments(spark: SparkSession, source: str, out: str, checkpoint: str,
                         files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Append the clean comments of arriving dump files to a table partitioned by year and month."""
    clean = keep_clean(comment_stream(spark, source, files_per_batch)).select(*CLEAN_COLUMNS)
    writer = (
        clean.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
    )
    return _run(writer, available_now)


def read_clean_sink(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_COMMENTS).parquet(out).select(*CLEAN_COLUMNS)


def stream_clean_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dump and append clean comments; returns the table after the run."""
    root = _job_dir(spark, "stream_clean_comments", data_dir)
    out = os.path.join(root, "table")
    start_clean_comments(spark, _dump_source(data_dir), out, os.path.join(root, "checkpoint"))
    return read_clean_sink(spark, out)


def incremental_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract clean comments from the dump files that arrived since the last run.

    Progress is recorded in the checkpoint after every batch; a stopped run
    restarts from the last recorded batch and appends to the table
    partitioned by year and month, so no row is lost or written twice.
    """
    root = _job_dir(spark, "incremental_extract", data_dir)
    out = os.path.join(root, "table")
    start_clean_comments(spark, _dump_source(data_dir), out, os.path.join(root, "checkpoint"))
    return read_clean_sink(spark, out)


# ------------------------------------------------------------------ mentions

def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    universe = symbol_universe(read_symbol_listings(spark, data_dir))
    words = word_sets(read_tone_words(spark, data_dir))
    return universe, words


def start_ticker_mentions(spark: SparkSession, source: str, data_dir: str, out: str, checkpoint: str,
                          files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Turn arriving comments into scored mention rows, one output folder per micro-batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        universe, words = _lookups(batch.sparkSession, data_dir)
        clean = keep_clean(batch)
        records = score_records(clean, universe, words).where(F.size("tickers") > 0)
        rows = rows_with_records(clean, records).select(
            "comment_id", "subreddit", "year", "month", F.explode("tickers").alias("ticker"), "sentiment"
        )
        rows.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}"))

    writer = comment_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_ticker_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored (comment, ticker) mention rows of the streamed dump."""
    root = _job_dir(spark, "stream_ticker_mentions", data_dir)
    out = os.path.join(root, "table")
    start_ticker_mentions(spark, _dump_source(data_dir), data_dir, out, os.path.join(root, "checkpoint"))
    return spark.read.parquet(out).select("comment_id", "subreddit", "year", "month", "ticker", "sentiment")


# ----------------------------------------------------------- monthly signals

def start_monthly_signals(spark: SparkSession, source: str, data_dir: str, state: str, checkpoint: str,
                          files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Keep per-month mention counts and sentiment sums up to date as comments arrive.

    Each micro-batch's sums are added to the newest state version and written
    as the version numbered by the batch id. Late comments simply add to their
    own month: no arrival is too late.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        universe, words = _lookups(session, data_dir)
        records = score_records(keep_clean(batch), universe, words)
        partials = monthly_partials(record_mentions(records, DICTIONARY_MODEL))
        previous = read_version(session, state, _schema(session, _PARTIALS_SCHEMA), before=batch_id)
        merged = partials if previous is None else merge_partials(previous.unionByName(partials))
        write_version(merged, state, batch_id)

    writer = comment_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def stream_monthly_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly signals with totals, kept up to date from the streamed dump."""
    root = _job_dir(spark, "stream_monthly_signals", data_dir)
    state = os.path.join(root, "state")
    start_monthly_signals(spark, _dump_source(data_dir), data_dir, state, os.path.join(root, "checkpoint"))
    partials = read_version(spark, state, _schema(spark, _PARTIALS_SCHEMA))
    if partials is None:
        partials = spark.createDataFrame([], _PARTIALS_SCHEMA)
    return signals_from_partials(partials).select(*SIGNAL_COLUMNS)


# ------------------------------------------------------ daily ticker counts

def daily_ticker_counts(comments: DataFrame, universe: DataFrame, late_after_days: float = 3.0) -> DataFrame:
    """Mentions per (creation day, community, ticker), counting comments that arrive in time.

    A stateless explode of each clean comment's distinct ticker candidates and a
    stream-static join to the universe give (comment, ticker) rows; rows
    retrieved more than ``late_after_days`` after creation are dropped, each by its own
    delay. ``comments`` is one micro-batch; counts of batches add up, so no state is kept.
    """
    created_micros = creation_micros(F.col("created_utc"))
    rows = keep_clean(comments).select(
        "subreddit", utc_date_from_micros(created_micros).alias("day"),
        (ntz_epoch_micros(F.col("retrieved_on")) - created_micros).alias("_delay"),
        F.explode(F.array_distinct(ticker_candidates(F.col("body")))).alias("ticker"),
    )
    in_time = rows.where((F.col("_delay") <= F.lit(int(late_after_days * MICROS_PER_DAY))))
    listed = in_time.join(universe, in_time.ticker == universe.symbol, "left_semi")
    return listed.groupBy("day", "subreddit", "ticker").agg(F.count(F.lit(1)).alias("mentions"))


def start_daily_ticker_counts(spark: SparkSession, source: str, data_dir: str, table: str, checkpoint: str,
                              files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Add the counts of every micro-batch to a keyed table; a replayed batch writes the same version again."""
    universe = broadcast_if_small(symbol_universe(read_symbol_listings(spark, data_dir)))
    schema = "day date, subreddit string, ticker string, mentions bigint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = daily_ticker_counts(batch, universe)
        previous = read_version(session, table, _schema(session, schema), before=batch_id)
        if previous is not None:
            counts = previous.unionByName(counts).groupBy("day", "subreddit", "ticker").agg(F.sum("mentions").alias("mentions"))
        write_version(counts, table, batch_id)

    writer = comment_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_daily_ticker_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mention counts per community and ticker from the streamed dump."""
    root = _job_dir(spark, "stream_daily_ticker_counts", data_dir)
    table = os.path.join(root, "table")
    start_daily_ticker_counts(spark, _dump_source(data_dir), data_dir, table, os.path.join(root, "checkpoint"))
    schema = "day date, subreddit string, ticker string, mentions bigint"
    result = read_version(spark, table, _schema(spark, schema))
    return result if result is not None else spark.createDataFrame([], schema)


# --------------------------------------------------------- trending tickers

_WEEKS_SCHEMA = "subreddit string, week date, ticker string, mentions bigint, sentiment_sum double"


def weekly_mentions(comments: DataFrame, universe: DataFrame, words: DataFrame) -> DataFrame:
    """Mentions and summed tone per community, week of creation (its Monday) and ticker.

    Comments whose creation time can't be read count nowhere. Sums of several batches add up.
    """
    clean = keep_clean(comments)
    records = score_records(clean, universe, words).where(F.size("tickers") > 0)
    rows = rows_with_records(clean, records, ("created_utc",))
    week = F.trunc(utc_date_from_micros(creation_micros(F.col("created_utc"))), "week")
    mentions = rows.select("subreddit", week.alias("week"), F.explode("tickers").alias("ticker"), "sentiment").where("week IS NOT NULL")
    return mentions.groupBy("subreddit", "week", "ticker").agg(F.count("*").alias("mentions"), F.sum("sentiment").alias("sentiment_sum"))


def trending_tickers(weeks: DataFrame, top: int = 10) -> DataFrame:
    """Tickers whose mentions rose most on the calendar week before, for each community and week.

    A community's first week has nothing to compare with and is left out.
    """
    series = Window.partitionBy("subreddit", "ticker").orderBy("week")
    adjacent = F.lag("week").over(series) == F.date_sub("week", 7)
    first = weeks.groupBy("subreddit").agg(F.min("week").alias("first"))
    risen = (
        weeks.withColumn("previous_mentions", F.coalesce(F.when(adjacent, F.lag("mentions").over(series)), F.lit(0)))
        .join(first, "subreddit")
        .where("week > first AND mentions > previous_mentions")
    )
    order = Window.partitionBy("subreddit", "week").orderBy((F.col("mentions") - F.col("previous_mentions")).desc(), "ticker")
    return risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "subreddit", "week", "rank", "ticker", "mentions", "previous_mentions", (F.col("sentiment_sum") / F.col("mentions")).alias("sentiment")
    )


def start_weekly_mentions(spark: SparkSession, source: str, data_dir: str, state: str, checkpoint: str,
                          files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Keep weekly mention counts up to date as comments arrive; late ones add to their own week.

    With ``available_now`` false the run is continuous: watch and stop it by the returned query,
    read ``current_trends`` meanwhile, and start again with the same folders to go on.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = weekly_mentions(batch, *_lookups(session, data_dir))
        previous = read_version(session, state, _schema(session, _WEEKS_SCHEMA), before=batch_id)
        if previous is not None:
            counts = previous.unionByName(counts).groupBy("subreddit", "week", "ticker").agg(
                F.sum("mentions").alias("mentions"), F.sum("sentiment_sum").alias("sentiment_sum"))
        write_version(counts, state, batch_id)

    writer = comment_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def current_trends(spark: SparkSession, state: str, top: int = 10) -> DataFrame:
    """Trending tickers by all batches that have ended."""
    weeks = read_version(spark, state, _schema(spark, _WEEKS_SCHEMA))
    return trending_tickers(weeks if weeks is not None else spark.createDataFrame([], _WEEKS_SCHEMA), top)


def live_trending_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each community suddenly talks about, from the streamed dump."""
    root = _job_dir(spark, "live_trending_tickers", data_dir)
    state = os.path.join(root, "state")
    start_weekly_mentions(spark, _dump_source(data_dir), data_dir, state, os.path.join(root, "checkpoint"))
    return current_trends(spark, state)


# ------------------------------------------------------------ keyed merging

def start_upsert_comments(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1000,
                          available_now: bool = True, merge_every: int = 50) -> StreamingQuery:
    """Merge each micro-batch into a table keyed by comment id, the latest retrieval winning.

    A batch writes its own rows only; once in ``merge_every`` batches the whole table is written anew.
    What this run wrote goes one such merge after it was replaced, so readers have that long to finish.
    """
    current: list[str] = []
    replaced: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written = merge_batch(batch, table, batch_id, latest_records, merge_every)
        current.append(written[0])
        if len(written) > 1:
            drop_folders(batch.sparkSession, [folder for folder in replaced if folder not in written])
            replaced[:] = current
            current[:] = written[1:]

    writer = comment_stream(spark, source, files_per_batch).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_comment_table(spark: SparkSession, table: str) -> DataFrame:
    """The comment table keyed by id, with all batches that have ended."""
    found = read_keyed(spark, table, schemas.FORUM_COMMENTS, latest_records)
    return found if found is not None else spark.createDataFrame([], schemas.FORUM_COMMENTS)


def stream_upsert_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment table keyed by id after merging the streamed dump."""
    root = _job_dir(spark, "keyed_comment_stream", data_dir)
    table = os.path.join(root, "table")
    start_upsert_comments(spark, _dump_source(data_dir), table, os.path.join(root, "checkpoint"))
    return read_comment_table(spark, table)
