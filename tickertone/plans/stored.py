"""Monthly signals kept for each input, so that many jobs share one pass over the comments.

The table holds the signals of every scorer before eligibility: a few rows for each ticker
and month, however many comments there are. It stands under the session's shared folder and
is made anew when any file of the input tables it depends on has changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.signals import SIGNAL_COLUMNS, eligible_signals, monthly_signals, top_picks
from tickertone.operators.weights import smoothed_weights
from tickertone.plans import common
from tickertone.session import source_output_dir
from tickertone.sources import tables
from tickertone.streaming.tables import read_version, write_version

_SIGNALS_SCHEMA = (
    "model string, subreddit string, year int, month int, ticker string, mentions bigint, sentiment double, "
    "total_mentions_sub bigint, total_sentiment_sub double, total_mentions_all bigint, total_sentiment_all double"
)


def fingerprint(inputs: list[DataFrame]) -> str:
    """A number that changes when a file of the tables is added, removed or rewritten; reads no column of them."""
    total = 0
    for place, table in enumerate(inputs):
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        total += (place + 1) * int(files.agg(F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()[0] or 0)
    return f"{total % (1 << 64):016x}"


def _stored(spark: SparkSession, data_dir: str, name: str, inputs: list[DataFrame], make) -> DataFrame:
    root = os.path.join(source_output_dir(spark, name, data_dir), fingerprint(inputs))
    found = read_version(spark, root, _SIGNALS_SCHEMA)
    if found is None:
        write_version(make().select(*SIGNAL_COLUMNS), root, 0)
        found = read_version(spark, root, _SIGNALS_SCHEMA)
    return found


def dictionary_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly signals of the dictionary scorer, before eligibility."""
    inputs = [tables.read_forum_comments(spark, data_dir), tables.read_symbol_listings(spark, data_dir), tables.read_tone_words(spark, data_dir)]
    return _stored(spark, data_dir, "dictionary_signals", inputs, lambda: common.dictionary_signals(spark, data_dir))


def three_model_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly signals of the dictionary, valence and polarity scorers, before eligibility."""
    from tickertone.plans.model_jobs import three_model_mentions, three_model_records

    readers = (tables.read_forum_comments, tables.read_symbol_listings, tables.read_tone_words, tables.read_valence_words, tables.read_polarity_words)
    make = lambda: monthly_signals(three_model_mentions(three_model_records(spark, data_dir)))
    return _stored(spark, data_dir, "three_model_signals", [read(spark, data_dir) for read in readers], make)


def weights_of(signals: DataFrame) -> DataFrame:
    """Smoothed weights of the eligible picks of stored signals."""
    return smoothed_weights(top_picks(eligible_signals(signals)))
