"""Declared schemas of every table the library reads or writes.

Every read names its schema, so no job pays for inference or silently changes
type when a file does.
"""

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs

#: The comment dump: one row per delivered comment record.
FORUM_COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("retrieved_on", T.TimestampNTZType()),
])

#: The eight fields of a dump record as the extraction job scans them from JSON.
RAW_COMMENT_JSON = T.StructType([
    T.StructField("archived", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

SYMBOL_LISTINGS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("is_etf", T.StringType()),
    T.StructField("round_lot", T.LongType()),
])

TONE_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("seq_num", T.LongType()),
    T.StructField("word_count", T.LongType()),
    T.StructField("negative", T.IntegerType()),
    T.StructField("positive", T.IntegerType()),
    T.StructField("uncertainty", T.IntegerType()),
    T.StructField("litigious", T.IntegerType()),
    T.StructField("strong_modal", T.IntegerType()),
    T.StructField("weak_modal", T.IntegerType()),
    T.StructField("constraining", T.IntegerType()),
    T.StructField("syllables", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

VALENCE_WORDS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("mean_valence", T.DoubleType()),
    T.StructField("std_dev", T.DoubleType()),
    T.StructField("ratings", T.ArrayType(T.IntegerType())),
])

POLARITY_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("sense", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])

DAILY_PRICES = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

# ------------------------------------------------------------- stage tables

#: Clean comments as the extraction job writes them (JSON lines).
EXTRACTED_COMMENTS = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

#: Clean comments keyed by the forum's id.
CLEAN_COMMENTS = T.StructType([T.StructField("comment_id", T.LongType())] + EXTRACTED_COMMENTS.fields)

_MONTH_KEY = [
    T.StructField("subreddit", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
]

_TOTALS = [
    T.StructField("total_mentions_sub", T.LongType()),
    T.StructField("total_sentiment_sub", T.DoubleType()),
    T.StructField("total_mentions_all", T.LongType()),
    T.StructField("total_sentiment_all", T.DoubleType()),
]

#: Signal table as written (the model comes from the folder name).
SIGNALS_FILE = T.StructType(_MONTH_KEY + [
    T.StructField("mentions", T.LongType()),
    T.StructField("sentiment", T.DoubleType()),
] + _TOTALS)

#: Picks table as written.
PICKS_FILE = T.StructType(_MONTH_KEY + [
    T.StructField("monthly_mentions", T.LongType()),
    T.StructField("monthly_sentiment", T.DoubleType()),
] + _TOTALS + [T.StructField("monthly_mention_sentiment_score", T.DoubleType())])

#: Weights table as written.
WEIGHTS_FILE = T.StructType(_MONTH_KEY + [
    T.StructField("monthly_mention_sentiment_score", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("weight_pct", T.DoubleType()),
])
