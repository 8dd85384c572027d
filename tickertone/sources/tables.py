"""Parquet readers for the six input tables, each with its declared schema.

A data folder holds one ``<table>.parquet`` per table (a file or a folder of
part files); the readers take that folder as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone import schemas


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_forum_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments", schemas.FORUM_COMMENTS)


def read_symbol_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbol_listings", schemas.SYMBOL_LISTINGS)


def read_tone_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tone_words", schemas.TONE_WORDS)


def read_valence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valence_words", schemas.VALENCE_WORDS)


def read_polarity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polarity_words", schemas.POLARITY_WORDS)


def read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_prices", schemas.DAILY_PRICES)
