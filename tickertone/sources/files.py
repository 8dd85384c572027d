"""Writers and readers for stage tables (CSV per model) and comment files (gzip JSON lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone import schemas
from tickertone.operators.signals import score_order


def write_stage_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a stage table as header CSV, one folder per model (``model=<name>``).

    Within each file rows stand by month, scored ones best first, others by ticker;
    overwrite mode replaces the earlier output of the same job.
    """
    sort_cols = [F.col(c) for c in ("model", "subreddit", "year", "month") if c in df.columns]
    if "monthly_mention_sentiment_score" in df.columns:
        sort_cols += score_order()
    elif "ticker" in df.columns:
        sort_cols.append(F.col("ticker"))
    (
        df.sortWithinPartitions(*sort_cols)
        .write.mode(mode)
        .partitionBy("model")
        .option("header", True)
        .csv(path)
    )


def read_stage_table(spark: SparkSession, path: str, file_schema: T.StructType) -> DataFrame:
    """Read a stage table written by ``write_stage_table`` with a declared schema.

    The model is taken from the folder name and tickers are upper-cased, so hand-
    edited files with lower-case tickers still join to prices.
    """
    schema = T.StructType(file_schema.fields + [T.StructField("model", T.StringType())])
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    ordered = ["model"] + [f.name for f in file_schema.fields]
    return df.select(*ordered).withColumn("ticker", F.upper("ticker"))


def write_signals(df: DataFrame, path: str) -> None:
    write_stage_table(df, path)


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    return read_stage_table(spark, path, schemas.SIGNALS_FILE)


def read_picks(spark: SparkSession, path: str) -> DataFrame:
    return read_stage_table(spark, path, schemas.PICKS_FILE)


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    return read_stage_table(spark, path, schemas.WEIGHTS_FILE)


def write_comments_json(df: DataFrame, path: str) -> None:
    """Write comments as gzip-compressed JSON lines, replacing earlier output."""
    df.write.mode("overwrite").option("compression", "gzip").option("ignoreNullFields", False).json(path)


def read_comments_json(spark: SparkSession, path: str, schema: T.StructType = schemas.CLEAN_COMMENTS) -> DataFrame:
    """Read every part file of a comment JSON folder with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_raw_comment_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw comment dump in JSON lines with the declared 8-field schema."""
    return spark.read.schema(schemas.RAW_COMMENT_JSON).json(path)
