"""Jobs over the comment dump alone: cleaning, audits, samples, merges, round trips.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; jobs that write tables put them under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.operators import comments as C
from tickertone.plans.common import clean_rows
from tickertone.session import output_dir, source_output_dir
from tickertone.sources.files import read_comments_json, write_comments_json
from tickertone.sources.tables import read_forum_comments, read_table
from tickertone.streaming.tables import merge_batch, next_batch, read_keyed


def clean_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of 'stocks' and 'wallstreetbets', January-June 2024, with a usable body."""
    return C.clean_comments(read_forum_comments(spark, data_dir))


def quarantine_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped dump row with the first rule it fails, written aside as Parquet."""
    out = output_dir(spark, "quarantine_comments")
    C.quarantine_comments(read_forum_comments(spark, data_dir)).write.mode("overwrite").partitionBy("reason").parquet(out)
    return spark.read.parquet(out).select("comment_id", "retrieved_on", "reason")


def cleaning_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule and rows kept, per stored subreddit value."""
    return C.cleaning_audit(read_forum_comments(spark, data_dir))


def partition_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump rows whose stored year and month disagree with their creation time."""
    return C.partition_mismatches(read_forum_comments(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and month, how many clean comments arrived late and how late."""
    return C.late_arrival_report(clean_rows(spark, data_dir))


def sample_comments_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 7% hash sample of the clean comments."""
    return C.hash_sample(C.clean_comments(read_forum_comments(spark, data_dir)))


def sample_comments_bernoulli_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 7% Bernoulli sample of the clean comments."""
    return C.bernoulli_sample(C.clean_comments(read_forum_comments(spark, data_dir)))


def extract_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extraction job: clean, draw a seeded 7% sample, write gzip JSON lines.

    The dump is scanned with the eight declared fields of a dump record; the sample replaces earlier
    output and is returned as read back from the written files.
    """
    out = output_dir(spark, "extract_comments")
    dump = read_table(spark, data_dir, "forum_comments", schemas.RAW_COMMENT_JSON)
    sample = C.bernoulli_sample(C.keep_clean(dump))
    write_comments_json(sample.select(*schemas.EXTRACTED_COMMENTS.fieldNames()), out)
    return read_comments_json(spark, out, schemas.EXTRACTED_COMMENTS)


def comments_json_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments written as gzip JSON lines into a new folder and read back."""
    out = output_dir(spark, "comments_json_roundtrip")
    write_comments_json(C.clean_comments(read_forum_comments(spark, data_dir)), out)
    return read_comments_json(spark, out, schemas.CLEAN_COMMENTS)


def upsert_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump into a comment table keyed by id, the latest retrieval winning.

    The table lives under the shared folder, one per input. A run adds only the rows that are newer
    than the table's, so running it again (a replayed batch) adds none.
    """
    root = source_output_dir(spark, "keyed_comments", data_dir)
    return merge_into_keyed_table(spark, root, read_forum_comments(spark, data_dir))


def merge_into_keyed_table(spark: SparkSession, root: str, batch: DataFrame, merge_every: int = 20) -> DataFrame:
    """Merge ``batch`` into the comment table at ``root`` and return the table."""
    existing = read_keyed(spark, root, schemas.FORUM_COMMENTS, C.latest_records)
    news = batch.select(*schemas.FORUM_COMMENTS.fieldNames())
    if existing is not None:
        news = C.newer_records(C.latest_records(news), existing)
    merge_batch(news, root, next_batch(spark, root), C.latest_records, merge_every)
    return read_keyed(spark, root, schemas.FORUM_COMMENTS, C.latest_records)
