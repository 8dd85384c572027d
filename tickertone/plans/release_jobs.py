"""The monthly production run: portfolio weights as they were known when each month had ended."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import signals as S
from tickertone.operators.weights import smoothed_weights
from tickertone.plans import common
from tickertone.session import output_dir, source_output_dir
from tickertone.streaming.tables import committed_versions, version_path, write_version

#: Release days of the first half of 2024: the first day after each month.
RELEASES = tuple(dt.date(2024, month, 1) for month in range(2, 8))

RELEASE_SCHEMA = (
    "released_on date, subreddit string, year int, month int, ticker string, "
    "monthly_mention_sentiment_score double, weight double, weight_pct double"
)


def released_weights(records: DataFrame, releases: Sequence[dt.date]) -> DataFrame:
    """Weights of the month before each release day, by the records that had arrived by then.

    ``records`` are scored records with ``retrieved_on``. One pass counts them by the month in which
    they arrived; each release then adds up the months before it, so totals, eligibility and picks
    know nothing of later arrivals. A release stands in the place of the model while it is worked out.
    """
    def first_day(column: str) -> Column:
        return F.trunc(column, "month")

    arrived = S.monthly_partials(S.record_mentions(records.withColumn("model", first_day("retrieved_on").cast("string"))))
    known = arrived.withColumn("_release", F.explode(F.array(*(F.lit(day) for day in releases)))).where(F.col("model").cast("date") < F.col("_release"))
    partials = S.merge_partials(known.withColumn("model", F.col("_release").cast("string")))
    weights = smoothed_weights(S.top_picks(S.eligible_signals(S.signals_from_partials(partials)))).withColumn("released_on", F.col("model").cast("date"))
    own_month = F.add_months(F.make_date("year", "month", F.lit(1)), 1) == F.col("released_on")
    return weights.where(own_month).select("released_on", "subreddit", "year", "month", "ticker", "monthly_mention_sentiment_score", "weight", "weight_pct")


def publish(spark: SparkSession, data_dir: str, root: str, releases: Sequence[dt.date] = RELEASES) -> DataFrame:
    """Publish the releases that are not in the table at ``root`` yet and return all that are.

    A release is written once and never changed, also when it has no rows. One whose write was cut
    short counts as not published. Call it with a release day only when that day has come.
    """
    number = lambda day: day.year * 100 + day.month
    published = set(committed_versions(spark, root))
    due = [day for day in releases if number(day) not in published]
    if due:
        worked_out = output_dir(spark, "release_weights")
        released_weights(common.dictionary_records(spark, data_dir), due).coalesce(1).write.parquet(worked_out)
        for day in due:
            write_version(spark.read.schema(RELEASE_SCHEMA).parquet(worked_out).where(F.col("released_on") == F.lit(day)), root, number(day))
    folders = [version_path(root, version) for version in committed_versions(spark, root)]
    return spark.read.schema(RELEASE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RELEASE_SCHEMA)


def publish_monthly_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio weights of each month, published from what had arrived by its end."""
    return publish(spark, data_dir, source_output_dir(spark, "published_weights", data_dir))
