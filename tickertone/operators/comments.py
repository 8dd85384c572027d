"""Cleaning, sampling, de-duplication and audits of the comment dump.

All operators are narrow (no shuffle) except the audits and ``latest_records``,
which aggregate with map-side partial aggregation, so a hot community or a
comment fetched many times never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.timefn import (
    MICROS_PER_DAY,
    epoch_micros_from_text,
    ntz_epoch_micros,
    utc_date_from_micros,
)

#: Communities, year and month range the signals are built from.
COMMUNITIES = ("stocks", "wallstreetbets")
YEAR = 2024
MONTHS = (1, 6)
#: A body must be longer than this many characters (code points, untrimmed).
LONGER_THAN = 10
#: Bodies that mark a comment deleted or removed by the forum.
DELETED_BODIES = ("[deleted]", "[removed]")

#: Columns of a clean comment.
CLEAN_COLUMNS = ["comment_id", "subreddit", "body", "created_utc", "score", "year", "month"]

#: A dump record is identified by the forum id and the retrieval time; rows
#: equal in both are identical copies.
RECORD_KEY = ["comment_id", "retrieved_on"]


def _rules(communities, year, months, longer_than) -> list[tuple[str, Column]]:
    lo, hi = months
    return [
        ("community", F.col("subreddit").isin(list(communities))),
        ("period", (F.col("year") == F.lit(year)) & F.col("month").between(lo, hi)),
        ("null_body", F.col("body").isNotNull()),
        ("deleted", ~F.col("body").isin(list(DELETED_BODIES))),
        ("too_short", F.length("body") > F.lit(longer_than)),
    ]


def keep_clean(
    raw: DataFrame,
    communities: Sequence[str] = COMMUNITIES,
    year: int = YEAR,
    months: tuple[int, int] = MONTHS,
    longer_than: int = LONGER_THAN,
) -> DataFrame:
    """Rows of the dump that pass every cleaning rule, all columns kept.

    The rules are plain predicates, so the community, year, month and
    null-body tests reach the Parquet scan as pushed filters.
    """
    cond = None
    for _, rule in _rules(communities, year, months, longer_than):
        cond = rule if cond is None else cond & rule
    return raw.where(cond)


def clean_comments(
    raw: DataFrame,
    communities: Sequence[str] = COMMUNITIES,
    year: int = YEAR,
    months: tuple[int, int] = MONTHS,
    longer_than: int = LONGER_THAN,
) -> DataFrame:
    """Comments of the chosen communities and months with a usable body.

    Community names match exactly (case and spaces matter), the stored year and
    month decide the period (nulls fail), and the body must be present, not
    exactly '[deleted]' or '[removed]', and longer than ``longer_than``
    characters. Repeated rows stay repeated.
    """
    return keep_clean(raw, communities, year, months, longer_than).select(*CLEAN_COLUMNS)


def cleaning_reason(
    communities: Sequence[str] = COMMUNITIES,
    year: int = YEAR,
    months: tuple[int, int] = MONTHS,
    longer_than: int = LONGER_THAN,
) -> Column:
    """The first cleaning rule a row fails, or null when it passes them all.

    Rules in order: 'community', 'period', 'null_body', 'deleted', 'too_short'.
    A rule that evaluates to null (a null subreddit, year or month) fails.
    """
    expr = None
    for name, rule in _rules(communities, year, months, longer_than):
        failed = ~F.coalesce(rule, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def quarantine_comments(raw: DataFrame, **rules) -> DataFrame:
    """Every dump row the cleaning drops, with the first rule it fails."""
    return (
        raw.select("comment_id", "retrieved_on", cleaning_reason(**rules).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_audit(raw: DataFrame, **rules) -> DataFrame:
    """Rows removed by each rule and rows kept, per stored subreddit value."""
    reason = F.coalesce(cleaning_reason(**rules), F.lit("kept"))
    return raw.groupBy("subreddit", reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------ sampling

def hash_sample(clean: DataFrame, fraction: float = 0.07, seed: int = 30, id_col: str = "comment_id") -> DataFrame:
    """Repeatable sample that does not depend on partitioning.

    Keeps a row when the first 8 hex digits of md5('<id>:<seed>'), read as an
    unsigned 32-bit integer, are below ``fraction * 2**32``. All copies of one
    comment are kept or dropped together.
    """
    digest = F.md5(F.concat(F.col(id_col).cast("string"), F.lit(f":{seed}")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return clean.where(bucket.cast("double") < F.lit(fraction * 2.0 ** 32))


def bernoulli_sample(clean: DataFrame, fraction: float = 0.07, seed: int = 30) -> DataFrame:
    """Seeded Bernoulli sample without replacement, as the extraction job draws it.

    Every row, copies included, is kept independently with probability
    ``fraction``; which rows are drawn depends on the partitioning.
    """
    return clean.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_comments(clean: DataFrame, fraction: float = 0.07, seed: int = 30, method: str = "bernoulli") -> DataFrame:
    """Sample clean comments by ``method``: 'bernoulli' or 'hash'."""
    if method == "bernoulli":
        return bernoulli_sample(clean, fraction, seed)
    if method == "hash":
        return hash_sample(clean, fraction, seed)
    raise ValueError(f"unknown sampling method {method!r}")


# ------------------------------------------------------------ latest records

def latest_records(dump: DataFrame, key: str = "comment_id", order: str = "retrieved_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    A hash aggregate with ``max_by`` rather than a ranking window, so the
    partial aggregation collapses a heavily re-fetched comment map-side.
    Rows tied on (key, order) are identical copies, so any of them is the answer.
    """
    cols = dump.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        dump.groupBy(key)
        .agg(F.max_by(packed, F.col(order)).alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def merge_latest(table: DataFrame | None, batch: DataFrame, key: str = "comment_id", order: str = "retrieved_on") -> DataFrame:
    """Merge a batch into a table keyed by ``key``, the latest ``order`` winning.

    Re-merging a batch already merged changes nothing, and merging the dump in
    any number of batches gives the same table as merging it at once.
    """
    combined = batch if table is None else table.unionByName(batch)
    return latest_records(combined, key, order)


def newer_records(batch: DataFrame, table: DataFrame, key: str = "comment_id", order: str = "retrieved_on") -> DataFrame:
    """Rows of ``batch`` whose key is not in ``table`` or stands there with a smaller ``order`` value."""
    known = table.select(F.col(key).alias("_key"), F.col(order).alias("_order"))
    return batch.join(known, (F.col(key) == F.col("_key")) & (F.col(order) <= F.col("_order")), "left_anti")


# ------------------------------------------------------------------- audits

def creation_micros(created_utc: Column) -> Column:
    """Creation instant (epoch microseconds) from epoch-seconds text."""
    return epoch_micros_from_text(created_utc)


def partition_mismatches(raw: DataFrame) -> DataFrame:
    """Dump rows whose stored year and month disagree with their creation time.

    Issues, first applicable: 'unparsable' (created_utc null or not epoch
    seconds), 'missing' (stored year or month null), 'mismatch'.
    """
    micros = creation_micros(F.col("created_utc"))
    created = utc_date_from_micros(micros)
    with_created = raw.select(
        "comment_id", "year", "month",
        F.year(created).alias("created_year"),
        F.month(created).alias("created_month"),
    )
    issue = (
        F.when(F.col("created_year").isNull(), F.lit("unparsable"))
        .when(F.col("year").isNull() | F.col("month").isNull(), F.lit("missing"))
        .when((F.col("year") != F.col("created_year")) | (F.col("month") != F.col("created_month")), F.lit("mismatch"))
    )
    return with_created.withColumn("issue", issue).where(F.col("issue").isNotNull())


def arrival_delay_micros() -> Column:
    """Retrieval time minus creation time, in microseconds; null if unparsable."""
    return ntz_epoch_micros(F.col("retrieved_on")) - creation_micros(F.col("created_utc"))


def late_arrival_report(clean_with_arrival: DataFrame, late_after_days: float = 3.0) -> DataFrame:
    """Per community and month: clean rows, unparsable creation times, late rows, worst delay.

    Input: clean rows that still carry ``retrieved_on`` and ``created_utc``.
    A row is late when it was retrieved more than ``late_after_days`` after it
    was created.
    """
    delay = arrival_delay_micros()
    limit = F.lit(int(late_after_days * MICROS_PER_DAY))
    return (
        clean_with_arrival.select("subreddit", "year", "month", delay.alias("delay"))
        .groupBy("subreddit", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay").isNull()).alias("unparsed"),
            F.count_if(F.col("delay") > limit).alias("late"),
            (F.max("delay") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
        )
    )
