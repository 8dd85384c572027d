"""Per-record ticker finding and dictionary scoring in a single pass.

A comment's tickers and its dictionary tone both come from looking up pieces of
its body in small reference tables. Both kinds of piece (distinct ticker
candidates and token stems) go into one array, are exploded once, probed
against one broadcast lookup table, and folded back per dump record in one
hash aggregate. So the body column is scanned once and shuffled never: only
counts and a sorted ticker array per record cross the network.

Records are keyed by (comment_id, retrieved_on); rows equal on both are
identical copies. The aggregate counts the copies (``copies``) and divides them
out of the hit counts, so a record delivered many times is partially aggregated
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.joins import broadcast_if_small
from tickertone.functions.text import ticker_candidates
from tickertone.operators.comments import RECORD_KEY
from tickertone.operators.dictionary import stems, tone

#: Columns that identify a record and the month it counts toward.
RECORD_GROUP = RECORD_KEY + ["subreddit", "year", "month"]

_TICKER = "T"
_WORD = "W"


def _lookup(universe: DataFrame | None, words: DataFrame | None) -> DataFrame:
    parts = []
    if universe is not None:
        parts.append(universe.select(
            F.lit(_TICKER).alias("kind"), F.col("symbol").alias("text"),
            F.lit(True).alias("listed"), F.lit(False).alias("is_positive"), F.lit(False).alias("is_negative"),
        ))
    if words is not None:
        parts.append(words.select(
            F.lit(_WORD).alias("kind"), F.col("word_key").alias("text"),
            F.lit(False).alias("listed"), F.col("is_positive"), F.col("is_negative"),
        ))
    lookup = parts[0]
    for part in parts[1:]:
        lookup = lookup.unionByName(part)
    return lookup


def score_records(clean: DataFrame, universe: DataFrame | None = None, words: DataFrame | None = None) -> DataFrame:
    """One row per distinct clean record with its tickers and/or dictionary tone.

    ``clean`` holds clean rows with ``comment_id``, ``retrieved_on``,
    ``subreddit``, ``year``, ``month`` and ``body``. With a ``universe``
    (column ``symbol``) the output has ``tickers``: the sorted distinct
    candidates that are valid symbols. With ``words`` (``word_sets`` output) it
    has ``positive``, ``negative`` and ``sentiment``. ``copies`` is the number of
    identical rows of the record.
    """
    if universe is None and words is None:
        raise ValueError("give a universe, a word table or both")
    body = F.col("body")
    items = []
    if universe is not None:
        items.append(F.transform(
            F.array_distinct(ticker_candidates(body)),
            lambda c: F.struct(F.lit(_TICKER).alias("kind"), c.alias("text")),
        ))
    if words is not None:
        items.append(F.transform(stems(body), lambda s: F.struct(F.lit(_WORD).alias("kind"), s.alias("text"))))
    all_items = items[0] if len(items) == 1 else F.concat(*items)

    exploded = clean.select(*RECORD_GROUP, F.posexplode_outer(all_items).alias("position", "item")).select(
        *RECORD_GROUP, "position", F.col("item.kind").alias("kind"), F.col("item.text").alias("text")
    )
    lookup = broadcast_if_small(_lookup(universe, words))
    joined = exploded.join(lookup, on=["kind", "text"], how="left")

    first_piece = F.col("position").isNull() | (F.col("position") == 0)
    listed = F.coalesce(F.col("listed"), F.lit(False))
    positive = F.coalesce(F.col("is_positive"), F.lit(False))
    negative = F.coalesce(F.col("is_negative"), F.lit(False))
    relevant = joined.where(first_piece | listed | positive | negative)

    aggs = [F.count_if(first_piece).alias("copies")]
    if universe is not None:
        aggs.append(F.sort_array(F.collect_set(F.when(listed, F.col("text")))).alias("tickers"))
    if words is not None:
        aggs += [F.count_if(positive).alias("_pos_hits"), F.count_if(negative).alias("_neg_hits")]
    records = relevant.groupBy(*RECORD_GROUP).agg(*aggs)

    if words is not None:
        records = (
            records
            .withColumn("positive", (F.col("_pos_hits") / F.col("copies")).cast("long"))
            .withColumn("negative", (F.col("_neg_hits") / F.col("copies")).cast("long"))
            .withColumn("sentiment", tone(F.col("positive"), F.col("negative")))
            .drop("_pos_hits", "_neg_hits")
        )
    return records


def rows_with_records(clean: DataFrame, records: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Give every clean row (copies included) its record's results, beside its own columns ``carried``.

    An equi-join on the record key, in which nulls equal each other: both sides hash-partition on it, and
    adaptive execution splits a hot key's partition across tasks.
    """
    rows = clean.select(*RECORD_GROUP, *carried).alias("rows")
    found = records.drop("copies").alias("found")
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"found.{c}")) for c in RECORD_GROUP]
    return rows.join(found, same).select("rows.*", *(F.col(f"found.{c}") for c in found.columns if c not in RECORD_GROUP))
