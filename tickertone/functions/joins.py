"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table (rows) the jobs broadcast. Listings, dictionaries and
#: lexicons are fixed-size reference tables far below it.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the table's size.

    Counts at most ``max_rows + 1`` rows. A table within the bound is hinted for
    a broadcast hash join; a larger one is returned as is, so Spark plans a
    shuffle join (and adaptive execution can still pick a broadcast at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
