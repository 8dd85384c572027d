"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan over more tasks when it has too few partitions.

    A large dump is read as many file splits, so this returns it untouched and
    adds no shuffle. A small input stored as a single row group would
    otherwise put all of the text work on one core; only then is it spread to
    the session's default parallelism.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
