"""Versioned tables for merges that must be idempotent.

A merge writes the whole merged table as a new numbered version folder
(``version=<n>``). Streaming merges number versions by micro-batch id, so a
replayed batch rewrites the same version from the same inputs and nothing is
applied twice. A version counts once its ``_SUCCESS`` file is there, so one whose
write died is invisible.

A keyed table that grows without bound is not rewritten for each batch: ``merge_batch``
writes the batch's own rows under its number and merges them into the whole only once in
``merge_every`` batches. ``read_keyed`` lays the batches not merged yet over the last merged
version.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"version=(\d+)")


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"version={version:012d}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write ended, ascending."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    found = ((_VERSION.fullmatch(s.getPath().getName()), s.getPath()) for s in store.listStatus(folder))
    return sorted(int(m.group(1)) for m, path in found if m and store.exists(hadoop.Path(path, "_SUCCESS")))


def read_version(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """The newest committed version (older than ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the table, replacing a half-done earlier attempt."""
    df.write.mode("overwrite").parquet(version_path(root, version))


def _part(root: str, name: str) -> str:
    return os.path.join(root, name)


def read_keyed(spark: SparkSession, root: str, schema: StructType, latest: Callable[[DataFrame], DataFrame],
               merged_before: int | None = None) -> DataFrame | None:
    """The keyed table with all batches that have ended, or None without any.

    ``latest`` reduces rows to the valid one of each key. Only versions merged before the batch
    ``merged_before`` are used, if it is given.
    """
    merged = [v for v in committed_versions(spark, _part(root, "merged")) if merged_before is None or v < merged_before]
    last = merged[-1] if merged else -1
    waiting = [version_path(_part(root, "batches"), v) for v in committed_versions(spark, _part(root, "batches")) if v > last]
    whole = [version_path(_part(root, "merged"), last)] if merged else []
    if not whole and not waiting:
        return None
    rows = spark.read.schema(schema).parquet(*whole, *waiting)
    return latest(rows) if waiting else rows


def merge_batch(batch: DataFrame, root: str, number: int, latest: Callable[[DataFrame], DataFrame], merge_every: int) -> list[str]:
    """Add batch ``number`` to the keyed table; a replayed batch replaces itself. Returns the folders written.

    The work is in proportion to the batch, but for every ``merge_every``-th one, which writes the merged table.
    """
    write_version(latest(batch), _part(root, "batches"), number)
    written = [version_path(_part(root, "batches"), number)]
    if (number + 1) % merge_every == 0:
        table = read_keyed(batch.sparkSession, root, batch.schema, latest, merged_before=number)
        write_version(table, _part(root, "merged"), number)
        written.append(version_path(_part(root, "merged"), number))
    return written


def next_batch(spark: SparkSession, root: str) -> int:
    """Number for a batch that comes after all that have ended."""
    return max(committed_versions(spark, _part(root, "batches")), default=-1) + 1


def drop_folders(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that the caller wrote in this run and no longer needs."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for folder in folders:
        path = hadoop.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
