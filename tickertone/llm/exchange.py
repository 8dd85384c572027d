"""Values that repeat within a block of texts, asked for once by each block and answered by number.

A block is a piece of a partition, of a bounded number of text bytes (a longer text is a
block of its own). Its rows are packed into one compressed value, in which every
occurrence of a value is only a number, and the distinct values stand beside them. What
the whole table knows about a value then costs one row for each block that holds it,
however often it occurs there, so no frequent value burdens a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.llm.repeats import packed, unpacked
from tickertone.llm.staging import settled
from tickertone.llm.text import pieces

#: Bytes of text in a block.
BLOCK_BYTES = 12 << 20


def carried(docs: DataFrame, text: str, added: set[str]) -> tuple[DataFrame, list[str]]:
    """Columns ``row``, with all others in one so that no name can clash, and ``text``; and the others' names."""
    others = [c for c in docs.columns if c != text and c not in added]
    return docs.select(F.struct(F.lit(True).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("row"), F.col(f"`{text}`").alias("text")), others


def numbered(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    """A partition's blocks, each with a number that no other partition gives."""
    yield from enumerate(pieces(batches, limit=size), TaskContext.get().partitionId() << 32)


def in_numbers(rows: DataFrame, work: Callable[[pa.RecordBatch], tuple[dict, dict]], values: str, size: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of ``rows``: ``block``, ``rows`` (packed) and the columns ``values`` declares, one list for each block.

    ``work`` gets a block and returns the columns to pack and the lists of distinct values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in numbered(batches, size):
            columns, lists = work(piece)
            whole = lambda v: pa.LargeListArray.from_arrays(pa.array([0, len(v)], pa.int64()), v).cast(pa.list_(v.type))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "rows": pa.array([packed(columns)], pa.binary()),
                **{name: whole(v) for name, v in lists.items()},
            })

    return settled(rows.mapInArrow(run, f"block long, rows binary, {values}"))


def answered(blocks: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """Rows that ``finish`` makes of each block's unpacked rows and its answers (block, number, ...), sorted by number."""

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        return finish(unpacked(block["rows"][0].as_py()), found.sort_by("number"))

    blocks = blocks.select(F.col("block").alias("block"), "rows")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
