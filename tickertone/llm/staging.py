"""Intermediate results on shared storage, and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.session import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows in the shared checkpoint folder, where a lost executor can't take them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int, key: str = "doc_id") -> DataFrame:
    """Texts and label columns of at most ``rows`` labelled documents, picked by a hash of the key.

    Rows with a null in a label column or the key are left out, and a document that is
    labelled or stored more than once counts once. Only the picked keys, at most
    ``rows`` of them, are broadcast.
    """
    picked = labels.select(key, *columns).dropna().dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(rows)
    return docs.select(key, "text").join(F.broadcast(picked), key).dropDuplicates([key])


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Total size of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def in_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 16 << 20, total: int | None = None) -> DataFrame:
    """Add ``block``: a number that deals documents into groups of about ``size`` bytes, by a hash of the key and length.

    ``total`` is the size of all texts, if it is known.
    """
    total = text_bytes(docs, text) if total is None else total
    return docs.withColumn("block", F.pmod(F.xxhash64(key, F.length(text)), F.lit(int(total // size) + 1)).cast("int"))
