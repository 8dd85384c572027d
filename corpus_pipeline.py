"""From raw documents to training tokens, in five stages that each write a table.

``run(spark, data_dir)`` sends the ``documents`` table (doc_id, text and any other
columns) through ``STAGES``. Every stage takes what the one before kept, drops or mends
documents, and returns the same columns; the last adds token ids and the text decoded
from them. Other columns pass through whatever their names are. Null and empty texts are
clean and stay. Rows without a doc_id are never taken for copies. Rows that repeat a doc_id are one document
and share its fate. An empty table stays empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import bpe, decontamination, minhash, queries, suffix_array, toxicity
from tickertone.session import shared_dir

#: Near copies share four fifths of their five-word shingles.
SHINGLE, LEAST_PERCENT = 5, 80
#: A document goes if more than this share of its words stands in benchmark items.
MOST_BENCHMARK = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that their names can't clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))).alias("_others"))


def _restored(found: DataFrame, columns: list[str], text: Column, changed: Column) -> DataFrame:
    """The documents' own columns again, with the text as it is now."""
    other = lambda c: F.col("_others").getField(c)
    own = {"doc_id": F.col("doc_id"), "text": F.when(changed, text).otherwise(F.col("text"))}
    if "n_chars" in columns:
        own["n_chars"] = F.when(changed, F.length(text)).otherwise(other("n_chars")).cast("long")
    return found.select(*(own.get(c, other(c)).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model finds clean."""
    scored = toxicity.score_texts(_packed(docs), queries.toxicity_model(spark, data_dir))
    return _restored(scored.where(F.col("score") < queries.TOXIC_FROM), docs.columns, F.col("text"), F.lit(False))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    del spark, data_dir
    copies = minhash.near_duplicates(docs, SHINGLE, LEAST_PERCENT).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has too; documents of which nothing is left go."""
    del spark, data_dir
    found = suffix_array.cut_repeated_passages(_packed(docs))
    changed = F.col("n_removed") > 0
    return _restored(found.where(~changed | F.col("cleaned").rlike(r"\S")), docs.columns, F.col("cleaned"), changed)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of benchmark items; documents that mostly consist of them go."""
    found = decontamination.decontaminate(_packed(docs), queries.table(spark, data_dir, "benchmark"))
    return _restored(found.where(F.col("n_hit") <= MOST_BENCHMARK * F.col("n_words")), docs.columns, F.col("cleaned"), F.col("n_hit") > 0)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids and the text decoded from them."""
    del spark, data_dir
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    return bpe.encode_and_decode(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the documents through all stages; each stage's table is written to shared storage and read again."""
    docs = queries.table(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
