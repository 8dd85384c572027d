"""Queries that apply the text operators to the tables of one data folder.

``data_dir`` holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, ...), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding, ...) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import alignment, bpe, byte_bpe, context_tree, decontamination, fm_index, minhash, quality, runs, suffix_array, toxicity, url_filter, vectors
from tickertone.llm.staging import labelled_sample

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Regional rules: a host with its subdomains, the start of a path, and what becomes of its pages.
REGION_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]

TOXIC_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fixed share of the rows, by their key: a number from 0 to ``folds`` - 1."""
    return F.crc32(F.col(key).cast("string")) % folds


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = bpe.encode_and_decode(table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), REGION_RULES).drop("url")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """A model fitted on labelled documents outside the held-out fold."""
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    return toxicity.fit_on(labelled_sample(table(spark, data_dir, "documents"), labels, ["toxic"], toxicity.SAMPLE_ROWS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it lay outside the model's reach when that was fitted."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_texts(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and its chance to be well written.

    Grades: 0 for low quality, 1 for good but toxic, 2 for good and clean texts.
    """
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    graded = labels.select("doc_id", F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic")).alias("grade"))
    model = quality.fit_on(labelled_sample(docs, graded, ["grade"], quality.SAMPLE_ROWS))
    return quality.grade_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and which items those are."""
    found = decontamination.decontaminate(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count, group of near copies and whether it is kept, for every document."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group of near copies and whether it is kept, for every vector."""
    return vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte model and under word frequencies learnt from six of seven folds."""
    return context_tree.score_texts(table(spark, data_dir, "documents"), fold("doc_id", 7) != 2)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that also start in an earlier one."""
    return suffix_array.remove_repeated_bytes(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", digest(F.col("kept")).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without windows of 20 words that also start earlier."""
    return fm_index.remove_repeated_words(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"),
    )


def byte_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under a byte-level vocabulary, and digests of its ids and of the bytes decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_RANKS_FILE)
    found = byte_bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), path, decoded="decoded")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links between the tokens that two tokenizers make of every document, and how firm the links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment.align(docs, os.path.join(folder, BYTE_TOKENIZER_FILE), os.path.join(folder, PIECE_MODEL_FILE), digests=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs in every text, the longest of them, and digests of all runs and of the text without repeated periods."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_sort("runs", lambda a, b: F.when(a.length != b.length, F.signum(b.length - a.length)).when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period)).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", F.get(longest, F.lit(0)).alias("top"), F.array_join(lines, "").alias("lines")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        digest(F.col("lines")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
