"""Small made-up tables for the text operators."""

import pytest
from pyspark.sql import functions as F

#: Rows that any text operator must take: null, empty, blank, odd letters, repeats.
ODD_TEXTS = [None, "", "  \n\t ", "one", "Ünï côdé ＄ \u00a0 nbsp\u2003space", "e\u0301 \u0301x", "same text twice", "same text twice", "x" * 50_000, "a " * 30_000]


@pytest.fixture(scope="session")
def table(spark):
    """A DataFrame with columns doc_id, text, and one whose name clashes with operators' own."""

    def make(texts, first=0, name="doc_id"):
        rows = [(first + i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, f"{name} long, text string").withColumn("source", F.lit("made up"))

    return make


@pytest.fixture(scope="session")
def odd_rows(table):
    return table(ODD_TEXTS)
