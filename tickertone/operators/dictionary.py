"""The tone-dictionary scorer: word sets, token stems and per-comment tone.

Tokens are runs of two or more ASCII letters, upper-cased; one inflection
suffix is stripped and only that stem is looked up (the dictionary itself is
not stemmed, so LOSSES hits LOSS while LOSS becomes LOS and misses). Tone is
(positive - negative) / (positive + negative), 0.0 without hits; negation is
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import safe_divide
from tickertone.functions.text import letter_tokens, strip_suffix

#: Model label of the dictionary scorer.
DICTIONARY_MODEL = "LM"


def word_sets(tone_words: DataFrame) -> DataFrame:
    """One row per upper-cased (untrimmed) dictionary word with its two flags.

    A word is positive when any of its rows has positive > 0, negative likewise;
    zero and negative flag values (a removal year) do not count. A word can be
    both, and words with neither flag are still listed.
    """
    return tone_words.groupBy(F.upper("word").alias("word_key")).agg(
        F.bool_or(F.col("positive") > 0).alias("is_positive"),
        F.bool_or(F.col("negative") > 0).alias("is_negative"),
    )


def stems(body: Column) -> Column:
    """Array of the stems of a body's tokens, in order."""
    return F.transform(letter_tokens(body), strip_suffix)


def token_stems(clean: DataFrame) -> DataFrame:
    """One row per token occurrence of each clean row, with its position and stem."""
    return (
        clean.select("comment_id", F.posexplode(letter_tokens(F.col("body"))).alias("position", "token"))
        .select("comment_id", F.col("position").cast("int").alias("position"), "token", strip_suffix(F.col("token")).alias("stem"))
    )


def tone(positive: Column, negative: Column) -> Column:
    """(positive - negative) / (positive + negative), 0.0 when both are 0."""
    return F.coalesce(safe_divide((positive - negative).cast("double"), (positive + negative).cast("double")), F.lit(0.0))
