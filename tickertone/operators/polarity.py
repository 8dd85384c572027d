"""Pattern-style polarity scorer (after De Smedt and Daelemans, JMLR 2012).

Tokens are lower-cased runs of letters and apostrophes, and runs of '!'. Each
lexicon word has the mean polarity and intensity of its senses; adverbs (part
of speech 'RB') are modifiers. The text is scored as a mean over phrases:

* a known word starts a phrase, or joins the phrase of a modifier before it; a
  phrase's polarity is its last word's, multiplied by the intensity of the
  modifier before that and clamped to [-1, 1], so of several modifiers in a row
  the last one counts;
* a negator before a phrase's word multiplies the phrase's polarity by
  ``NEGATION`` and inverts the intensity that this word hands on (0 stays 0);
  a negator after a modifier ("really not good") negates the modifier's phrase;
* one-letter words do not part a negator from what it negates, nor words of up
  to two letters a modifier from what it modifies ("not a good", "very, so good");
* each '!' multiplies the polarity of the last phrase before it by
  ``EXCLAMATION`` (clamped);
* the polarity of a text is the mean over its phrases, 0.0 without any.

All of it is one fold over the tokens inside the row: nothing is exploded,
joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.numeric import safe_divide
from tickertone.functions.wordlists import word_lookup
from tickertone.operators.records import RECORD_GROUP

#: Model label of the polarity scorer.
POLARITY_MODEL = "TextBlob"

NEGATION = -0.5
EXCLAMATION = 1.25
#: Words that negate the phrase after them; any token ending in "n't" negates too.
NEGATORS = ("no", "not", "never", "n't")
#: Part of speech of the modifiers.
MODIFIER_POS = "RB"

_TOKEN_PATTERN = r"[\p{L}']+|!+"


def polarity_lexicon(words: DataFrame) -> DataFrame:
    """One row per word: mean polarity and intensity of its senses, and whether it modifies."""
    return words.groupBy("word").agg(
        F.avg("polarity").alias("polarity"),
        F.avg("intensity").alias("intensity"),
        F.bool_or(F.col("pos") == MODIFIER_POS).alias("is_modifier"),
    )


def _clamp(x: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))


def _negator(token: Column) -> Column:
    return token.isin(list(NEGATORS)) | token.endswith("n't")


def _state(phrases: Column, total: Column, polarity: Column, intensity: Column, negated: Column, modified: Column, negator: Column) -> Column:
    """Where the fold stands: closed phrases, the open one, and what waits for the next word."""
    return F.struct(
        phrases.alias("phrases"), total.alias("total"), polarity.alias("polarity"), intensity.alias("intensity"),
        negated.alias("negated"), modified.alias("modified"), negator.alias("negator"),
    )


def _phrase_value(state: Column) -> Column:
    return state["polarity"] * F.when(state["negated"], F.lit(NEGATION)).otherwise(F.lit(1.0))


def _after_known(state: Column, token: Column) -> Column:
    entry, joins = token["entry"], state["modified"]
    handed_on = F.when(state["negator"], F.coalesce(safe_divide(F.lit(1.0), entry["intensity"]), F.lit(0.0))).otherwise(entry["intensity"])
    return _state(
        state["phrases"] + F.when(joins, 0).otherwise(1),
        state["total"] + F.when(joins, F.lit(0.0)).otherwise(_phrase_value(state)),
        F.when(joins, _clamp(entry["polarity"] * state["intensity"])).otherwise(entry["polarity"]),
        handed_on, state["negator"] | (joins & state["negated"]), entry["is_modifier"], token["negates"],
    )


def _after_unknown(state: Column, token: Column) -> Column:
    negator = token["negates"] | (state["negator"] & (token["length"] <= 1))
    taken = negator & state["modified"]
    return _state(
        state["phrases"], state["total"], state["polarity"], state["intensity"], state["negated"] | taken,
        state["modified"] & (taken | (token["length"] <= 2)), negator & ~taken,
    )


def _after_marks(state: Column, token: Column) -> Column:
    louder = F.when(state["polarity"] == 0, F.lit(0.0)).otherwise(_clamp(state["polarity"] * F.pow(F.lit(EXCLAMATION), token["length"])))
    return _state(state["phrases"], state["total"], louder, *(state[c] for c in ("intensity", "negated", "modified", "negator")))


def with_polarity(comments: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``polarity``, the mean phrase polarity of each row's ``body``; a null body scores 0.0."""
    entry_of = word_lookup(polarity_lexicon(words))
    tokens = F.transform(F.regexp_extract_all(F.lower(F.coalesce("body", F.lit(""))), F.lit(_TOKEN_PATTERN), 0), lambda w: F.struct(
        entry_of(w).alias("entry"), _negator(w).alias("negates"), F.length(w).alias("length"), w.startswith("!").alias("marks")))
    # The open phrase is empty at first and worth 0.0, so closing it changes nothing.
    start = _state(F.lit(0), F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(False), F.lit(False), F.lit(False))
    step = lambda state, token: F.when(token["marks"], _after_marks(state, token)).when(
        token["entry"].isNotNull(), _after_known(state, token)).otherwise(_after_unknown(state, token))
    mean = lambda end: F.coalesce(safe_divide(end["total"] + _phrase_value(end), end["phrases"]), F.lit(0.0))
    return comments.withColumn("polarity", F.aggregate(tokens, start, step, mean))


def polarity_records(clean: DataFrame, words: DataFrame) -> DataFrame:
    """Per distinct clean record: ``copies`` and ``polarity``. Texts are scored before the shuffle."""
    return with_polarity(clean.select(*RECORD_GROUP, "body"), words).groupBy(*RECORD_GROUP).agg(
        F.count("*").alias("copies"), F.any_value("polarity").alias("polarity")
    )
