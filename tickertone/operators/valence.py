"""Rule-based valence scorer (VADER-style, after Hutto and Gilbert, ICWSM 2014).

Per comment it returns ``neg``, ``neu``, ``pos`` and ``compound``. The text is
split on whitespace and surrounding punctuation is stripped from each token
(unless that leaves two characters or fewer, which keeps emoticons like ':)').
A token found in the valence lexicon (lower-cased) scores its mean valence,
adjusted by:

* emphasis: an all-capitals token in text that also has other tokens gains
  ``CAPS_BOOST`` in magnitude;
* boosters and dampeners among the three previous tokens (when those are not
  lexicon words themselves) add or remove ``BOOST`` in magnitude, scaled by
  1, 0.95 and 0.9 with distance;
* a negator among the three previous tokens multiplies by ``NEGATION``;
* 'but': scores before the first 'but' are halved, those after it gain 50%.

The sum gains ``EXCLAMATION`` per '!' (up to 4) and, for 2 or 3 '?', ``QUESTION``
each (``QUESTION_MANY`` for more), in the direction of its sign; then
``compound = s / sqrt(s^2 + 15)`` to 4 places. ``pos``, ``neg`` and ``neu`` are
shares of the total mass (a scored token weighs ``|valence| + 1``, any other
token 1), to 3 places.

All of it happens inside the row: the text is split once, each token is looked up in
the lexicon where it stands, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.wordlists import word_lookup
from tickertone.operators.records import RECORD_GROUP

#: Model label of the valence scorer.
VALENCE_MODEL = "VADER"

CAPS_BOOST = 0.733
BOOST = 0.293
NEGATION = -0.74
EXCLAMATION = 0.292
QUESTION = 0.18
QUESTION_MANY = 0.96
NORMALIZE_ALPHA = 15.0

#: Words that intensify the next sentiment word (from the published method).
BOOSTERS = (
    "absolutely amazingly awfully completely considerable considerably decidedly deeply effing enormous "
    "enormously entirely especially exceptional exceptionally extreme extremely fabulously flipping flippin "
    "frackin fracking fricking frickin frigging friggin fully fuckin fucking fuggin fugging greatly hella "
    "highly hugely incredible incredibly intensely major majorly more most particularly purely quite really "
    "remarkably so substantially thoroughly total totally tremendous tremendously uber unbelievably unusually "
    "utter utterly very"
).split()

#: Words that soften the next sentiment word (single-word entries of the published method).
DAMPENERS = (
    "almost barely hardly kinda kindof kind-of less little marginal marginally occasional occasionally "
    "partly scarce scarcely slight slightly somewhat sorta sortof sort-of"
).split()

#: Negating words (from the published method); any token containing "n't" negates too.
NEGATORS = (
    "aint arent cannot cant couldnt darent didnt doesnt ain't aren't can't couldn't daren't didn't doesn't "
    "dont hadnt hasnt havent isnt mightnt mustnt neither don't hadn't hasn't haven't isn't mightn't mustn't "
    "neednt needn't never none nope nor not nothing nowhere oughtnt shant shouldnt uhuh wasnt werent "
    "oughtn't shan't shouldn't uh-uh wasn't weren't without wont wouldnt won't wouldn't rarely seldom despite"
).split()

def _tokens(body: Column) -> Column:
    raw = F.filter(F.split(body, r"\s+"), lambda t: t != "")
    return F.transform(raw, lambda t: F.when(
        F.length(F.regexp_replace(t, r"^\p{Punct}+|\p{Punct}+$", "")) <= 2, t
    ).otherwise(F.regexp_replace(t, r"^\p{Punct}+|\p{Punct}+$", "")))


def _is_upper(token: Column) -> Column:
    # Python's str.isupper: has a cased letter and no lower-case letter.
    return token.rlike(r"\p{Lu}") & ~token.rlike(r"\p{Ll}")


def _marked(words: Column, valence_of) -> Column:
    """What the rules need to know about each token, found once for each."""
    def mark(token: Column) -> Column:
        low = F.lower(token)
        shift = F.when(low.isin(BOOSTERS), F.lit(BOOST)).when(low.isin(DAMPENERS), F.lit(-BOOST)).otherwise(F.lit(0.0))
        return F.struct(
            low.alias("low"), _is_upper(token).alias("upper"), valence_of(low)["mean_valence"].alias("valence"),
            shift.alias("shift"), (low.isin(NEGATORS) | low.contains("n't")).alias("negates"),
        )
    return F.transform(words, mark)


def _after(score: Column, before: Column, scale: Column, caps_differ: Column) -> Column:
    """The score of a word after one of the tokens before it: a booster shifts it, a negator flips it."""
    emphasis = F.when((before["shift"] != 0) & before["upper"] & caps_differ, F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
    shift = F.when(score < 0, -before["shift"]).otherwise(before["shift"]) + F.when(score > 0, emphasis).otherwise(-emphasis)
    flip = F.when(before["negates"], F.lit(NEGATION)).otherwise(F.lit(1.0))
    return F.when(before.isNull() | before["valence"].isNotNull(), score).otherwise((score + shift * scale) * flip)


def _token_scores(tokens: Column, caps_differ: Column, but_at: Column) -> Column:
    """Scores of the lexicon words of a text, in order."""
    def score(token: Column, at: Column) -> Column:
        own = F.when(token["shift"] != 0, F.lit(0.0)).otherwise(token["valence"])
        loud = F.when(token["upper"] & caps_differ, F.signum(own) * F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
        weight = F.when((but_at < 0) | (at == but_at), F.lit(1.0)).when(at < but_at, F.lit(0.5)).otherwise(F.lit(1.5))
        # A fold over the three tokens before, so that each step names the score so far only as a variable.
        before = F.array(*(F.struct(F.get(tokens, at - k).alias("token"), F.lit(scale).alias("scale")) for k, scale in ((1, 1.0), (2, 0.95), (3, 0.9))))
        adjusted = F.aggregate(before, own + loud, lambda so_far, b: _after(so_far, b["token"], b["scale"], caps_differ))
        return F.when(token["valence"].isNotNull(), adjusted * weight)
    return F.filter(F.transform(tokens, score), lambda s: s.isNotNull())


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def with_valence(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` and ``compound`` of each row's ``body``; a null body scores as an empty one.

    ``lexicon`` has ``token`` and ``mean_valence`` (the valence_words table). A token listed more
    than once has the mean of its values.
    """
    valence_of = word_lookup(lexicon.groupBy("token").agg(F.avg("mean_valence").alias("mean_valence")))
    body = F.coalesce("body", F.lit(""))
    tokens, scores = F.col("_tokens"), F.col("_scores")
    n_upper = F.size(F.filter(tokens, lambda t: t["upper"]))
    # Facts about the whole text get a step of their own, or they would be found again for each token.
    split = comments.withColumn("_tokens", _marked(_tokens(body), valence_of)).withColumns({
        "_caps": (n_upper > 0) & (n_upper < F.size(tokens)),
        "_but": F.array_position(F.transform(tokens, lambda t: t["low"]), "but") - 1,
    })
    scored = split.select(
        *comments.columns, F.size(tokens).alias("_n"), _token_scores(tokens, F.col("_caps"), F.col("_but")).alias("_scores"),
        F.least(F.regexp_count(body, F.lit("!")), F.lit(4)).alias("_bangs"), F.regexp_count(body, F.lit(r"\?")).alias("_questions"),
    )
    summed = scored.select(
        *comments.columns, "_n", _total(scores).alias("_sum"),
        _total(F.transform(F.filter(scores, lambda s: s > 0), lambda s: s + 1)).alias("_pos"),
        _total(F.transform(F.filter(scores, lambda s: s < 0), lambda s: 1 - s)).alias("_neg"),
        F.size(F.filter(scores, lambda s: s != 0)).alias("_scored"),
        (F.col("_bangs") * F.lit(EXCLAMATION) + F.when(F.col("_questions") > 3, F.lit(QUESTION_MANY)).when(
            F.col("_questions") > 1, F.col("_questions") * F.lit(QUESTION)).otherwise(F.lit(0.0))).alias("_emphasis"),
    )
    pos, neg, emphasis = F.col("_pos"), F.col("_neg"), F.col("_emphasis")
    weighed = summed.select(
        *comments.columns, "_n", "_scored", (F.col("_sum") + F.signum("_sum") * emphasis).alias("_sum"),
        F.when(pos > neg, pos + emphasis).otherwise(pos).alias("_pos"), F.when(neg > pos, neg + emphasis).otherwise(neg).alias("_neg"),
        (F.col("_n") - F.col("_scored")).cast("double").alias("_rest"),
    )
    mass, total, has_score = F.col("_pos") + F.col("_neg") + F.col("_rest"), F.col("_sum"), F.col("_scored") > 0
    share = lambda part, otherwise: F.when(has_score, F.round(F.col(part) / mass, 3)).otherwise(otherwise)
    return weighed.select(
        *comments.columns,
        share("_neg", F.lit(0.0)).alias("neg"),
        share("_rest", F.when(F.col("_n") > 0, F.lit(1.0)).otherwise(F.lit(0.0))).alias("neu"),
        share("_pos", F.lit(0.0)).alias("pos"),
        F.when(has_score, F.round(total / F.sqrt(total * total + F.lit(NORMALIZE_ALPHA)), 4)).otherwise(F.lit(0.0)).alias("compound"),
    )


def valence_records(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct clean record: ``copies``, ``neg``, ``neu``, ``pos``, ``compound``. Texts are scored before the shuffle."""
    scores = ("neg", "neu", "pos", "compound")
    return with_valence(clean.select(*RECORD_GROUP, "body"), lexicon).groupBy(*RECORD_GROUP).agg(
        F.count("*").alias("copies"), *(F.any_value(s).alias(s) for s in scores)
    )
