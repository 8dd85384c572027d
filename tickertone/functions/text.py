"""Text column expressions shared by the ticker finder and the scorers.

All of them run inside the JVM as built-in expressions, so they stay in
whole-stage code generation and never ship text to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A ticker candidate: 1 to 5 ASCII capitals with no Unicode letter, digit or
#: underscore directly before or after. '$', punctuation, emoji, combining marks,
#: variation selectors and joiners do not block a match, so "$AMD" and "AMD's"
#: give AMD while "AMD2", "éAMD" and "AMDXYZ" give nothing.
TICKER_PATTERN = r"(?<![\p{L}\p{N}_])([A-Z]{1,5})(?![\p{L}\p{N}_])"

#: A ticker candidate directly after a '$'.
CASHTAG_PATTERN = r"(?<=\$)" + TICKER_PATTERN

#: A dictionary token: a maximal run of two or more ASCII letters.
LETTER_RUN_PATTERN = r"[A-Za-z]{2,}"

#: The inflection suffixes the dictionary scorer strips, longest match first.
SUFFIX_PATTERN = r"(ING|ES|ED|S)$"


def ticker_candidates(body: Column) -> Column:
    """All ticker candidates of a text, in order, repeats included."""
    return F.regexp_extract_all(body, F.lit(TICKER_PATTERN), 1)


def letter_tokens(body: Column) -> Column:
    """Upper-cased runs of two or more ASCII letters, found without word boundaries."""
    return F.transform(F.regexp_extract_all(body, F.lit(LETTER_RUN_PATTERN), 0), F.upper)


def strip_suffix(token: Column) -> Column:
    """Strip one final ING, ES, ED or S; a token that is only the suffix stays whole."""
    return F.coalesce(F.nullif(F.regexp_replace(token, SUFFIX_PATTERN, ""), F.lit("")), token)


def normalize_symbol(symbol: Column) -> Column:
    """Trim surrounding whitespace (spaces, tabs, newlines) and upper-case.

    ``trim`` removes spaces only, so the whitespace class is stripped with a regex.
    """
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))
