"""The symbol universe and the listing lines it rejects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import normalize_symbol

#: Symbols never treated as tickers: the 26 single letters and common words,
#: slang and abbreviations that collide with listed symbols.
EXCLUDED_WORDS = (
    "AI ALL AM AND ARE AS AT BB BE BEST BY CAN CRE DD DM DO EU FOR GL GO HAS ICE IMO IP IRS IT LINK "
    "LOVE MAN MS NOW OC ON OP OPEN OR OS PC PM RDDT RH RSI SEE SI SNAP SO SUN TV UI UK UP WAS WTF YOU"
).split()
EXCLUDED_LETTERS = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
DEFAULT_EXCLUSIONS = tuple(EXCLUDED_LETTERS + EXCLUDED_WORDS)

#: What a symbol must look like to ever be matched in text.
MATCHABLE_SYMBOL = r"^[A-Z]{1,5}$"


def symbol_universe(listings: DataFrame, exclusions: Iterable[str] = DEFAULT_EXCLUSIONS) -> DataFrame:
    """Distinct valid tickers: every listing's symbol normalised, less the exclusions.

    Symbols are trimmed of surrounding whitespace and upper-cased; null and
    empty results are dropped. Anything else stays as written ('NA', 'N/A',
    dotted and caret classes), whichever exchange lists it and however often.
    """
    symbol = normalize_symbol(F.col("symbol"))
    return (
        listings.select(symbol.alias("symbol"))
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .where(~F.col("symbol").isin(list(exclusions)))
        .distinct()
    )


def listing_rejects(listings: DataFrame, exclusions: Iterable[str] = DEFAULT_EXCLUSIONS) -> DataFrame:
    """Listing lines that contribute no usable ticker, with the reason.

    Reasons, first applicable: 'blank' (null or empty after normalising),
    'excluded' (an exclusion), 'unmatchable' (not 1 to 5 capitals A-Z, so it can
    never be found in text). Repeated lines stay repeated.
    """
    normalized = normalize_symbol(F.col("symbol"))
    blank = normalized.isNull() | (normalized == "")
    reason = (
        F.when(blank, F.lit("blank"))
        .when(normalized.isin(list(exclusions)), F.lit("excluded"))
        .when(~normalized.rlike(MATCHABLE_SYMBOL), F.lit("unmatchable"))
    )
    return (
        listings.select(
            "exchange", "symbol",
            F.when(~blank, normalized).alias("normalized"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
