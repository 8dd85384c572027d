"""Readers and writers for the tables the jobs exchange."""

from tickertone.sources.tables import (
    read_daily_prices,
    read_forum_comments,
    read_polarity_words,
    read_symbol_listings,
    read_table,
    read_tone_words,
    read_valence_words,
)

__all__ = [
    "read_daily_prices",
    "read_forum_comments",
    "read_polarity_words",
    "read_symbol_listings",
    "read_table",
    "read_tone_words",
    "read_valence_words",
]
