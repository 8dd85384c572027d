"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` places the way NumPy does.

    Scale, round to the nearest integer with ties to even, scale back. This is
    not ``round`` (half up on the decimal value) nor ``bround`` (half even on the
    decimal value): rounding the scaled double is what makes 0.04725 give 4.72
    percent and 0.12835 give 12.84.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def usable(col: Column) -> Column:
    """True for a double that is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)
