"""Time column expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epoch seconds as text: digits with an optional fractional part.
EPOCH_TEXT_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

MICROS_PER_DAY = 86_400_000_000


def epoch_micros_from_text(text: Column) -> Column:
    """Epoch microseconds (bigint) from epoch-seconds text; null if unparsable."""
    return F.when(
        text.rlike(EPOCH_TEXT_PATTERN),
        (text.try_cast("decimal(38,6)") * F.lit(1_000_000)).try_cast("bigint"),
    )


def utc_date_from_micros(micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def ntz_epoch_micros(ts: Column) -> Column:
    """Epoch microseconds of a TIMESTAMP_NTZ value read as UTC wall time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)
