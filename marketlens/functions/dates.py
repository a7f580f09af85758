"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A US-style period end: two-digit month, two-digit day, four-digit year.
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
US_DATE_FORMAT = "MM/dd/yyyy"

MICROS_PER_DAY = 86_400_000_000


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def parse_us_date(col: Column | str, fmt: str = US_DATE_FORMAT, pattern: str = US_DATE_PATTERN) -> Column:
    """Parse MM/dd/yyyy text into a date; anything else (ISO, two-digit years, 'N/A',
    impossible dates such as month 13) becomes NULL instead of failing the job."""
    text = strip_space(col)
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def trade_day(col: Column | str = "date") -> Column:
    """Calendar date of a quote time."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def days_after(start_day: Column, ts: Column) -> Column:
    """Fractional days from midnight of ``start_day`` to timestamp ``ts``."""
    micros = F.timestamp_diff("MICROSECOND", start_day.cast("timestamp_ntz"), ts)
    return micros / F.lit(float(MICROS_PER_DAY))
