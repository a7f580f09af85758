"""Financial column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_return(start: Column | str, end: Column | str) -> Column:
    """end / start - 1 as a fraction; NULL when start is zero (no error under ANSI mode)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.try_divide(end, start) - F.lit(1.0)


def usable_factor(col: Column | str) -> Column:
    """A ranking factor that can enter a screen: present, a number, and positive.

    NaN is excluded explicitly because Spark orders NaN above every number.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0))
