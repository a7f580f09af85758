"""Forward annual returns ("ROI") from year-end closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.finance import simple_return
from marketlens.operators.prices import year_end_close

RETURN_COLUMNS = ["year", "symbol", "last_date", "close", "next_year", "next_close", "roi"]


def pair_next_year(year_end: DataFrame) -> DataFrame:
    """Pair each symbol-year's close with the following calendar year's close.

    ``lead`` over the symbol's years replaces a self-join; the check on the year
    keeps a missing year from being bridged. The window runs over one row per
    symbol and year, so even the most heavily quoted symbol is a handful of rows.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("year")
    nxt = year_end.select(
        "*",
        F.lead("year").over(by_symbol).alias("_next_year"),
        F.lead("close").over(by_symbol).alias("next_close"),
    )
    return nxt.where(F.col("_next_year") == F.col("year") + 1).select(
        "year",
        "symbol",
        "last_date",
        "close",
        (F.col("year") + 1).alias("next_year"),
        "next_close",
        simple_return("close", "next_close").alias("roi"),
    )


def annual_returns(prices: DataFrame) -> DataFrame:
    """Forward one-year return for every symbol and calendar year with a year-end in the next year."""
    return pair_next_year(year_end_close(prices))
