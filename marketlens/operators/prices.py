"""Operators over the raw price feed.

The feed mixes one end-of-day row per stock with dense intraday quotes for a
benchmark fund, and carries repeats, re-deliveries and corrections. Everything
here reduces it with aggregates that Spark combines map-side (``max`` over a
struct, counts), so a symbol holding a large share of all rows never lands whole
in one task: each map task ships at most one partial row per output key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import days_after, strip_space, trade_day

LATE_AFTER_DAYS = 3.0


def priced(prices: DataFrame) -> DataFrame:
    """Rows that carry a close."""
    return prices.where(F.col("close").isNotNull())


def _latest_quote() -> F.Column:
    # Struct ordering compares fields left to right: the latest date wins, and
    # among rows at exactly that date the highest close.
    return F.max(F.struct(F.col("date"), F.col("close")))


def dedup_prices(prices: DataFrame) -> DataFrame:
    """One close per symbol and quote time: the highest delivered close, with the row count."""
    return (
        priced(prices)
        .groupBy("symbol", "date")
        .agg(F.max("close").alias("close"), F.count(F.lit(1)).alias("n_rows"))
    )


def daily_last_close(prices: DataFrame) -> DataFrame:
    """End-of-day close per symbol and trading day; intraday quotes fold into their day."""
    return (
        priced(prices)
        .groupBy("symbol", trade_day("date").alias("trade_day"))
        .agg(_latest_quote().alias("last"), F.count(F.lit(1)).alias("n_quotes"))
        .select(
            "symbol",
            "trade_day",
            F.col("last.date").alias("last_date"),
            F.col("last.close").alias("close"),
            "n_quotes",
        )
    )


def year_end_close(prices: DataFrame) -> DataFrame:
    """Latest observed date of each symbol in each calendar year, with the close at that date."""
    return (
        priced(prices)
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(_latest_quote().alias("last"))
        .select(
            "symbol",
            "year",
            F.col("last.date").alias("last_date"),
            F.col("last.close").alias("close"),
        )
    )


def latest_version() -> F.Column:
    """Winner of one symbol and date across deliveries: greatest loaded_at, then the
    highest close with NULL lowest; the remaining fields ride along in the struct so
    the choice is one map-side-combinable ``max``."""
    return F.max(
        F.struct(
            F.col("loaded_at"),
            F.col("close").isNotNull().alias("has_close"),
            F.col("close"),
            F.col("open"),
            F.col("low"),
            F.col("high"),
            F.col("volume"),
        )
    )


UPSERT_COLUMNS = ["symbol", "date", "open", "close", "low", "high", "volume", "loaded_at"]


def current_prices(prices: DataFrame) -> DataFrame:
    """Merge all deliveries: one row per symbol and date, the latest-loaded row winning.

    The merge is a max over a total order, so it is associative, commutative and
    idempotent: any grouping or order of deliveries, or a replayed one, gives the
    same table.
    """
    return (
        prices.groupBy("symbol", "date")
        .agg(latest_version().alias("w"))
        .select(
            "symbol",
            "date",
            F.col("w.open").alias("open"),
            F.col("w.close").alias("close"),
            F.col("w.low").alias("low"),
            F.col("w.high").alias("high"),
            F.col("w.volume").alias("volume"),
            F.col("w.loaded_at").alias("loaded_at"),
        )
    )


def prices_as_of(prices: DataFrame, as_of) -> DataFrame:
    """The merged price table as it stood at load time ``as_of`` (inclusive)."""
    return current_prices(prices.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz")))


def price_corrections(prices: DataFrame) -> DataFrame:
    """Symbol and quote times whose close was delivered with more than one value."""
    return (
        priced(prices)
        .groupBy("symbol", "date")
        .agg(
            F.count_distinct("close").alias("n_versions"),
            # earliest-loaded row, ties to the lowest close
            F.min(F.struct("loaded_at", "close")).alias("first"),
            # latest-loaded row, ties to the highest close
            F.max(F.struct("loaded_at", "close")).alias("last"),
        )
        .where(F.col("n_versions") > 1)
        .select(
            "symbol",
            "date",
            "n_versions",
            F.col("first.loaded_at").alias("first_loaded_at"),
            F.col("first.close").alias("first_close"),
            F.col("last.loaded_at").alias("last_loaded_at"),
            F.col("last.close").alias("last_close"),
        )
    )


def late_arrivals(prices: DataFrame, late_after_days: float = LATE_AFTER_DAYS) -> DataFrame:
    """Per trading day: rows delivered, rows later than ``late_after_days``, worst delay."""
    day = trade_day("date")
    delay = days_after(day, F.col("loaded_at"))
    return (
        prices.select(day.alias("trade_day"), delay.alias("delay"))
        .groupBy("trade_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > F.lit(late_after_days)).alias("n_late"),
            F.max("delay").alias("max_delay_days"),
        )
    )


# Reasons a price row is quarantined, in the order they are tested.
PRICE_REASONS = ("bad_symbol", "null_close", "nonpositive_close", "high_below_low", "close_outside_range")


def price_reason() -> F.Column:
    """First reason a price row cannot be trusted, or NULL for a clean row."""
    sym, close, low, high = F.col("symbol"), F.col("close"), F.col("low"), F.col("high")
    both = high.isNotNull() & low.isNotNull()
    return (
        F.when(sym != F.upper(strip_space(sym)), F.lit("bad_symbol"))
        .when(close.isNull(), F.lit("null_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
        .when(both & (high < low), F.lit("high_below_low"))
        .when(both & ((close < low) | (close > high)), F.lit("close_outside_range"))
    )


def tag_price_rows(prices: DataFrame) -> DataFrame:
    """Add the quarantine ``reason`` (NULL when clean) to every row."""
    return prices.withColumn("reason", price_reason())


def trusted_daily_closes(prices: DataFrame) -> DataFrame:
    """End-of-day closes from the rows that pass every check and whose close is a finite number."""
    clean = tag_price_rows(prices).where(F.col("reason").isNull() & (F.col("close") < float("inf")))
    return daily_last_close(clean)


QUARANTINE_COLUMNS = ["symbol", "date", "close", "loaded_at", "reason"]


def series_profile(prices: DataFrame) -> DataFrame:
    """Per-symbol profile of a price history: size, span, year coverage, missing closes, repeats.

    Exact repeats are counted by first grouping on every column (NULLs compare
    equal there); the per-symbol figures then come from those distinct rows.
    """
    distinct_rows = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("copies"))
    has_close = F.col("close").isNotNull()
    return distinct_rows.groupBy("symbol").agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct(F.when(has_close, F.col("date"))).alias("n_dates"),
        F.min(F.when(has_close, F.col("date"))).alias("first_date"),
        F.max(F.when(has_close, F.col("date"))).alias("last_date"),
        F.coalesce(F.sum(F.when(~has_close, F.col("copies"))), F.lit(0)).alias("n_null_close"),
        F.count_distinct(F.when(has_close, F.year("date"))).alias("n_years"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
    )


def symbol_year_gaps(prices: DataFrame) -> DataFrame:
    """Calendar years missing strictly inside each symbol's priced history."""
    years = priced(prices).select("symbol", F.year("date").alias("year")).distinct()
    spans = years.groupBy("symbol").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.collect_set("year").alias("seen"),
    )
    # One row per symbol, holding at most its span of years: bounded by the
    # calendar, not by the number of quotes.
    return spans.select(
        "symbol",
        F.explode(
            F.array_except(F.sequence(F.col("first_year"), F.col("last_year")), F.col("seen"))
        ).alias("missing_year"),
    )
