"""Yearly-rebalanced long/short portfolios picked on a filing factor.

Each year the ``n`` filings with the highest factor form the long leg and the
``n`` with the lowest the short leg; a leg's return is the plain sum of its
members' forward annual returns. Instead of one filter/aggregate/join branch per
portfolio size, every holding is exploded to the sizes it belongs to and all
sizes are summed by one conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.finance import simple_return
from marketlens.operators.filings import DEFAULT_AFTER_YEAR, FACTORS, screen_factors
from marketlens.operators.prices import daily_last_close
from marketlens.operators.ranking import factor_legs

DEFAULT_SIZES = tuple(range(5, 10))
SWEEP_SIZES = tuple(range(1, 51))

HOLDING_COLUMNS = ["factor", "filing_id", "year", "symbol", "factor_value", "rank_desc", "rank_asc"]


def holdings(ranked: DataFrame, returns: DataFrame, max_n: int, carry: Iterable[str] = ()) -> DataFrame:
    """Ranked filings within ``max_n`` of either end, joined to their forward return and the returns' columns ``carry``.

    A pick with no return row is dropped, not replaced by the next-ranked filing.
    The ranks are cut before the join, so only the tails meet the returns table.
    """
    tails = ranked.where((F.col("rank_desc") <= max_n) | (F.col("rank_asc") <= max_n))
    return tails.join(returns.select("symbol", "year", "roi", *carry), ["symbol", "year"], "inner").select(
        *HOLDING_COLUMNS, "roi", *carry
    )


def yearly_spreads(held: DataFrame, sizes: Iterable[int] = DEFAULT_SIZES) -> DataFrame:
    """Per factor, size and year: leg sizes, leg returns and their spread.

    A year counts for a size only when both legs hold at least one joined row;
    leg sums skip NULL returns and are NULL when all are NULL.
    """
    sizes = sorted(set(int(n) for n in sizes))
    size_array = F.array(*[F.lit(n) for n in sizes])
    rd, ra = F.col("rank_desc"), F.col("rank_asc")
    exploded = held.select(
        "factor",
        "year",
        "rank_desc",
        "rank_asc",
        "roi",
        F.explode(F.filter(size_array, lambda n: (rd <= n) | (ra <= n))).alias("n"),
    )
    is_long = F.col("rank_desc") <= F.col("n")
    is_short = F.col("rank_asc") <= F.col("n")
    legs = exploded.groupBy("factor", "n", "year").agg(
        F.count_if(is_long).alias("n_long"),
        F.count_if(is_short).alias("n_short"),
        F.sum(F.when(is_long, F.col("roi"))).alias("long_roi"),
        F.sum(F.when(is_short, F.col("roi"))).alias("short_roi"),
    )
    return legs.where((F.col("n_long") > 0) & (F.col("n_short") > 0)).select(
        "factor",
        "n",
        "year",
        "n_long",
        "n_short",
        "long_roi",
        "short_roi",
        (F.col("long_roi") - F.col("short_roi")).alias("spread"),
    )


def total_spread(spreads: DataFrame) -> DataFrame:
    """Sum of the counted years' spreads per factor and size (added, not compounded)."""
    return spreads.groupBy("factor", "n").agg(F.sum("spread").alias("total_spread"))


def cumulative_spread(spreads: DataFrame) -> DataFrame:
    """Running total of the yearly spread per factor and size."""
    upto = (
        Window.partitionBy("factor", "n")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return spreads.select("factor", "n", "year", "spread", F.sum("spread").over(upto).alias("cum_spread"))


def factor_portfolios(
    loaded: DataFrame,
    returns: DataFrame,
    factors: Iterable[str] = FACTORS,
    sizes: Iterable[int] = DEFAULT_SIZES,
    after_year: int = DEFAULT_AFTER_YEAR,
) -> DataFrame:
    """Yearly spreads of the long/short portfolios of every factor and size, in one plan."""
    sizes = tuple(sizes)
    legs = factor_legs(screen_factors(loaded, factors, after_year), max(sizes))
    return yearly_spreads(holdings(legs, returns, max(sizes)), sizes)


def daily_values(held: DataFrame, spreads: DataFrame, prices: DataFrame) -> DataFrame:
    """What both legs have gained since they were picked, on every trading day of the year after.

    ``held`` has the picks with their return and the ``close`` they were bought at, ``spreads`` the yearly spreads of
    the same picks. A pick is worth its latest close of the year so far, and what was paid for it before the first.
    ``value`` adds the spreads of earlier years; ``drawdown`` is how far it lies below its highest so far (0 at least).

    The picks are at most two legs of every factor and year, so they are broadcast to the price feed: all that leaves
    a task are the closes of picks and the trading days.
    """
    picks = held.where("roi is not null").select(
        "factor", "year", "symbol", "filing_id", "rank_desc", "rank_asc", F.col("close").alias("paid")
    )
    bought = picks.select(F.col("symbol").alias("picked"), (F.col("year") + 1).alias("held_in")).distinct()
    is_held = (F.col("symbol") == F.col("picked")) & (F.year("date") == F.col("held_in"))
    quotes = daily_last_close(
        prices.join(F.broadcast(bought), is_held, "left").select(F.col("picked").alias("symbol"), "date", "close")
    )
    days = quotes.select("trade_day", (F.year("trade_day") - 1).alias("year")).distinct()
    closes = quotes.where("symbol is not null").select("symbol", "trade_day", "close")

    so_far = Window.partitionBy("factor", "year", "filing_id", "rank_desc", "rank_asc").orderBy("trade_day")
    gain = simple_return("paid", F.last("close", ignorenulls=True).over(so_far))
    gains = picks.join(days, "year").join(closes, ["symbol", "trade_day"], "left")
    gains = gains.withColumn("roi", F.coalesce(gain, F.lit(0.0)))

    years = Window.partitionBy("factor", "n").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    counted = spreads.where("spread is not null")
    counted = counted.select("factor", "n", "year", F.coalesce(F.sum("spread").over(years), F.lit(0.0)).alias("earlier"))
    sizes = counted.groupBy("factor", "year").agg(F.collect_list(F.struct("n", "earlier")).alias("sizes"))
    in_size = "filter(sizes, s -> coalesce(rank_desc <= s.n, false) or coalesce(rank_asc <= s.n, false))"
    value = F.col("open_spread") + F.col("earlier")
    highest = F.max("value").over(Window.partitionBy("factor", "n").orderBy("trade_day"))
    return (
        gains.join(sizes, ["factor", "year"])
        .select("factor", "trade_day", "rank_desc", "rank_asc", "roi", F.inline(F.expr(in_size)))
        .groupBy("factor", "n", "trade_day")
        .agg(
            F.sum(F.when(F.col("rank_desc") <= F.col("n"), F.col("roi"))).alias("long_roi"),
            F.sum(F.when(F.col("rank_asc") <= F.col("n"), F.col("roi"))).alias("short_roi"),
            F.first("earlier").alias("earlier"),
        )
        .withColumn("open_spread", F.col("long_roi") - F.col("short_roi"))
        .withColumn("value", value)
        .withColumn("drawdown", F.greatest(highest, F.lit(0.0)) - F.col("value"))
        .select("factor", "n", "trade_day", "open_spread", "value", "drawdown")
    )
