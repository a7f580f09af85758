"""Event study: how prices move, against the market, around the day on which a filing becomes known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.finance import simple_return
from marketlens.operators.factors import MARKET
from marketlens.operators.filings import FACTORS

DAYS_BEFORE, DAYS_AFTER = 5, 20


def factor_changes(known: DataFrame) -> DataFrame:
    """For every filing, whether each factor went 'up', 'down' or stayed the 'same'; null where that can't be told.

    ``known`` has one filing for each symbol and period_ending. It is compared with the latest earlier period that had
    been loaded by then. Windows hold one symbol's filings.
    """
    periods = Window.partitionBy("symbol").orderBy("period_ending").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list(F.struct("loaded_at", *FACTORS)).over(periods)
    in_time = F.filter("earlier", lambda f: f["loaded_at"] <= F.col("loaded_at"))
    last = known.withColumn("earlier", earlier).withColumn("last", F.try_element_at(in_time, F.lit(-1)))

    def change(factor: str) -> Column:
        new, old = F.col(factor), F.col(f"last.{factor}")
        both = new.isNotNull() & old.isNotNull() & ~F.isnan(new) & ~F.isnan(old)
        return F.when(both, F.when(new > old, "up").when(new < old, "down").otherwise("same"))

    return last.select("symbol", "loaded_at", *[change(f).alias(f) for f in FACTORS])


def market_days(closes: DataFrame, market: str = MARKET) -> DataFrame:
    """The days on which the fund ``market`` has a close, numbered from 1, with its close and the day before."""
    # One row for each day of the calendar, so a single window may hold them all.
    days = Window.partitionBy("symbol").orderBy("trade_day")
    return closes.where(F.col("symbol") == market).select(
        "trade_day",
        F.row_number().over(days).alias("market_day"),
        F.lag("trade_day").over(days).alias("day_before"),
        simple_return(F.lag("close").over(days), "close").alias("market_gain"),
    )


def excess_returns(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every symbol's return from one market day to the next, less the market's; days without both closes are left out."""
    days = Window.partitionBy("symbol").orderBy("market_day")
    follows = F.lag("market_day").over(days) == F.col("market_day") - 1
    gain = simple_return(F.lag("close").over(days), "close")
    return (
        closes.join(calendar.select("trade_day", "market_day", "market_gain"), "trade_day")
        .select("symbol", "market_day", follows.alias("follows"), (gain - F.col("market_gain")).alias("excess"))
        .where("follows")
        .drop("follows")
    )


def filing_reaction(
    known: DataFrame, closes: DataFrame, before: int = DAYS_BEFORE, after: int = DAYS_AFTER, market: str = MARKET
) -> DataFrame:
    """Mean excess return on each market day around a filing, by factor and by how that factor changed.

    Day 0 is the first market day on or after the date on which the filing was loaded. Filings loaded before the first
    market day, or after the last, have none and are left out.
    """
    calendar = market_days(closes, market)
    since = F.coalesce(F.date_add("day_before", 1), F.col("trade_day"))
    dates = calendar.select(F.explode(F.sequence(since, F.col("trade_day"))).alias("known_on"), F.col("market_day").alias("day_0"))
    changes = factor_changes(known).where(" or ".join(f"{f} is not null" for f in FACTORS))
    around = (
        changes.withColumn("known_on", F.to_date("loaded_at"))
        .join(dates, "known_on")
        .withColumn("day", F.explode(F.sequence(F.lit(-before), F.lit(after))))
        .withColumn("market_day", F.col("day_0") + F.col("day"))
    )
    factors = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("change")) for f in FACTORS])
    means = (
        around.join(excess_returns(closes, calendar), ["symbol", "market_day"])
        .select("day", "excess", F.inline(factors))
        .where("change is not null")
        .groupBy("factor", "change", "day")
        .agg(F.count("*").alias("n_filings"), F.avg("excess").alias("mean_excess"))
    )
    so_far = Window.partitionBy("factor", "change").orderBy("day")
    return means.withColumn("cum_excess", F.sum("mean_excess").over(so_far))
