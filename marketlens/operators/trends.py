"""Trend following: hold a symbol while its short moving average lies above its long one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHORT_DAYS, LONG_DAYS = 50, 200
#: The short mean must exceed the long one by this share of it, so that rounding makes no signal.
LEAST_EXCESS = 1e-9


def daily_signals(closes: DataFrame, short: int = SHORT_DAYS, long: int = LONG_DAYS) -> DataFrame:
    """The signal of every day from a symbol's close number ``long`` on: 'in' while the trend is up, else 'out'.

    ``closes`` has one close for each symbol and trade_day. ``changed`` marks the days to trade: the first one if it
    is 'in', and each whose signal differs from the day before. Windows hold one symbol's daily closes, which the
    calendar bounds.
    """
    days = Window.partitionBy("symbol").orderBy("trade_day")
    short_mean = F.avg("close").over(days.rowsBetween(1 - short, 0))
    long_mean = F.avg("close").over(days.rowsBetween(1 - long, 0))
    is_in = short_mean - long_mean > long_mean * LEAST_EXCESS
    signals = closes.select(
        "symbol",
        "trade_day",
        "close",
        F.lead("close").over(days).alias("next_close"),
        F.when(is_in, "in").otherwise("out").alias("signal"),
        F.row_number().over(days).alias("place"),
    ).where(F.col("place") >= long)
    before = F.lag("signal", 1, "out").over(days)
    return signals.withColumn("changed", F.col("signal") != before).drop("place")


def compare_with_holding(signals: DataFrame) -> DataFrame:
    """What each symbol gained by following its signals and by simply holding it; ``signal`` is the latest one.

    A day counts once its next close is known, so symbols with a single day are left out.
    """
    closed = F.col("next_close").isNotNull()
    is_in = F.col("signal") == "in"
    gain = F.product(F.when(closed & is_in, F.col("next_close") / F.col("close")))
    return (
        signals.groupBy("symbol")
        .agg(
            F.count_if(closed).alias("n_days"),
            F.count_if(closed & is_in & F.col("changed")).alias("n_buys"),
            (F.coalesce(gain, F.lit(1.0)) - 1).alias("trend_return"),
            (F.max_by("close", "trade_day") / F.min_by("close", "trade_day") - 1).alias("hold_return"),
            F.max_by("signal", "trade_day").alias("signal"),
        )
        .where(F.col("n_days") > 0)
    )
