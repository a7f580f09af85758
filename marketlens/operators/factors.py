"""How symbols move with the market, and how filed figures relate to later returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.schemas import FILED_FIGURES

MARKET = "QZ"


def _unless_constant(value: Column, column: str) -> Column:
    return F.when(F.min(column) < F.max(column), value)


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation of two columns, null where one is constant (``corr`` fails there)."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def market_beta(daily_closes: DataFrame, market: str = MARKET) -> DataFrame:
    """Beta, correlation and volatility of every symbol against the fund ``market``.

    Returns run between neighbouring days on which both have a close, so a halt
    gives one return over the whole gap on either side. Windows hold one symbol's
    daily closes, which the calendar bounds.
    """
    closes = daily_closes.select("symbol", "trade_day", "close")
    fund = closes.where(F.col("symbol") == market).select("trade_day", F.col("close").alias("fund"))
    days = Window.partitionBy("symbol").orderBy("trade_day")
    pairs = (
        closes.where(F.col("symbol") != market)
        .join(fund, "trade_day")
        .select(
            "symbol",
            (F.col("close") / F.lag("close").over(days) - 1).alias("r"),
            (F.col("fund") / F.lag("fund").over(days) - 1).alias("m"),
        )
        .where(F.col("r").isNotNull())
    )
    return (
        pairs.groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            _unless_constant(F.covar_samp("r", "m") / F.var_samp("m"), "m").alias("beta"),
            _unless_constant(_correlation("r", "m"), "r").alias("correlation"),
            F.stddev_samp("r").alias("volatility"),
        )
        .where((F.col("n_returns") >= 2) & F.col("beta").isNotNull())
    )


def _mean_rank(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add each row's position by ``column`` within its factor and year; ties share the mean of theirs."""
    keys = ["factor", "year"]
    before = Window.partitionBy(*keys).orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rows.groupBy(*keys, column).agg(F.count("*").alias("n"))
    below = F.coalesce(F.sum("n").over(before), F.lit(0))
    return rows.join(ranks.select(*keys, column, (below + (F.col("n") + 1) / 2).alias(name)), [*keys, column])


def factor_impact(filings: DataFrame, returns: DataFrame) -> DataFrame:
    """Rank correlation of every filed figure with the following year's return, summed up over the years.

    ``filings`` has year, symbol and the filed figures. Each filing counts on its
    own; a year in which a figure or the returns don't vary is left out.
    """
    known = returns.where(F.col("roi").isNotNull()).select("symbol", "year", "roi")
    figures = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FILED_FIGURES])
    rows = (
        filings.join(known, ["symbol", "year"])
        .select("year", "roi", F.explode(figures).alias("f"))
        .select("year", "roi", "f.factor", "f.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )
    ranked = _mean_rank(_mean_rank(rows, "value", "value_rank"), "roi", "roi_rank")
    varied = (F.min("value_rank") < F.max("value_rank")) & (F.min("roi_rank") < F.max("roi_rank"))
    corr = F.when(varied, _correlation("value_rank", "roi_rank"))
    yearly = ranked.groupBy("factor", "year").agg(F.count("*").alias("n"), corr.alias("corr"))
    return (
        yearly.where(F.col("corr").isNotNull())
        .groupBy("factor")
        .agg(
            F.count("*").alias("n_years"),
            F.sum("n").alias("n_filings"),
            F.avg("corr").alias("mean_corr"),
            F.min("corr").alias("min_corr"),
            F.max("corr").alias("max_corr"),
        )
    )
