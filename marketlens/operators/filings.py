"""Annual filings: parsing, factor screens, validation and screen accounting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_us_date
from marketlens.functions.finance import usable_factor

FACTORS = ("cash_ratio", "after_tax_roe")
DEFAULT_AFTER_YEAR = 2010


def load_fundamentals(raw: DataFrame) -> DataFrame:
    """Expose year, symbol and both ranking factors of every filing, period end parsed."""
    period = parse_us_date("period_ending")
    return raw.select(
        "filing_id",
        "symbol",
        period.alias("period_ending"),
        F.year(period).alias("year"),
        "cash_ratio",
        "after_tax_roe",
    )


def screen_factor(loaded: DataFrame, factor: str, after_year: int = DEFAULT_AFTER_YEAR) -> DataFrame:
    """Filings after ``after_year`` whose factor is present, a number and positive."""
    return loaded.where((F.col("year") > after_year) & usable_factor(factor)).select(
        "year", "symbol", "filing_id", factor
    )


def screen_factors(loaded: DataFrame, factors: Iterable[str] = FACTORS, after_year: int = DEFAULT_AFTER_YEAR) -> DataFrame:
    """The screens of several factors in one pass: one row per filing and factor that it is kept for."""
    figures = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("factor_value")) for f in factors])
    return (
        loaded.where(F.col("year") > after_year)
        .select("year", "symbol", "filing_id", F.inline(figures))
        .where(usable_factor("factor_value"))
    )


def filings_as_of(raw: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """The filings known at a load time: for each symbol and period the first one received by then.

    A later refiling never replaces it, so a factor ranked on the result has seen
    nothing of the future. Filings without a receipt or a valid period are left out.
    """
    period = parse_us_date("period_ending")
    known = receipts.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    rest = [c for c in raw.columns if c not in ("symbol", "period_ending", "filing_id")]
    filing = F.struct("filing_id", "loaded_at", *rest)
    return (
        raw.withColumn("period_ending", period)
        .where(F.col("period_ending").isNotNull())
        .join(known, "filing_id")
        .groupBy("symbol", "period_ending")
        .agg(F.min_by(filing, F.struct("loaded_at", "filing_id")).alias("f"))
        .select("symbol", "period_ending", F.year("period_ending").alias("year"), "f.*")
    )


def known_at_year_ends(
    raw: DataFrame, receipts: DataFrame, last_year: Column | int, figures: Iterable[str] = FACTORS
) -> DataFrame:
    """For every year up to ``last_year``, each symbol's latest filing among those known when that year had ended.

    The same rows as :func:`filings_as_of` on 1 January of each following year, cut to the latest period of each
    symbol, but found for all years at once: a filing counts from the year in which it became known until one of a
    later period is known too. ``year`` is the year that has ended, not that of the period. The rows carry ``figures``.
    """
    first = filings_as_of(raw, receipts, "9999-12-31 00:00:00")
    # What lands at midnight of 1 January is still known at the end of the old year.
    known_from = F.year(F.col("loaded_at") - F.expr("INTERVAL 1 MICROSECOND"))
    filing = F.struct("period_ending", "filing_id", *figures)
    newest = first.groupBy("symbol", known_from.alias("since")).agg(F.max_by(filing, "period_ending").alias("f"))
    years, last_year = Window.partitionBy("symbol").orderBy("since"), F.lit(last_year)
    upto = F.least(F.coalesce(F.lead("since").over(years) - 1, last_year), last_year)
    spans = newest.select("symbol", "since", F.max("f").over(years).alias("f"), upto.alias("upto"))
    return spans.where("since <= upto").select(
        F.explode(F.sequence("since", "upto")).alias("year"), "symbol", "f.*"
    )


def tag_filings(raw: DataFrame) -> DataFrame:
    """Every filing with its parsed period end and the first quarantine reason (NULL when clean).

    Reasons: 'bad_period' (period end does not parse), 'refiled' (the same symbol
    and period was filed under a smaller filing_id), 'nan_factor' (a NaN ranking
    factor). Refilings are detected per (symbol, period), a tiny group.
    """
    period = parse_us_date("period_ending")
    first_filing = F.min("filing_id").over(Window.partitionBy("symbol", "_period"))
    nan_factor = F.isnan("cash_ratio") | F.isnan("after_tax_roe")
    tagged = raw.withColumn("_period", period).withColumn("_first", first_filing)
    reason = (
        F.when(F.col("_period").isNull(), F.lit("bad_period"))
        .when(F.col("_first") < F.col("filing_id"), F.lit("refiled"))
        .when(F.coalesce(nan_factor, F.lit(False)), F.lit("nan_factor"))
    )
    return tagged.withColumn("reason", reason).drop("_first")


def quarantined_filings(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select("filing_id", "symbol", "period_ending", "reason")


def clean_filings(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).drop("reason", "_period")


def factor_screen_audit(loaded: DataFrame, after_year: int = DEFAULT_AFTER_YEAR) -> DataFrame:
    """Per factor and year, how many filings each screen kept and why it dropped the rest."""
    per_factor = loaded.select(
        "year",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS])
        ).alias("f"),
    )
    value = F.col("f.value")
    outcome = (
        F.when(F.col("year").isNull(), F.lit("unparsed"))
        .when(F.col("year") <= after_year, F.lit("before_bound"))
        .when(value.isNull(), F.lit("null"))
        .when(F.isnan(value), F.lit("nan"))
        .when(value <= 0, F.lit("nonpositive"))
        .otherwise(F.lit("kept"))
    )
    return (
        per_factor.select(F.col("f.factor").alias("factor"), "year", outcome.alias("outcome"))
        .groupBy("factor", "year", "outcome")
        .agg(F.count(F.lit(1)).alias("n_filings"))
    )
