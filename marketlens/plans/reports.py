"""Read-only analyses over the raw lake tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. All are lazy but
the automatic ARIMA reports, which measure the longest series and checkpoint their
lag tables when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_us_date
from marketlens.operators import (
    arima,
    factors,
    filings,
    forecast,
    portfolio,
    prices,
    ranking,
    reactions,
    returns,
    sectors,
    significance,
)
from marketlens.operators import series as series_ops
from marketlens.sources import lake

END_OF_TIME = "9999-12-31 00:00:00"
AS_OF_DEFAULT = "2014-01-01 00:00:00"
TAIL_HOLDINGS = 9


def _listed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.with_sector(
        returns.annual_returns(lake.read_prices(spark, data_dir)), lake.read_securities(spark, data_dir)
    )


def _loaded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.load_fundamentals(lake.read_fundamentals(spark, data_dir))


# --- price panel -------------------------------------------------------------------------


def dedup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One close per symbol and quote time, the panel every analysis reads."""
    return prices.dedup_prices(lake.read_prices(spark, data_dir))


def daily_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day close per symbol and trading day, intraday quotes folded in."""
    return prices.daily_last_close(lake.read_prices(spark, data_dir))


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current price table: every delivery merged, latest-loaded row per symbol and date."""
    return prices.current_prices(lake.read_prices(spark, data_dir))


def price_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The merged price table as it stood at a past load time."""
    return prices.prices_as_of(lake.read_prices(spark, data_dir), as_of)


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote times whose close was delivered with more than one value."""
    return prices.price_corrections(lake.read_prices(spark, data_dir))


def fundamentals_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The filings as known at a past load time, to rank factors without look-ahead."""
    receipts = lake.read_filing_receipts(spark, data_dir)
    return filings.filings_as_of(lake.read_fundamentals(spark, data_dir), receipts, as_of)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each symbol moves with the benchmark fund, on validated prices."""
    tagged = prices.tag_price_rows(lake.read_prices(spark, data_dir))
    return factors.market_beta(prices.daily_last_close(tagged.where(F.col("reason").isNull())))


def factor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which filed figures go with a high return in the following year."""
    period_year = F.year(parse_us_date("period_ending"))
    raw = lake.read_fundamentals(spark, data_dir).withColumn("year", period_year)
    annual = returns.annual_returns(lake.read_prices(spark, data_dir))
    return factors.factor_impact(raw.where(F.col("year") > filings.DEFAULT_AFTER_YEAR), annual)


def filing_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices move, against the market, from 5 days before a changed factor is known to 20 days after."""
    known = filings.filings_as_of(
        lake.read_fundamentals(spark, data_dir), lake.read_filing_receipts(spark, data_dir), END_OF_TIME
    )
    return reactions.filing_reaction(known, prices.trusted_daily_closes(lake.read_prices(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day: rows delivered, rows more than three days late, worst delay."""
    return prices.late_arrivals(lake.read_prices(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol profile of the price history before modelling."""
    return prices.series_profile(lake.read_prices(spark, data_dir))


def symbol_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar years missing inside each symbol's history."""
    return prices.symbol_year_gaps(lake.read_prices(spark, data_dir))


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows no analysis should trust, each with the first failing reason."""
    tagged = prices.tag_price_rows(lake.read_prices(spark, data_dir))
    return tagged.where(F.col("reason").isNotNull()).select(*prices.QUARANTINE_COLUMNS)


# --- returns and sectors -------------------------------------------------------------------


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward one-year return for every symbol and calendar year."""
    return returns.annual_returns(lake.read_prices(spark, data_dir))


def listed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual returns of symbols in the register, with their sector."""
    return _listed_returns(spark, data_dir).select(*returns.RETURN_COLUMNS, "sector")


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's 20 best returns among listed symbols."""
    return sectors.top_performers(_listed_returns(spark, data_dir))


def top_sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector make-up of each year's 20 best-returning listed symbols."""
    return sectors.sector_counts(sectors.top_performers(_listed_returns(spark, data_dir)))


def sector_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of the top 20 against its share of listed returns."""
    return sectors.sector_top_share(_listed_returns(spark, data_dir))


def sector_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and spread of annual returns per sector and year."""
    return sectors.sector_return_summary(_listed_returns(spark, data_dir))


def repeat_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols by how often they reach a year's top 20."""
    return sectors.repeat_top_performers(sectors.top_performers(_listed_returns(spark, data_dir)))


# --- filings ---------------------------------------------------------------------------------


def load_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filing with parsed period end, year and both ranking factors."""
    return _loaded_filings(spark, data_dir)


def validate_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings quarantined for an unusable period end, a refiling, or a NaN factor."""
    return filings.quarantined_filings(filings.tag_filings(lake.read_fundamentals(spark, data_dir)))


def factor_screen_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many filings each factor screen kept per year, and why it dropped the rest."""
    return filings.factor_screen_audit(_loaded_filings(spark, data_dir))


def _ranked_columns(factor: str) -> list:
    return ["year", "symbol", "filing_id", F.col("factor_value").alias(factor), "rank_desc", "rank_asc"]


def ranked_cash_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash Ratio screen ranked from both ends, the ten highest and lowest per year."""
    screened = filings.screen_factors(_loaded_filings(spark, data_dir), ["cash_ratio"])
    return ranking.factor_tails(screened).select(*_ranked_columns("cash_ratio"))


def ranked_roe(spark: SparkSession, data_dir: str) -> DataFrame:
    """After Tax ROE screen ranked from both ends, the ten highest and lowest per year."""
    screened = filings.screen_factors(_loaded_filings(spark, data_dir), ["after_tax_roe"])
    return ranking.factor_tails(screened).select(*_ranked_columns("after_tax_roe"))


# --- portfolios ------------------------------------------------------------------------------


def _spreads(spark: SparkSession, data_dir: str, factors, sizes) -> DataFrame:
    return portfolio.factor_portfolios(
        _loaded_filings(spark, data_dir),
        returns.annual_returns(lake.read_prices(spark, data_dir)),
        factors=factors,
        sizes=sizes,
    )


def portfolio_cash_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total long/short return by portfolio size 5 to 9, picked on Cash Ratio."""
    totals = portfolio.total_spread(_spreads(spark, data_dir, ["cash_ratio"], portfolio.DEFAULT_SIZES))
    return totals.select("n", "total_spread")


def portfolio_roe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total long/short return by portfolio size 5 to 9, picked on After Tax ROE."""
    totals = portfolio.total_spread(_spreads(spark, data_dir, ["after_tax_roe"], portfolio.DEFAULT_SIZES))
    return totals.select("n", "total_spread")


def portfolio_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both factor portfolios for every size from 1 to 50 names a side, in one job."""
    return portfolio.total_spread(_spreads(spark, data_dir, filings.FACTORS, portfolio.SWEEP_SIZES))


def yearly_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year leg returns behind the portfolio totals, both factors, sizes 5 to 9."""
    return _spreads(spark, data_dir, filings.FACTORS, portfolio.DEFAULT_SIZES)


def cumulative_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each portfolio's yearly spread."""
    return portfolio.cumulative_spread(_spreads(spark, data_dir, filings.FACTORS, portfolio.DEFAULT_SIZES))


def portfolio_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held in each year's legs (up to nine a side) with factor value, ranks and return."""
    ranked = ranking.factor_tails(filings.screen_factors(_loaded_filings(spark, data_dir)), TAIL_HOLDINGS)
    return portfolio.holdings(ranked, returns.annual_returns(lake.read_prices(spark, data_dir)), TAIL_HOLDINGS)


def point_in_time_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spread of both factor portfolios (sizes 5 to 9) picked only on filings that were known when each year
    ended, beside the total of those that look ahead to filings of the year that came in later."""
    annual = returns.annual_returns(lake.read_prices(spark, data_dir))
    raw = lake.read_fundamentals(spark, data_dir)
    last_year = annual.agg(F.max("year")).scalar()
    known = filings.known_at_year_ends(raw, lake.read_filing_receipts(spark, data_dir), last_year)
    views = {"known": known, "ahead": filings.load_fundamentals(raw)}
    # Both kinds of picks go through the same plan, as factors of their own, and meet the returns once.
    screened = [
        filings.screen_factors(rows).withColumn("factor", F.concat(F.lit(f"{view} "), "factor"))
        for view, rows in views.items()
    ]
    legs = ranking.factor_legs(screened[0].unionByName(screened[1]), max(portfolio.DEFAULT_SIZES))
    totals = portfolio.total_spread(portfolio.yearly_spreads(portfolio.holdings(legs, annual, max(portfolio.DEFAULT_SIZES))))
    view, factor = (F.split("factor", " ")[i] for i in range(2))
    return (
        totals.select(view.alias("view"), factor.alias("factor"), "n", "total_spread")
        .groupBy("factor", "n")
        .agg(
            F.max(F.when(F.col("view") == "known", F.col("total_spread"))).alias("total_spread"),
            F.max(F.when(F.col("view") == "ahead", F.col("total_spread"))).alias("lookahead_spread"),
            F.max(F.col("view") == "known").alias("counted"),
        )
        .where("counted")
        .drop("counted")
    )


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both factor portfolios (sizes 5 to 9) valued on every trading day, with how far they stand below their best."""
    price_rows = lake.read_prices(spark, data_dir)
    legs = ranking.factor_legs(filings.screen_factors(_loaded_filings(spark, data_dir)), max(portfolio.DEFAULT_SIZES))
    held = portfolio.holdings(legs, returns.annual_returns(price_rows), max(portfolio.DEFAULT_SIZES), carry=["close"])
    return portfolio.daily_values(held, portfolio.yearly_spreads(held), price_rows)


def portfolio_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spread of both factor portfolios (sizes 5 to 9) with the probability that luck alone gives as much."""
    screened = filings.screen_factors(_loaded_filings(spark, data_dir))
    annual = returns.annual_returns(lake.read_prices(spark, data_dir))
    legs = ranking.factor_legs(screened, max(portfolio.DEFAULT_SIZES))
    held = portfolio.holdings(legs, annual, max(portfolio.DEFAULT_SIZES))
    return significance.luck(screened, annual, portfolio.total_spread(portfolio.yearly_spreads(held)))


# --- coverage --------------------------------------------------------------------------------


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many symbols survive each stage of the analysis."""
    year_end = prices.year_end_close(lake.read_prices(spark, data_dir))
    next_year = F.lead("year").over(Window.partitionBy("symbol").orderBy("year"))
    has_return = F.coalesce(next_year == F.col("year") + 1, F.lit(False))
    listings = lake.read_securities(spark, data_dir).groupBy("symbol").agg(F.count("*").alias("listings"))
    priced = year_end.select("symbol", "year", has_return.alias("has_return")).join(listings, "symbol", "left")
    survivors = priced.groupBy("year").agg(
        F.count("*").alias("n_priced"),
        F.count_if("has_return").alias("n_returns"),
        F.coalesce(F.sum(F.when(F.col("has_return"), F.col("listings"))), F.lit(0)).alias("n_listed_returns"),
    )
    kept = filings.screen_factors(_loaded_filings(spark, data_dir)).groupBy("year")
    screened = kept.agg(
        F.count_if(F.col("factor") == "cash_ratio").alias("n_cash_ratio"),
        F.count_if(F.col("factor") == "after_tax_roe").alias("n_roe"),
    )
    return survivors.join(screened, "year", "left").fillna(0, ["n_cash_ratio", "n_roe"])


# --- approximate summaries --------------------------------------------------------------------

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of annual returns per year."""
    annual = returns.annual_returns(lake.read_prices(spark, data_dir)).where(F.col("roi").isNotNull())
    q = F.percentile_approx("roi", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        annual.groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("q"))
        .select("year", "n_returns", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def approx_yearly_median_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median close of every symbol in every calendar year (all rows counted).

    percentile_approx merges per-task sketches, so the densely quoted benchmark
    fund is summarised map-side like every other symbol.
    """
    rows = prices.priced(lake.read_prices(spark, data_dir))
    return rows.groupBy("symbol", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("close", 0.5, QUANTILE_ACCURACY).alias("median_close"),
    )


def approx_distinct_symbols_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct symbols quoted on each trading day (HyperLogLog++)."""
    rows = prices.priced(lake.read_prices(spark, data_dir))
    return rows.groupBy(F.to_date("date").alias("trade_day")).agg(
        F.approx_count_distinct("symbol", DISTINCT_RSD).alias("n_symbols")
    )


def approx_sector_median_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median annual return of listed companies per sector and year."""
    listed = _listed_returns(spark, data_dir).where(F.col("roi").isNotNull())
    return listed.groupBy("year", "sector").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.percentile_approx("roi", 0.5, QUANTILE_ACCURACY).alias("median_roi"),
    )


# --- series and closed-form forecasts ----------------------------------------------------------


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_ops.price_series(lake.read_prices(spark, data_dir))


def symbol_price_history(spark: SparkSession, data_dir: str, symbols=None) -> DataFrame:
    """Price histories numbered in date order and marked train/test at the forecast cutoff."""
    return series_ops.price_history(lake.read_prices(spark, data_dir), symbols)


def drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random walk with drift: the next 11 closes of every symbol from training data before the cutoff."""
    return forecast.drift_forecast(_series(spark, data_dir))


def drift_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drift forecast step beside the matching holdout observation, with the error."""
    return forecast.drift_vs_actual(_series(spark, data_dir))


def drift_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each symbol's drift forecast over its paired steps."""
    return forecast.drift_rmse(_series(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift forecast re-run from five yearly cutoffs, scored per cutoff and symbol."""
    return forecast.rolling_origin_backtest(_series(spark, data_dir))


def forecast_accuracy_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift-forecast accuracy per sector, raw and scaled by the last training close."""
    return forecast.drift_accuracy_by_sector(_series(spark, data_dir), lake.read_securities(spark, data_dir))


def ar1_diff_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA (1,1,0) with a constant, fitted per symbol by least squares on first differences."""
    return forecast.ar1_diff_coefficients(_series(spark, data_dir))


def ar1_diff_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 11 closes of every symbol from its ARIMA (1,1,0) fit."""
    return forecast.ar1_diff_forecast(_series(spark, data_dir))


# --- automatic ARIMA -------------------------------------------------------------------------


def _arima_models(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = series_ops.split_by_date(_series(spark, data_dir))
    return arima.fit_arima(train)


def arima_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's automatically chosen ARIMA order and fitted coefficients, one row per coefficient."""
    return arima.coefficient_rows(_arima_models(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's 11 automatic-ARIMA forecasts beside the actual holdout closes."""
    series = _series(spark, data_dir)
    train, _ = series_ops.split_by_date(series)
    predictions = arima.forecast_rows(arima.fit_arima(train))
    return forecast.pair_with_actual(predictions, forecast.holdout_steps(series))


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each symbol's automatic-ARIMA forecast over the holdout."""
    return forecast.rmse(forecast_vs_actual(spark, data_dir))


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest differencing order (up to 4) whose training series passes the KPSS test."""
    train, _ = series_ops.split_by_date(_series(spark, data_dir))
    return arima.choose_differencing(train)


def arima_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per symbol: chosen ARIMA order, KPSS statistic, AIC, innovation variance and fit status."""
    return _arima_models(spark, data_dir).select(
        "symbol", "n_obs", "p", "d", "q", "intercept", "sigma2", "aic", "kpss_stat", "status"
    )


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the drift, ARIMA (1,1,0) and automatic ARIMA forecasts per symbol, and the best of them."""
    series = _series(spark, data_dir)
    train, _ = series_ops.split_by_date(series)
    holdout = forecast.holdout_steps(series)

    def scored(predictions: DataFrame, name: str) -> DataFrame:
        return forecast.rmse(forecast.pair_with_actual(predictions, holdout)).select(
            "symbol", F.col("rmse").alias(name)
        )

    drift = scored(forecast.drift_forecast(series), "drift_rmse")
    ar1 = scored(forecast.ar1_diff_forecast(series), "ar1_rmse")
    auto = scored(arima.forecast_rows(arima.fit_arima(train)), "arima_rmse")
    table = drift.join(ar1, "symbol", "full").join(auto, "symbol", "full")
    candidates = F.array(
        *[
            F.struct(F.col(c).alias("rmse"), F.lit(c.removesuffix("_rmse")).alias("model"))
            for c in ("drift_rmse", "ar1_rmse", "arima_rmse")
        ]
    )
    best = F.array_min(F.filter(candidates, lambda s: s["rmse"].isNotNull()))
    return table.select("symbol", "drift_rmse", "ar1_rmse", "arima_rmse", best["model"].alias("best_model"))
