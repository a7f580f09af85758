"""The batch jobs: ETL, the three ranking stages, insights and the exports.

Jobs hand data to each other through Parquet stage tables in one stage folder,
as the separate steps of a scheduled workflow would. A job given no folder makes
a fresh one below the session's shared checkpoint folder and runs the earlier
jobs it needs there. Writers refuse existing tables unless ``replace=True``; a
rerun with ``replace=True`` rewrites the same tables whole, never appending.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (
    arima,
    filings,
    forecast,
    portfolio,
    prediction,
    prices,
    ranking,
    returns,
    sectors,
    trends,
)
from marketlens.operators.series import (
    DEFAULT_CUTOFF,
    DEFAULT_HORIZON,
    number_rows,
    price_history,
    price_series,
    split_by_date,
)
from marketlens.session import new_run_folder
from marketlens.sources import csv as csv_files
from marketlens.sources import lake
from marketlens.sources.schemas import FILED_FIGURES
from marketlens.sources.stages import read_stage, stage_exists, write_csv, write_sorted_csv, write_stage

LISTED_COLUMNS = [*returns.RETURN_COLUMNS, "sector"]
TOP_COLUMNS = ["year", "rank", "symbol", "roi", "sector"]
TOTAL_COLUMNS = ["factor", "n", "total_spread"]
INSIGHT_SIZES = portfolio.DEFAULT_SIZES

# Stage tables, relative to the stage folder.
ANNUAL_RETURNS = "annual_returns"
RETURNS_WITH_SECTOR = "returns_with_sector"
RANK_SECTOR = "rank_sector"
TOP_SECTOR_TREND = "top_sector_trend"


def screen_stage(factor: str) -> str:
    return f"screen_{factor}"


def rank_stage(factor: str) -> str:
    return f"rank_{factor}"


def totals_stage(factor: str) -> str:
    return f"totals_{factor}"


def _path(root: str, stage: str) -> str:
    return f"{root.rstrip('/')}/{stage}"


def _root(spark: SparkSession, stage_root: str | None, name: str) -> str:
    return stage_root or new_run_folder(spark, name)


# --- ETL --------------------------------------------------------------------------------------


def _write_etl_stages(spark: SparkSession, data_dir: str, root: str, replace: bool, resume: bool = False) -> None:
    """Write the ETL stages in order. With ``resume``, finished ones are kept and what a stopped run
    left of the others is overwritten."""
    loaded = filings.load_fundamentals(lake.read_fundamentals(spark, data_dir))

    def annual() -> DataFrame:
        return returns.annual_returns(lake.read_prices(spark, data_dir))

    def listed() -> DataFrame:
        # Read the stored returns, so the price scan and its aggregation run once.
        stored = read_stage(spark, _path(root, ANNUAL_RETURNS), returns.RETURN_COLUMNS)
        return sectors.with_sector(stored, lake.read_securities(spark, data_dir)).select(*LISTED_COLUMNS)

    stages = {ANNUAL_RETURNS: annual, RETURNS_WITH_SECTOR: listed}
    stages |= {screen_stage(f): partial(filings.screen_factor, loaded, f) for f in filings.FACTORS}
    for name, make in stages.items():
        path = _path(root, name)
        if resume and stage_exists(spark, path):
            continue
        write_stage(make(), path, replace or resume, partition_by=["year"] if name == ANNUAL_RETURNS else None)


def etl_job(spark: SparkSession, data_dir: str, stage_root: str | None = None, replace: bool = False) -> DataFrame:
    """Read prices, filings and the register with declared schemas; store the annual returns
    (partitioned by year), the returns of listed symbols with their sector, and both factor
    screens; publish them as SQL views. Returns the listed returns as stored."""
    root = _root(spark, stage_root, "etl")
    _write_etl_stages(spark, data_dir, root, replace)
    register_stage_views(spark, root)
    return read_stage(spark, _path(root, RETURNS_WITH_SECTOR), LISTED_COLUMNS)


def csv_etl_job(
    spark: SparkSession,
    prices_path: str,
    fundamentals_path: str,
    securities_path: str,
    stage_root: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """The ETL from CSV files with the original headers to CSV stage files, for users who exchange their data so.

    Stores the annual returns, the returns of listed symbols with their sector and both factor screens, each as CSV
    with a header. Returns the listed returns as read back from their files.
    """
    root = _root(spark, stage_root, "csv-etl")
    loaded = filings.load_fundamentals(csv_files.read_fundamentals_csv(spark, fundamentals_path))

    def write(rows: DataFrame, stage: str) -> DataFrame:
        csv_files.write_cells(rows, _path(root, stage), replace=replace)
        return csv_files.read_cells(spark, _path(root, stage), rows.schema)

    # The price files are read and reduced once; the sectors are joined to the stored returns.
    annual = write(returns.annual_returns(csv_files.read_prices_csv(spark, prices_path)), ANNUAL_RETURNS)
    register = csv_files.read_securities_csv(spark, securities_path)
    listed = write(sectors.with_sector(annual, register).select(*LISTED_COLUMNS), RETURNS_WITH_SECTOR)
    for factor in filings.FACTORS:
        write(filings.screen_factor(loaded, factor), screen_stage(factor))
    return listed


def register_stage_views(spark: SparkSession, root: str) -> list[str]:
    """Publish every stage present in ``root`` as a temporary SQL view of the same name."""
    names = [
        ANNUAL_RETURNS,
        RETURNS_WITH_SECTOR,
        *[screen_stage(f) for f in filings.FACTORS],
        RANK_SECTOR,
        *[rank_stage(f) for f in filings.FACTORS],
        TOP_SECTOR_TREND,
        *[totals_stage(f) for f in filings.FACTORS],
    ]
    published = []
    for name in names:
        path = _path(root, name)
        if stage_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            published.append(name)
    return published


def _ensure_etl(spark: SparkSession, data_dir: str, root: str) -> None:
    _write_etl_stages(spark, data_dir, root, replace=False, resume=True)


# --- ranking stages -------------------------------------------------------------------------


def rank_sector_job(
    spark: SparkSession, data_dir: str, stage_root: str | None = None, replace: bool = False
) -> DataFrame:
    """Store each year's 20 best listed returns with rank and sector."""
    root = _root(spark, stage_root, "rank-sector")
    _ensure_etl(spark, data_dir, root)
    listed = read_stage(spark, _path(root, RETURNS_WITH_SECTOR))
    write_stage(sectors.top_performers(listed), _path(root, RANK_SECTOR), replace)
    return read_stage(spark, _path(root, RANK_SECTOR), TOP_COLUMNS)


def _stored_screen(spark: SparkSession, root: str, factor: str) -> DataFrame:
    screened = read_stage(spark, _path(root, screen_stage(factor)))
    return screened.withColumnRenamed(factor, "factor_value").withColumn("factor", F.lit(factor))


def rank_factor_job(
    spark: SparkSession, data_dir: str, factor: str, stage_root: str | None = None, replace: bool = False
) -> DataFrame:
    """Store the screened filings of ``factor`` ranked from both ends, ten highest and lowest per year."""
    root = _root(spark, stage_root, f"rank-{factor}")
    _ensure_etl(spark, data_dir, root)
    ranked = ranking.factor_tails(_stored_screen(spark, root, factor)).drop("factor")
    ranked = ranked.withColumnRenamed("factor_value", factor)
    write_stage(ranked, _path(root, rank_stage(factor)), replace)
    return read_stage(spark, _path(root, rank_stage(factor)), ["year", "symbol", "filing_id", factor, "rank_desc", "rank_asc"])


def rank_cash_ratio_job(spark: SparkSession, data_dir: str, stage_root: str | None = None, replace: bool = False) -> DataFrame:
    return rank_factor_job(spark, data_dir, "cash_ratio", stage_root, replace)


def rank_roe_job(spark: SparkSession, data_dir: str, stage_root: str | None = None, replace: bool = False) -> DataFrame:
    return rank_factor_job(spark, data_dir, "after_tax_roe", stage_root, replace)


# --- insights ------------------------------------------------------------------------------


def insights_job(
    spark: SparkSession,
    data_dir: str,
    stage_root: str | None = None,
    replace: bool = False,
    sizes: Sequence[int] = INSIGHT_SIZES,
) -> DataFrame:
    """From the stored stages, write the top-20 sector counts and the long/short totals of
    both factors; returns the totals as ``factor, n, total_spread``.

    Earlier stages that the folder lacks, or has only in part after a stop, are
    produced first; finished ones are read, not recomputed. The stored ranks hold
    ten names an end, so larger sizes are ranked from the stored screens.
    """
    root = _root(spark, stage_root, "insights")
    if not stage_exists(spark, _path(root, RANK_SECTOR)):
        rank_sector_job(spark, data_dir, root, replace=True)
    for factor in filings.FACTORS:
        if not stage_exists(spark, _path(root, rank_stage(factor))):
            rank_factor_job(spark, data_dir, factor, root, replace=True)

    top = read_stage(spark, _path(root, RANK_SECTOR))
    write_stage(sectors.sector_counts(top), _path(root, TOP_SECTOR_TREND), replace)

    annual = read_stage(spark, _path(root, ANNUAL_RETURNS), returns.RETURN_COLUMNS)
    for factor in filings.FACTORS:
        if max(sizes) <= ranking.TAIL_K:
            ranked = read_stage(spark, _path(root, rank_stage(factor)))
            ranked = ranked.withColumnRenamed(factor, "factor_value").withColumn("factor", F.lit(factor))
        else:
            ranked = ranking.factor_legs(_stored_screen(spark, root, factor), max(sizes))
        spreads = portfolio.yearly_spreads(portfolio.holdings(ranked, annual, max(sizes)), sizes)
        write_stage(portfolio.total_spread(spreads).select(*TOTAL_COLUMNS), _path(root, totals_stage(factor)), replace)
    register_stage_views(spark, root)
    parts = [read_stage(spark, _path(root, totals_stage(f)), TOTAL_COLUMNS) for f in filings.FACTORS]
    return parts[0].unionByName(parts[1])


# --- exports -------------------------------------------------------------------------------


def export_annual_returns_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Publish the annual returns as one CSV file with a header, ordered by symbol then year.

    Returns the rows with ``row_pos``, their 1-based position in the file. The
    positions are numbered per symbol and offset by running counts over symbols
    (grouped by first character), so no single task numbers the whole table.
    """
    root = _root(spark, out_dir, "annual-returns-csv")
    annual = returns.annual_returns(lake.read_prices(spark, data_dir))
    # Symbols grouped by first character keep every running sum small.
    numbered = number_rows(
        annual, [], ["year"], F.col("symbol"), name="row_pos", coarse=lambda s: F.substring(s, 1, 1)
    )
    rows = numbered.select(F.col("row_pos").cast("bigint").alias("row_pos"), *returns.RETURN_COLUMNS)
    write_stage(rows, _path(root, "rows"), replace)
    stored = read_stage(spark, _path(root, "rows"), ["row_pos", *returns.RETURN_COLUMNS])
    write_sorted_csv(stored, _path(root, "annual_returns_csv"), ["row_pos"], replace)
    return stored


def export_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write chosen symbols' histories as CSV with a header, one folder per symbol, in date order.

    Rows are range-partitioned on (symbol, date), so a densely quoted symbol is
    split over several writers whose part files, in name order, continue each
    other's dates. Returns the numbered history.
    """
    root = _root(spark, out_dir, "price-history")
    history = price_history(lake.read_prices(spark, data_dir), symbols)
    write_stage(history, _path(root, "rows"), replace)
    stored = read_stage(spark, _path(root, "rows"), ["symbol", "date", "close", "pos", "part"])
    ordered = stored.repartitionByRange("symbol", "date").sortWithinPartitions("symbol", "date")
    ordered.write.mode("overwrite" if replace else "errorifexists").partitionBy("symbol").option(
        "header", "true"
    ).csv(_path(root, "history_csv"))
    return stored


# --- validation ----------------------------------------------------------------------------


def validate_prices_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Route every price row to the clean table or the quarantine table (with its reason).

    One scan and one write: rows are written partitioned by ``status``, so
    ``status=clean`` and ``status=quarantine`` are the two tables and every row
    lands in exactly one of them. Returns ``(clean, quarantine)``.
    """
    root = _root(spark, out_dir, "validated-prices")
    tagged = prices.tag_price_rows(lake.read_prices(spark, data_dir))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    write_stage(tagged.withColumn("status", status), _path(root, "prices"), replace, partition_by=["status"])
    stored = read_stage(spark, _path(root, "prices"))
    clean = stored.where(F.col("status") == "clean").drop("reason", "status")
    quarantine = stored.where(F.col("status") == "quarantine").select(*prices.QUARANTINE_COLUMNS)
    return clean, quarantine


def validate_fundamentals_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Route every filing to the clean filings or the quarantine (with its reason), in one pass."""
    root = _root(spark, out_dir, "validated-filings")
    tagged = filings.tag_filings(lake.read_fundamentals(spark, data_dir)).drop("_period")
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    write_stage(tagged.withColumn("status", status), _path(root, "filings"), replace, partition_by=["status"])
    stored = read_stage(spark, _path(root, "filings"))
    clean = stored.where(F.col("status") == "clean").drop("reason", "status")
    quarantine = stored.where(F.col("status") == "quarantine").select("filing_id", "symbol", "period_ending", "reason")
    return clean, quarantine


# --- entry points taking (spark, data_dir) ---------------------------------------------------


def validated_prices_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price validation job into a fresh folder and return its quarantine table."""
    return validate_prices_job(spark, data_dir)[1]


def validated_filings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filing validation job into a fresh folder and return its quarantine table."""
    return validate_fundamentals_job(spark, data_dir)[1]


# --- forecasting ----------------------------------------------------------------------------


def forecast_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    horizon: int = DEFAULT_HORIZON,
    max_order: tuple[int, int, int] = arima.MAX_ORDER,
    replace: bool = False,
    include_fitted: bool = False,
) -> DataFrame:
    """Fit an automatically chosen ARIMA (orders up to ``max_order``) to every chosen symbol's
    prices before ``cutoff``, forecast ``horizon`` steps and store the models, the forecasts and
    the actual holdout prices side by side.

    Returns the stored forecasts with the actual close of the matching holdout
    step (NULL where the holdout is shorter than the horizon). With
    ``include_fitted`` the in-sample fitted values are stored too (``fitted``,
    ``step <= 0``).
    """
    root = _root(spark, out_dir, "forecast")
    series = price_series(lake.read_prices(spark, data_dir))
    if symbols is not None:
        series = series.where(F.col("symbol").isin(list(symbols)))
    train, test = split_by_date(series, cutoff)
    # The models are stored once; forecasts and reports read the stored table.
    if include_fitted:
        fitted_models, fitted = arima.fit_arima_with_fitted(train, max_order, horizon)
        write_stage(fitted_models, _path(root, "models"), replace)
        write_stage(fitted, _path(root, "fitted"), replace)
    else:
        write_stage(arima.fit_arima(train, max_order, horizon), _path(root, "models"), replace)
    models = read_stage(spark, _path(root, "models"))
    write_stage(test.select("symbol", "date", "close"), _path(root, "actuals"), replace)
    predictions = arima.forecast_rows(models)
    holdout = forecast.holdout_steps(series, cutoff, horizon)
    aligned = predictions.join(holdout, ["symbol", "step"], "left").select(
        "symbol", "step", "date", "predicted", "actual"
    )
    write_stage(aligned, _path(root, "forecasts"), replace)
    return read_stage(spark, _path(root, "forecasts"), ["symbol", "step", "date", "predicted", "actual"])


def export_forecast_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Publish every symbol's automatic ARIMA forecast as CSV without a header (symbol, step,
    predicted), beside the price history with one. Returns the forecast read back from its file."""
    root = _root(spark, out_dir, "forecast-csv")
    price_rows = lake.read_prices(spark, data_dir)
    train, _ = split_by_date(price_series(price_rows))
    write_stage(arima.fit_arima(train), _path(root, "models"), replace)
    forecasts = arima.forecast_rows(read_stage(spark, _path(root, "models")))
    write_csv(forecasts, _path(root, "forecast_csv"), replace, header=False)
    write_csv(price_history(price_rows), _path(root, "history_csv"), replace)
    return spark.read.schema("symbol string, step int, predicted double").csv(_path(root, "forecast_csv"))


# --- trading rules and predictions -------------------------------------------------------------

PREDICTED_YEARS = (2011, 2016)


def trend_following_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Store every symbol's daily signals from its 50- and 200-day moving averages (``daily_signals``) and the days to
    trade (``signal_changes``: a first 'in' and each change). Returns what following them gained beside holding."""
    root = _root(spark, out_dir, "trends")
    closes = prices.trusted_daily_closes(lake.read_prices(spark, data_dir))
    write_stage(trends.daily_signals(closes), _path(root, "daily_signals"), replace)
    signals = read_stage(spark, _path(root, "daily_signals"))
    changes = signals.where("changed").select("symbol", "trade_day", "close", "signal")
    write_stage(changes, _path(root, "signal_changes"), replace)
    return trends.compare_with_holding(signals)


def return_prediction_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: tuple[int, int] = PREDICTED_YEARS,
    replace: bool = False,
) -> DataFrame:
    """Predict every company's next-year return from all filed figures known when a year had ended.

    Stores the rank scores (``scores``) and what each figure weighs in each year (``weights``), learnt from the years
    before. The first of ``years`` has none before it, so it is only learnt from.
    """
    root = _root(spark, out_dir, "predictions")
    first_year, last_year = years
    raw, receipts = lake.read_fundamentals(spark, data_dir), lake.read_filing_receipts(spark, data_dir)
    known = filings.known_at_year_ends(raw, receipts, last_year, FILED_FIGURES).where(F.col("year") >= first_year)
    annual = returns.annual_returns(lake.read_prices(spark, data_dir)).select("year", "symbol", "roi")
    write_stage(prediction.rank_scores(known.join(annual, ["year", "symbol"], "left")), _path(root, "scores"), replace)
    scores = read_stage(spark, _path(root, "scores"))
    write_stage(prediction.yearly_weights(scores, last_year), _path(root, "weights"), replace)
    return prediction.predict(scores, read_stage(spark, _path(root, "weights"))).select(
        "year", "symbol", "filing_id", "predicted", "roi"
    )
