"""Closed-form per-symbol forecasts and their scoring.

Random walk with drift (ARIMA (0,1,0) with a constant) needs only the count,
first and last training values of a series, and ARIMA (1,1,0) with a constant is
an ordinary least-squares fit on first differences. Both reduce to aggregates
that Spark combines map-side, so they run over every symbol at once no matter
how unevenly the quotes are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.series import (
    DEFAULT_CUTOFF,
    DEFAULT_HORIZON,
    POSITION_GRAIN,
    first_steps,
    split_by_date,
)

BACKTEST_CUTOFFS = ("2012-01-01", "2013-01-01", "2014-01-01", "2015-01-01", "2016-01-01")


def _steps(horizon: int) -> F.Column:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def drift_fit(train: DataFrame) -> DataFrame:
    """``symbol, n, y_first, y_last`` of each training series with at least two values."""
    return (
        train.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct("date", "close")).alias("first"),
            F.max(F.struct("date", "close")).alias("last"),
        )
        .where(F.col("n") >= 2)
        .select("symbol", "n", F.col("first.close").alias("y_first"), F.col("last.close").alias("y_last"))
    )


def drift_predictions(fit: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """y_n + h * (y_n - y_1) / (n - 1) for h = 1..horizon."""
    rows = fit.select("*", _steps(horizon))
    slope = (F.col("y_last") - F.col("y_first")) / (F.col("n") - 1)
    return rows.withColumn("predicted", F.col("y_last") + F.col("step") * slope)


def drift_forecast(series: DataFrame, cutoff=DEFAULT_CUTOFF, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    train, _ = split_by_date(series, cutoff)
    return drift_predictions(drift_fit(train), horizon).select("symbol", "step", "predicted")


def holdout_steps(series: DataFrame, cutoff=DEFAULT_CUTOFF, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``symbol, step, date, actual``: the first ``horizon`` holdout values of each symbol."""
    _, test = split_by_date(series, cutoff)
    return first_steps(test, horizon).select("symbol", "step", "date", F.col("close").alias("actual"))


def pair_with_actual(predictions: DataFrame, holdout: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Forecast steps that have a matching holdout observation, with the error actual - predicted."""
    keys = list(keys)
    return predictions.join(holdout, [*keys, "step"], "inner").select(
        *keys,
        "step",
        "date",
        "predicted",
        "actual",
        (F.col("actual") - F.col("predicted")).alias("error"),
    )


def rmse(paired: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Root mean squared error per key over its paired steps."""
    return paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def drift_vs_actual(series: DataFrame, cutoff=DEFAULT_CUTOFF, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    return pair_with_actual(drift_forecast(series, cutoff, horizon), holdout_steps(series, cutoff, horizon))


def drift_rmse(series: DataFrame, cutoff=DEFAULT_CUTOFF, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    return rmse(drift_vs_actual(series, cutoff, horizon))


def drift_accuracy_by_sector(
    series: DataFrame, securities: DataFrame, cutoff=DEFAULT_CUTOFF, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Mean drift rmse per sector, raw and scaled by each symbol's last training close."""
    train, _ = split_by_date(series, cutoff)
    fit = drift_fit(train)
    scored = rmse(pair_with_actual(drift_predictions(fit, horizon), holdout_steps(series, cutoff, horizon)))
    listed = scored.join(fit.select("symbol", "y_last"), "symbol").join(
        securities.select("symbol", "sector"), "symbol", "inner"
    )
    scaled = F.when(F.col("y_last") != 0, F.col("rmse") / F.col("y_last"))
    return listed.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.avg("rmse").alias("mean_rmse"),
        F.avg(scaled).alias("mean_scaled_rmse"),
    )


def rolling_origin_backtest(
    series: DataFrame, cutoffs: Sequence[str] = BACKTEST_CUTOFFS, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Drift forecast re-run from several training cutoffs, scored per cutoff and symbol.

    Training statistics for all cutoffs come from one conditional aggregate per
    symbol. Holdout rows are cut to the first ``horizon`` after their latest cutoff before
    any shuffle; only those left are copied to the earlier cutoffs that may still need them.
    """
    cuts = [F.lit(c).cast("date") for c in cutoffs]
    stats = []
    for i, c in enumerate(cuts):
        before = F.col("date") < c.cast("timestamp_ntz")
        stats += [
            F.count_if(before).alias(f"n{i}"),
            F.min(F.when(before, F.struct("date", "close"))).alias(f"f{i}"),
            F.max(F.when(before, F.struct("date", "close"))).alias(f"l{i}"),
        ]
    per_symbol = series.groupBy("symbol").agg(*stats)
    fits = per_symbol.select(
        "symbol",
        F.explode(
            F.array(
                *[
                    F.struct(
                        c.alias("cutoff"),
                        F.col(f"n{i}").alias("n"),
                        F.col(f"f{i}.close").alias("y_first"),
                        F.col(f"l{i}.close").alias("y_last"),
                    )
                    for i, c in enumerate(cuts)
                ]
            )
        ).alias("fit"),
    ).select("symbol", "fit.*")
    fits = fits.where(F.col("n") >= 2)
    predictions = drift_predictions(fits, horizon).select("cutoff", "symbol", "n", "step", "predicted")

    passed = F.filter(F.array(*cuts), lambda c: c.cast("timestamp_ntz") <= F.col("date"))
    tagged = series.withColumn("passed", passed).where(F.size("passed") > 0)
    nearest = first_steps(tagged, horizon, keys=("passed", "symbol"))
    copied = nearest.select("symbol", "date", "close", F.explode("passed").alias("cutoff"))
    holdout = first_steps(copied, horizon, keys=("cutoff", "symbol")).select(
        "cutoff", "symbol", "step", "date", F.col("close").alias("actual")
    )
    paired = predictions.join(holdout, ["cutoff", "symbol", "step"], "inner").withColumn(
        "error", F.col("actual") - F.col("predicted")
    )
    return paired.groupBy("cutoff", "symbol").agg(
        F.first("n").alias("n_train"),
        F.count(F.lit(1)).alias("n_points"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def _bucket_sums(train: DataFrame, grain: str = POSITION_GRAIN) -> DataFrame:
    """One row per symbol and time bucket: sums over its neighbouring differences, and its outermost values.

    x is a difference and z the next one. Differences that reach back into earlier buckets aren't in the sums yet.
    """
    within = Window.partitionBy("symbol", "bucket").orderBy("date")
    rows = train.withColumn("bucket", F.date_trunc(grain, "date")).select(
        "symbol",
        "bucket",
        "date",
        "close",
        F.lag("close").over(within).alias("before"),
        F.lag("close", 2).over(within).alias("before_that"),
    )
    x, z = F.col("before") - F.col("before_that"), F.col("close") - F.col("before")
    second = F.col("before").isNotNull() & F.col("before_that").isNull()
    return rows.groupBy("symbol", "bucket").agg(
        F.count("*").alias("n"),
        F.min_by("close", "date").alias("first"),
        F.max(F.when(second, F.col("close"))).alias("second"),
        F.max_by("before", "date").alias("last_but_one"),
        F.max_by("close", "date").alias("last"),
        F.count(x).alias("pairs"),
        F.sum(x).alias("x"),
        F.sum(F.when(x.isNotNull(), z)).alias("z"),
        F.sum(x * x).alias("xx"),
        F.sum(x * z).alias("xz"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )


def ar1_diff_fit(train: DataFrame, grain: str = POSITION_GRAIN) -> DataFrame:
    """OLS of z_t on z_(t-1) (z the first difference) per symbol, with the last values for forecasting.

    Columns: ``symbol, n_obs, phi, intercept, y_last, z_last``. Symbols with fewer
    than two pairs or a constant z_(t-1) have no defined slope and give no row.

    The prices are read once and need no positions: each time bucket is summed up on its own, and only the last two
    values of a bucket are carried into the next. So a task holds one bucket of a symbol, or one row per bucket.
    """
    buckets = Window.partitionBy("symbol").orderBy("bucket")
    before = F.lag("last").over(buckets)
    before_that = F.coalesce(F.lag("last_but_one").over(buckets), F.lag("last", 2).over(buckets))
    linked = _bucket_sums(train, grain).withColumns({"before": before, "before_that": before_that})
    # The first two values of a bucket follow on from the buckets before it.
    joints = F.array(
        F.struct((F.col("before") - F.col("before_that")).alias("x"), (F.col("first") - F.col("before")).alias("z")),
        F.struct((F.col("first") - F.col("before")).alias("x"), (F.col("second") - F.col("first")).alias("z")),
    )
    joints = F.filter(joints, lambda p: p["x"].isNotNull() & p["z"].isNotNull())

    def total(column: str, of_joint: Callable[[Column], Column]) -> Column:
        more = F.aggregate(F.transform(joints, of_joint), F.lit(0.0), lambda a, b: a + b)
        return F.sum(F.coalesce(column, F.lit(0.0)) + more).alias(column)

    x_of_joints = F.transform(joints, lambda p: p["x"])
    sums = linked.groupBy("symbol").agg(
        F.sum("n").alias("n_obs"),
        F.sum(F.col("pairs") + F.size(joints)).alias("pairs"),
        total("x", lambda p: p["x"]),
        total("z", lambda p: p["z"]),
        total("xx", lambda p: p["x"] * p["x"]),
        total("xz", lambda p: p["x"] * p["z"]),
        F.min(F.least("low", F.array_min(x_of_joints))).alias("low"),
        F.max(F.greatest("high", F.array_max(x_of_joints))).alias("high"),
        F.max_by("last", "bucket").alias("y_last"),
        F.max_by(F.col("last") - F.coalesce("last_but_one", "before"), "bucket").alias("z_last"),
    )
    defined = sums.where((F.col("pairs") >= 2) & (F.col("high") > F.col("low")))
    phi = (F.col("xz") - F.col("x") * F.col("z") / F.col("pairs")) / (F.col("xx") - F.col("x") * F.col("x") / F.col("pairs"))
    return defined.withColumn("phi", phi).select(
        "symbol",
        "n_obs",
        "phi",
        ((F.col("z") - F.col("phi") * F.col("x")) / F.col("pairs")).alias("intercept"),
        "y_last",
        "z_last",
    )


def ar1_diff_coefficients(series: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    train, _ = split_by_date(series, cutoff)
    return ar1_diff_fit(train).select("symbol", "n_obs", "phi", "intercept")


def ar1_diff_predictions(fit: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """y_n + h*mu + (z_n - mu) * phi * (1 - phi^h) / (1 - phi), mu = c / (1 - phi); phi = 1 gives no rows."""
    phi, c = F.col("phi"), F.col("intercept")
    mu = c / (F.lit(1.0) - phi)
    h = F.col("step")
    predicted = (
        F.col("y_last") + h * mu + (F.col("z_last") - mu) * phi * (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi)
    )
    return fit.where(phi != 1.0).select("*", _steps(horizon)).select("symbol", "step", predicted.alias("predicted"))


def ar1_diff_forecast(series: DataFrame, cutoff=DEFAULT_CUTOFF, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    train, _ = split_by_date(series, cutoff)
    return ar1_diff_predictions(ar1_diff_fit(train), horizon)


__all__ = [
    "drift_fit",
    "drift_forecast",
    "holdout_steps",
    "pair_with_actual",
    "rmse",
    "rolling_origin_backtest",
    "ar1_diff_fit",
    "ar1_diff_forecast",
]
