"""Automatic ARIMA for every symbol at once, from sufficient statistics.

No task or group ever holds a whole long series, so a symbol with a large share
of all quotes is no harder than any other. Every quantity the fit needs is a
per-symbol sum over its values and their lags. Series are cut into blocks of
consecutive values, each with a copy of the values just before it; tasks sum up
blocks with NumPy and Spark adds up the blocks of a symbol.

1. Differencing order. For each d up to ``max_d`` the differenced series gets a
   KPSS level-stationarity statistic (Kwiatkowski, Phillips, Schmidt and Shin,
   1992; Bartlett weights, Schwert bandwidth). Partial sums start anew in each
   block and are shifted by the total of the blocks before it. The smallest d
   whose statistic is below the 5% critical value 0.463 wins, otherwise ``max_d``.
2. ARMA orders and coefficients, by Hannan and Rissanen (1982). A long
   autoregression is fitted by least squares from summed normal equations,
   its residuals estimate the innovations, and one more sum gives the
   cross-product matrix of (1, w lags, innovation lags). Every candidate (p, q)
   is a sub-block of that matrix, so all are scored on the same observations
   by AIC; non-stationary or non-invertible candidates are rejected, and ties go
   to fewer parameters. A constant is included when d <= 1 (Hyndman and
   Khandakar, 2008).
3. The winning model and the forecast come from one small row per symbol,
   solved with NumPy in ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.series import DEFAULT_HORIZON, number_series
from marketlens.session import ensure_checkpoint_dir

MAX_ORDER = (4, 4, 4)
KPSS_CRITICAL_5PCT = 0.463
LONG_AR = 8
BLOCK_ROWS = 8192
#: Values copied from the block before; enough for the KPSS bandwidth of 10^10 values.
HALO_ROWS = 512
MIN_FIT_ROWS = 20
VARIANCE_FLOOR = 1e-12

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("q", T.IntegerType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("ar", T.ArrayType(T.DoubleType())),
        T.StructField("ma", T.ArrayType(T.DoubleType())),
        T.StructField("sigma2", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("kpss_stat", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("forecast", T.ArrayType(T.DoubleType())),
    ]
)


def schwert_lags(n: int) -> int:
    """KPSS bandwidth floor(4 * (n / 100) ** 0.25)."""
    return math.floor(4 * (n / 100) ** 0.25)


# --- blocks -----------------------------------------------------------------------------------


def series_blocks(train: DataFrame, halo: int = HALO_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``symbol, block, skip, start, closes, total, low, high``: each series cut into blocks.

    ``closes`` has the block's values in order of time, after the last ``skip``
    values of the block before; ``start`` values of the series precede its own.
    """
    block_rows = max(block_rows, 4 * halo)
    place = F.col("pos") - 1
    block = F.floor(place / block_rows)
    needed_in = F.when(place % block_rows >= block_rows - halo, F.array(block, block + 1)).otherwise(F.array(block))
    rows = number_series(train).select("symbol", "pos", "close", block.alias("home"), F.explode(needed_in).alias("block"))
    own = F.when(F.col("home") == F.col("block"), F.col("close"))
    return (
        rows.groupBy("symbol", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "close"))).alias("rows"),
            F.sum(own).alias("total"),
            F.min(own).alias("low"),
            F.max(own).alias("high"),
            F.count(own).alias("n"),
        )
        .where("n > 0")
        .select(
            "symbol",
            "block",
            (F.size("rows") - F.col("n")).cast("int").alias("skip"),
            (F.col("block") * block_rows).alias("start"),
            F.col("rows.close").alias("closes"),
            "total",
            "low",
            "high",
        )
    )


def _series_summary(blocks: DataFrame, max_d: int) -> DataFrame:
    """``symbol, n_obs, mean, low, high`` with the first and the last ``max_d + 1`` values (``head``, ``y_tail``)."""
    k = max_d + 1
    last = F.slice("closes", F.greatest(F.size("closes") - max_d, F.lit(1)), F.lit(k))
    n_obs = F.max(F.col("start") + F.size("closes") - F.col("skip"))
    return blocks.groupBy("symbol").agg(
        n_obs.alias("n_obs"),
        (F.sum("total") / n_obs).alias("mean"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min_by(F.slice("closes", 1, k), "block").alias("head"),
        F.max_by(F.reverse(last), "block").alias("y_tail"),
    )


def _moments(columns: np.ndarray) -> list[float]:
    """Upper triangle of the cross products of the given columns, the last of which is the target."""
    return (columns.T @ columns)[np.triu_indices(columns.shape[1])].tolist()


def _sum_moments(k: int) -> Column:
    """Aggregate: moments of ``k`` columns, added up over blocks."""
    return F.array(*[F.sum(F.col("moments")[i]) for i in range(k * (k + 1) // 2)]).alias("moments")


def _normal_equations(moments, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """X'X, X'y and y'y of ``k`` regressors from their moments with the target."""
    m = np.zeros((k + 1, k + 1))
    m[np.triu_indices(k + 1)] = moments
    m = np.triu(m) + np.triu(m, 1).T
    return m[:k, :k], m[:k, k], float(m[k, k])


def _lags(values: np.ndarray, k: int) -> np.ndarray:
    """One row per value from the ``k``-th on, with the values 0 .. k steps back."""
    if len(values) <= k:
        return np.zeros((0, k + 1))
    return np.lib.stride_tricks.sliding_window_view(values, k + 1)[:, ::-1]


# --- step 1: differencing order -------------------------------------------------------------

KPSS_SUMS = "symbol string, block long, d int, n long, size long, total double, s double, ss double, g double, weighted double"


def _kpss_sums(batches: Iterator[pd.DataFrame], max_d: int) -> Iterator[pd.DataFrame]:
    """Per block and d: sums of the partial sums, of their squares and of the weighted autocovariances."""
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            for d in range(min(max_d, row.n_obs - 1) + 1):
                n, mean = row.n_obs - d, row.mean
                if d:  # a sum of differences is the difference of its ends
                    mean = (np.diff(row.y_tail[:d][::-1], d - 1)[0] - np.diff(row.head[:d], d - 1)[0]) / n
                w = np.diff(row.closes, d) - mean
                begin, bandwidth = max(row.skip - d, 0), schwert_lags(n)
                if row.skip and bandwidth > begin:
                    raise ValueError(f"{row.symbol} has too many values for blocks that overlap by {row.skip}")
                own, weighted = w[begin:], 0.0
                for lag in range(1, min(bandwidth, len(w) - 1) + 1):
                    at = max(begin, lag)
                    weighted += (1 - lag / (bandwidth + 1)) * float(w[at:] @ w[at - lag : len(w) - lag])
                sums = np.cumsum(own)
                total = float(sums[-1]) if len(own) else 0.0
                out.append((row.symbol, row.block, d, n, len(own), total, sums.sum(), sums @ sums, own @ own, weighted))
        yield pd.DataFrame(out, columns=[field.split()[0] for field in KPSS_SUMS.split(", ")])


def differencing_order(blocks: DataFrame, summary: DataFrame, max_d: int) -> DataFrame:
    """``symbol, n_obs, d, kpss_stat, stationary`` and the variances of the values and of their steps."""
    rows = blocks.select("symbol", "block", "skip", "closes").join(
        summary.select("symbol", "n_obs", "mean", "head", "y_tail"), "symbol"
    )
    sums = rows.mapInPandas(partial(_kpss_sums, max_d=max_d), KPSS_SUMS)
    before = Window.partitionBy("symbol", "d").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("offset")
    squares = F.col("ss") + 2 * offset * F.col("s") + F.col("size") * offset * offset
    stats = (
        sums.withColumn("offset", F.coalesce(F.sum("total").over(before), F.lit(0.0)))
        .groupBy("symbol", "d")
        .agg(
            F.max("n").alias("n"),
            F.sum(squares).alias("ss"),
            F.sum("g").alias("g"),
            F.sum("weighted").alias("weighted"),
        )
    )
    n, variance = F.col("n").cast("double"), F.col("g") / F.col("n")
    lrv = variance + 2 * F.col("weighted") / n
    flat = (lrv <= F.lit(VARIANCE_FLOOR) * (F.abs(variance) + F.lit(1.0))) | (F.col("ss") == 0)
    eta = F.when(n < 3, F.lit(None)).when(flat, F.lit(0.0)).otherwise(F.col("ss") / (n * n * lrv))
    d = F.col("d")
    chosen = stats.select("symbol", "d", "n", variance.alias("variance"), eta.alias("eta")).groupBy("symbol").agg(
        F.max(F.col("n") + d).alias("n_obs"),
        F.min(F.when(F.col("eta") < KPSS_CRITICAL_5PCT, F.struct("d", "eta"))).alias("passed"),
        F.max(F.when(d == max_d, F.col("eta"))).alias("eta_max"),
        F.max(F.when(d == 0, F.col("variance"))).alias("variance"),
        F.max(F.when(d == 1, F.col("variance"))).alias("step_variance"),
    )
    return chosen.select(
        "symbol",
        "n_obs",
        F.coalesce(F.col("passed.d"), F.lit(max_d)).cast("int").alias("d"),
        F.coalesce(F.col("passed.eta"), F.col("eta_max")).alias("kpss_stat"),
        F.col("passed").isNotNull().alias("stationary"),
        "variance",
        "step_variance",
    )


# --- step 2: Hannan-Rissanen ------------------------------------------------------------------


def _long_ar_sums(batches: Iterator[pd.DataFrame], long_ar: int, width: int) -> Iterator[pd.DataFrame]:
    """Moments of (1, w_1 .. w_long_ar, w_0) over the block's own values that have ``width`` lags."""
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            lags = _lags(np.diff(row.closes, row.d), width)[max(row.skip - row.d - width, 0) :]
            if len(lags):
                columns = np.column_stack([np.ones(len(lags)), lags[:, 1 : long_ar + 1], lags[:, 0]])
                out.append((row.symbol, len(lags), _moments(columns)))
        yield pd.DataFrame(out, columns=["symbol", "n_rows", "moments"])


def _solve_long_ar(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        betas = []
        for moments, n_rows in zip(pdf["moments"], pdf["n_rows"]):
            a, b, _ = _normal_equations(moments, k)
            if n_rows < max(MIN_FIT_ROWS, 2 * k) or not (np.all(np.isfinite(a)) and np.all(np.isfinite(b))):
                betas.append(None)
                continue
            try:
                beta, *_ = np.linalg.lstsq(a, b, rcond=None)
            except np.linalg.LinAlgError:
                betas.append(None)
                continue
            betas.append([float(v) for v in beta])
        yield pd.DataFrame({"symbol": pdf["symbol"], "beta": betas})


def _with_innovations(row, width: int, max_q: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags of w and of the innovations for the block's own values; innovations before the first one are NaN."""
    w = _lags(np.diff(row.closes, row.d), width)
    eps = w[:, 0] - row.beta[0] - w[:, 1 : len(row.beta)] @ row.beta[1:]
    own = max(row.skip - row.d - width, 0)
    return w[own:], _lags(np.append(np.full(max_q, np.nan), eps), max_q)[own:]


ARMA_SUMS = "symbol string, block long, n_rows long, moments array<double>, w_tail array<double>, eps_tail array<double>"


def _arma_sums(batches: Iterator[pd.DataFrame], width: int, max_p: int, max_q: int) -> Iterator[pd.DataFrame]:
    """Moments of (1, w lags, innovation lags, w_0) in each block, and its last values for the forecast."""
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            w, eps = _with_innovations(row, width, max_q)
            if len(w):
                first = 0 if row.skip else max_q
                z = np.column_stack([np.ones(len(w)), w[:, 1 : max_p + 1], eps[:, 1:], w[:, 0]])[first:]
                tails = w[-1, : max_p + 1].tolist(), np.nan_to_num(eps[-1]).tolist()
                out.append((row.symbol, row.block, len(z), _moments(z), *tails))
        yield pd.DataFrame(out, columns=[field.split()[0] for field in ARMA_SUMS.split(", ")])


def _fitted_values(batches: Iterator[pd.DataFrame], width: int, max_q: int) -> Iterator[pd.DataFrame]:
    """The one-step prediction for each of the block's own values; missing innovations count as 0."""
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            w, eps = _with_innovations(row, width, max_q)
            guess = np.full(len(w), 0.0 if pd.isna(row.intercept) else row.intercept)
            guess += w[:, 1 : len(row.ar) + 1] @ row.ar + np.nan_to_num(eps[:, 1 : len(row.ma) + 1]) @ row.ma
            actual = row.closes[len(row.closes) - len(w) :]
            last = row.start + len(row.closes) - row.skip - row.n_obs
            steps = np.arange(last - len(w) + 1, last + 1)
            yield pd.DataFrame({"symbol": row.symbol, "step": steps.astype(np.int32), "predicted": actual - w[:, 0] + guess})


def _stationary(coefs) -> bool:
    """All roots of 1 - c1 z - ... - ck z^k lie outside the unit circle."""
    if len(coefs) == 0 or not np.any(coefs):
        return True
    roots = np.roots(np.r_[-np.asarray(coefs)[::-1], 1.0])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _plain_model(row, d: int, horizon: int) -> dict | None:
    """The model of a series too short for lag regressions: its mean (d = 0) or a random walk with drift.

    Series of fewer than three values, or with values that aren't finite, have none.
    """
    n = int(row.n_obs)
    d = min(d, 1)
    last = row.y_tail[0]
    c = (last - row.head[0]) / (n - 1) if d and n > 1 else row.mean
    sigma2 = row.step_variance if d else row.variance
    if n < 3 or not all(map(math.isfinite, (c, sigma2, last))):
        return None
    if row.low == row.high:
        c = 0.0 if d else row.low
    sigma2 = max(sigma2, VARIANCE_FLOOR)
    forecast = [last + c * step if d else c for step in range(1, horizon + 1)]
    aic = (n - d) * math.log(sigma2) + 4.0
    return {
        "p": 0, "d": d, "q": 0, "intercept": float(c), "ar": [], "ma": [], "sigma2": float(sigma2), "aic": aic,
        "status": "ok", "forecast": [float(x) for x in forecast],
    }


def _select_and_forecast(batches, max_p: int, max_q: int, horizon: int, fixed):
    k = 1 + max_p + max_q
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            d = int(row.d)
            base = {f.name: None for f in MODEL_SCHEMA.fields}
            base.update(symbol=row.symbol, n_obs=row.n_obs, d=d, kpss_stat=row.kpss_stat)
            if pd.isna(row.n_rows) or row.n_rows < MIN_FIT_ROWS or row.moments is None:
                plain = None if fixed else _plain_model(row, d, horizon)
                out.append({**base, **(plain or {"status": "too_short"})})
                continue
            xtx, xty, yty = _normal_equations(row.moments, k)
            n_rows = float(row.n_rows)
            if not np.all(np.isfinite(row.moments)):
                out.append({**base, "status": "non_finite"})
                continue
            const = d <= 1
            best = None
            orders = [fixed[::2]] if fixed else [(p, q) for p in range(max_p + 1) for q in range(max_q + 1)]
            for p, q in orders:
                idx = ([0] if const else []) + list(range(1, 1 + p)) + list(range(1 + max_p, 1 + max_p + q))
                if not idx:
                    rss, beta = yty, np.zeros(0)
                else:
                    a, b = xtx[np.ix_(idx, idx)], xty[idx]
                    try:
                        beta, *_ = np.linalg.lstsq(a, b, rcond=None)
                    except np.linalg.LinAlgError:
                        continue
                    rss = float(yty - beta @ b)
                c = float(beta[0]) if const and idx else 0.0
                off = 1 if const else 0
                ar = beta[off : off + p]
                ma = beta[off + p : off + p + q]
                sigma2 = max(rss / n_rows, VARIANCE_FLOOR * (1.0 + abs(yty) / n_rows))
                n_par = len(idx) + 1
                aic = n_rows * math.log(sigma2) + 2.0 * n_par
                key = (round(aic, 9), n_par)
                better = best is None or key < best[0]
                if better and (fixed or _stationary(ar) and _stationary(-ma)):
                    best = (key, p, q, c, ar, ma, sigma2, aic)
            if best is None:
                out.append({**base, "status": "no_admissible_model"})
                continue
            _, p, q, c, ar, ma, sigma2, aic = best
            forecast = _forecast(c, ar, ma, d, np.asarray(row.w_tail, float), np.asarray(row.eps_tail, float),
                                 np.asarray(row.y_tail, float), horizon)
            out.append(
                {
                    **base,
                    "p": p,
                    "q": q,
                    "intercept": c if const else None,
                    "ar": [float(x) for x in ar],
                    "ma": [float(x) for x in ma],
                    "sigma2": sigma2,
                    "aic": aic,
                    "status": "ok",
                    "forecast": [float(x) for x in forecast],
                }
            )
        frame = pd.DataFrame(out, columns=[f.name for f in MODEL_SCHEMA.fields]).astype(
            {"ar": object, "ma": object, "forecast": object}
        )
        for name in ("p", "q", "d"):
            frame[name] = frame[name].astype("Int32")
        frame["n_obs"] = frame["n_obs"].astype("Int64")
        yield frame


def _forecast(c, ar, ma, d, w_tail, eps_tail, y_tail, horizon):
    """Recursive forecast of the differenced series, integrated back d times.

    ``w_tail[j]``, ``eps_tail[j]`` and ``y_tail[j]`` are the values j steps before
    the end of the training series (j = 0 is the last one).
    """
    w_hist = list(w_tail[::-1])
    e_hist = list(eps_tail[::-1])
    preds = []
    for _ in range(horizon):
        val = c
        for i, phi in enumerate(ar, start=1):
            val += phi * w_hist[-i]
        for j, theta in enumerate(ma, start=1):
            val += theta * e_hist[-j]
        w_hist.append(val)
        e_hist.append(0.0)
        preds.append(val)
    # Last value of each difference order 0 .. d-1 at the end of the training data.
    y_recent = y_tail[: d + 1][::-1]
    levels = [float(np.diff(y_recent, n=k)[-1]) for k in range(d)]
    out = []
    for val in preds:
        for k in range(d - 1, -1, -1):
            levels[k] += val
            val = levels[k]
        out.append(val)
    return out


def fit_arima(
    train: DataFrame,
    max_order: tuple[int, int, int] = MAX_ORDER,
    horizon: int = DEFAULT_HORIZON,
    order: tuple[int, int, int] | None = None,
    long_ar: int = LONG_AR,
) -> DataFrame:
    """One model row per training series (``symbol, date, close``); see :data:`MODEL_SCHEMA`.

    With ``order`` given, that (p, d, q) is fitted for every symbol instead of
    the automatic choice. A series too short for the lag regressions gets its mean
    or a random walk with drift. ``status`` is 'ok', 'too_short' (fewer than three
    values, or too few for a fixed order), 'non_finite' or 'no_admissible_model'; only 'ok' rows carry coefficients and a forecast, and
    one symbol's failure never stops the others.
    """
    return _fit(train, max_order, horizon, order, long_ar)[0]


def fit_arima_with_fitted(
    train: DataFrame,
    max_order: tuple[int, int, int] = MAX_ORDER,
    horizon: int = DEFAULT_HORIZON,
    order: tuple[int, int, int] | None = None,
    long_ar: int = LONG_AR,
) -> tuple[DataFrame, DataFrame]:
    """The model table of :func:`fit_arima` and the in-sample fitted values.

    Fitted rows are ``symbol, step, predicted`` with ``step = pos - n_obs`` (0 for
    the last training value): the model's one-step prediction of the differenced
    series added to the undifferenced part of the actual value, computed row by
    row from the innovation table, never from a gathered series.
    """
    models, innovations = _fit(train, max_order, horizon, order, long_ar)
    ok = models.where(F.col("status") == "ok").select("symbol", "n_obs", "intercept", "ar", "ma")
    width = max(long_ar, max_order[0], order[0] if order else 0)
    max_q = max(max_order[2], order[2] if order else 0)
    fitted = innovations.join(ok, "symbol").mapInPandas(
        partial(_fitted_values, width=width, max_q=max_q), "symbol string, step int, predicted double"
    )
    return models, fitted


def _fit(
    train: DataFrame,
    max_order: tuple[int, int, int],
    horizon: int,
    order: tuple[int, int, int] | None,
    long_ar: int,
) -> tuple[DataFrame, DataFrame]:
    """The model table, and the series' blocks with their differencing order and long autoregression."""
    max_p, max_d, max_q = max_order
    if order is not None:
        max_p, max_d, max_q = max(max_p, order[0]), max(max_d, order[1]), max(max_q, order[2])
    width = max(long_ar, max_p)
    ensure_checkpoint_dir(train.sparkSession)
    # Every step reads the blocks; a reliable checkpoint (in the cluster's shared checkpoint folder) cuts them once.
    blocks = series_blocks(train, max(HALO_ROWS, max_d + width + max_q)).checkpoint()
    summary = _series_summary(blocks, max_d)
    if order is None:
        orders = differencing_order(blocks, summary, max_d)
    else:
        unknown = [F.lit(None).cast("double").alias(c) for c in ("kpss_stat", "variance", "step_variance")]
        orders = summary.select("symbol", "n_obs", F.lit(order[1]).alias("d"), *unknown)
    # The chosen orders feed both the regressions and the final model rows.
    orders = orders.checkpoint()

    differenced = blocks.select("symbol", "block", "skip", "start", "closes").join(orders.select("symbol", "d"), "symbol")
    long_sums = differenced.mapInPandas(
        partial(_long_ar_sums, long_ar=long_ar, width=width), "symbol string, n_rows long, moments array<double>"
    )
    long_stats = long_sums.groupBy("symbol").agg(F.sum("n_rows").alias("n_rows"), _sum_moments(long_ar + 2))
    betas = long_stats.mapInPandas(partial(_solve_long_ar, k=long_ar + 1), "symbol string, beta array<double>")
    innovations = differenced.join(betas.where("beta is not null").checkpoint(), "symbol")

    arma_sums = innovations.mapInPandas(partial(_arma_sums, width=width, max_p=max_p, max_q=max_q), ARMA_SUMS)
    arma_stats = arma_sums.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        _sum_moments(max_p + max_q + 2),
        F.max_by("w_tail", "block").alias("w_tail"),
        F.max_by("eps_tail", "block").alias("eps_tail"),
    )
    fixed = tuple(order) if order is not None else None
    found = orders.join(summary.drop("n_obs"), "symbol").join(arma_stats, "symbol", "left")
    # One small row a symbol, but much work on each: left as they are, all of them would end up in one task. They are dealt
    # in turn, as Spark leaves out a repartition by the key that they are joined on.
    found = found.repartition(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    models = found.mapInPandas(lambda it: _select_and_forecast(it, max_p, max_q, horizon, fixed), MODEL_SCHEMA)
    return models, innovations


def coefficient_rows(models: DataFrame) -> DataFrame:
    """One row per fitted coefficient: ``symbol, p, d, q, term, lag, value``.

    ``term`` is 'intercept', 'ar' or 'ma' (``lag`` 1, 2, ...), plus one 'sigma2'
    row with the innovation variance, so every fitted symbol appears.
    """

    def terms(name: str, values: Column) -> Column:
        return F.transform(
            F.coalesce(values, F.array().cast("array<double>")),
            lambda x, i: F.struct(F.lit(name).alias("term"), (i + 1).alias("lag"), x.alias("value")),
        )

    def single(name: str) -> Column:
        return F.array(
            F.struct(F.lit(name).alias("term"), F.lit(0).alias("lag"), F.col(name).alias("value"))
        )

    every = F.concat(single("intercept"), terms("ar", F.col("ar")), terms("ma", F.col("ma")), single("sigma2"))
    return (
        models.where(F.col("status") == "ok")
        .select("symbol", "p", "d", "q", F.explode(every).alias("c"))
        .select("symbol", "p", "d", "q", "c.term", "c.lag", "c.value")
        .where("value is not null")
    )


def forecast_rows(models: DataFrame) -> DataFrame:
    """``symbol, step, predicted`` for every symbol with a model."""
    return models.where(F.col("status") == "ok").select(
        "symbol", F.posexplode("forecast").alias("i", "predicted")
    ).select("symbol", (F.col("i") + 1).alias("step"), "predicted")


def choose_differencing(train: DataFrame, max_d: int = MAX_ORDER[1]) -> DataFrame:
    """``symbol, n_obs, d, kpss_stat, stationary``: the smallest order of differencing, up to
    ``max_d``, whose differenced training series passes the KPSS test at 5%."""
    ensure_checkpoint_dir(train.sparkSession)
    blocks = series_blocks(train, max(HALO_ROWS, max_d)).checkpoint()
    chosen = differencing_order(blocks, _series_summary(blocks, max_d), max_d)
    return chosen.drop("variance", "step_variance")
