"""Forecasts on seeded made-up series whose right answers are known in closed form."""

import datetime as dt
import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import arima, forecast

BASE = dt.datetime(2000, 1, 3)


def _frame(spark, series: dict[str, list]) -> "DataFrame":
    rows = []
    for symbol, values in series.items():
        for i, v in enumerate(values):
            rows.append((symbol, BASE + dt.timedelta(days=i), None if v is None else float(v)))
    rng = np.random.default_rng(7)
    rng.shuffle(rows)
    pdf = pd.DataFrame(rows, columns=["symbol", "date", "close"])
    frame = spark.createDataFrame(pdf, "symbol string, date timestamp, close double")
    return frame.select(
        "symbol",
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.when(~F.isnan("close"), F.col("close")).alias("close"),
    )


@pytest.fixture(scope="module")
def seeded(spark):
    rng = np.random.default_rng(42)
    e = rng.standard_normal(2000)
    ar1 = np.zeros(2000)
    for t in range(1, 2000):
        ar1[t] = 0.6 * ar1[t - 1] + e[t]
    m = rng.standard_normal(2001)
    ma1 = m[1:] + 0.5 * m[:-1]
    walk = np.cumsum(0.1 + rng.standard_normal(2000)) + 100
    holes = [None if rng.random() < 0.05 else v for v in ar1 + 20]
    return _frame(
        spark,
        {
            "LINE": [10 + 2 * t for t in range(100)],
            "FLAT": [50.0] * 100,
            "AR1": list(ar1 + 10),
            "MA1": list(ma1 + 5),
            "WALK": list(walk),
            "HOLES": holes,
            "SHORT": [1.0, 2.0],
        },
    )


@pytest.fixture(scope="module")
def models(seeded):
    return {r.symbol: r for r in arima.fit_arima(seeded.where(F.col("close").isNotNull())).collect()}


def test_line_is_differenced_and_continued(models):
    line = models["LINE"]
    assert line.d == 1 and line.status == "ok"
    assert line.forecast == pytest.approx([210.0 + 2 * h for h in range(11)])


def test_flat_series_forecasts_its_level(models):
    flat = models["FLAT"]
    assert flat.status == "ok" and flat.d == 0
    assert flat.forecast == pytest.approx([50.0] * 11)


def test_random_walk_is_differenced(models):
    assert models["WALK"].d >= 1


def test_short_series_reports_status_without_forecast(models):
    assert models["SHORT"].status == "too_short" and models["SHORT"].forecast is None
    assert models["LINE"].status == "ok"


def test_one_bad_series_does_not_stop_the_others(spark):
    bad = _frame(spark, {"BAD": [1.0, float("nan")] * 30, "LINE": [10 + 2 * t for t in range(60)]})
    bad = bad.withColumn("close", F.when(F.col("symbol") == "BAD", F.lit(float("nan")) * F.col("close")).otherwise(F.col("close")))
    got = {r.symbol: r.status for r in arima.fit_arima(bad.where(F.col("close").isNotNull())).collect()}
    assert got["LINE"] == "ok" and got["BAD"] != "ok"


def test_nulls_are_skipped(models, seeded):
    expected = seeded.where((F.col("symbol") == "HOLES") & F.col("close").isNotNull()).count()
    assert models["HOLES"].n_obs == expected


def test_fixed_orders_recover_coefficients(seeded):
    ar = arima.fit_arima(seeded.where(F.col("symbol") == "AR1"), order=(1, 0, 0)).first()
    assert ar.ar[0] == pytest.approx(0.6, abs=0.1)
    ma = arima.fit_arima(seeded.where(F.col("symbol") == "MA1"), order=(0, 0, 1)).first()
    assert ma.ma[0] == pytest.approx(0.5, abs=0.1)


def test_kpss_matches_direct_computation(seeded):
    ar1 = seeded.where(F.col("symbol") == "AR1")
    values = np.array([r.close for r in ar1.orderBy("date").collect()])

    def kpss(w):
        n = len(w)
        e = w - w.mean()
        s = np.cumsum(e)
        lags = int(np.floor(4 * (n / 100) ** 0.25))
        lrv = e @ e / n + 2 * sum((1 - j / (lags + 1)) * (e[j:] @ e[:-j]) / n for j in range(1, lags + 1))
        return s @ s / (n * n * lrv)

    row = arima.choose_differencing(ar1).first()
    want = [kpss(np.diff(values, n=d)) for d in range(5)]
    chosen = next((d for d, v in enumerate(want) if v < arima.KPSS_CRITICAL_5PCT), 4)
    assert row.d == chosen
    assert row.kpss_stat == pytest.approx(want[chosen], rel=1e-9)


def test_statistics_do_not_depend_on_how_a_series_is_cut(seeded):
    train = seeded.where(F.col("close").isNotNull())

    def chosen(**cut):
        blocks = arima.series_blocks(train, **cut)
        return {r.symbol: r for r in arima.differencing_order(blocks, arima._series_summary(blocks, 4), 4).collect()}

    whole, pieces = chosen(), chosen(halo=20, block_rows=90)
    assert set(whole) == set(pieces)
    for symbol, row in whole.items():
        assert (pieces[symbol].n_obs, pieces[symbol].d) == (row.n_obs, row.d)
        if row.kpss_stat is None:  # fewer than three values
            assert pieces[symbol].kpss_stat is None
        else:
            assert pieces[symbol].kpss_stat == pytest.approx(row.kpss_stat, rel=1e-9)


def test_drift_forecast_scores_zero_on_a_straight_line(spark):
    line = _frame(spark, {"LINE": [10 + 2 * t for t in range(120)]})
    cutoff = BASE + dt.timedelta(days=100)
    scored = forecast.drift_rmse(line, cutoff=cutoff.strftime("%Y-%m-%d %H:%M:%S")).first()
    assert scored.n_points == 11 and scored.rmse == pytest.approx(0.0, abs=1e-9)


def test_ar1_diff_forecast_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    z = np.zeros(300)
    for t in range(1, 300):
        z[t] = 0.3 + 0.4 * z[t - 1] + rng.standard_normal()
    y = 100 + np.cumsum(z)
    frame = _frame(spark, {"S": list(y)})
    cutoff = (BASE + dt.timedelta(days=300)).strftime("%Y-%m-%d %H:%M:%S")
    fit = forecast.ar1_diff_fit(frame).first()
    dz = np.diff(y)
    phi, c = np.polyfit(dz[:-1], dz[1:], 1)
    assert fit.phi == pytest.approx(phi, rel=1e-9) and fit.intercept == pytest.approx(c, rel=1e-9)
    preds = [r.predicted for r in forecast.ar1_diff_forecast(frame, cutoff=cutoff).orderBy("step").collect()]
    mu = c / (1 - phi)
    want = [y[-1] + h * mu + (dz[-1] - mu) * phi * (1 - phi**h) / (1 - phi) for h in range(1, 12)]
    assert preds == pytest.approx(want, rel=1e-9)


def test_fitted_values_follow_a_straight_line(spark):
    line = _frame(spark, {"LINE": [10 + 2 * t for t in range(80)]})
    models, fitted = arima.fit_arima_with_fitted(line)
    rows = sorted((r.step, r.predicted) for r in fitted.collect())
    assert rows and rows[-1][0] == 0
    for step, predicted in rows:
        assert predicted == pytest.approx(10 + 2 * (79 + step))


def test_coefficient_rows_cover_every_fitted_symbol(spark):
    frame = _frame(spark, {"LINE": [10 + 2 * t for t in range(80)], "FLAT": [50.0] * 80, "SHORT": [1.0, 2.0]})
    models = arima.fit_arima(frame)
    rows = arima.coefficient_rows(models).collect()
    fitted = {r.symbol for r in models.where("status = 'ok'").collect()}
    assert {r.symbol for r in rows if r.term == "sigma2"} == fitted == {"LINE", "FLAT"}
    line = {(r.term, r.lag): r.value for r in rows if r.symbol == "LINE"}
    assert line[("intercept", 0)] == pytest.approx(2.0)


def test_ar1_sums_up_a_daily_series_in_far_fewer_rows_than_it_has_values(spark):
    series = _frame(spark, {"A": [100 + i % 7 for i in range(700)]})
    by_default = inspect.signature(forecast.ar1_diff_fit).parameters["grain"].default
    assert forecast._bucket_sums(series, by_default).count() <= 101


def test_models_are_chosen_in_several_tasks(spark):
    rng = np.random.default_rng(5)
    train = _frame(spark, {f"S{i}": list(rng.standard_normal(40)) for i in range(24)})
    found = arima.fit_arima(train).select("symbol", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 24
    assert len({r.task for r in found}) > 1
