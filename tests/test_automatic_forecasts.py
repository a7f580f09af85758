"""The automatic ARIMA job and its reports agree with each other and with plain arithmetic."""

import math
import tempfile

import pytest

from marketlens.plans import jobs, reports


@pytest.fixture(scope="module")
def by_symbol(spark, small_dir):
    root = tempfile.mkdtemp(prefix="marketlens-forecast-")
    rows = {}
    for r in jobs.forecast_job(spark, small_dir, out_dir=f"{root}/all").collect():
        rows.setdefault(r.symbol, {})[r.step] = r
    return rows


def test_forecast_job_for_chosen_symbols(spark, small_dir, by_symbol):
    chosen = sorted(by_symbol)[:2]
    root = tempfile.mkdtemp(prefix="marketlens-forecast-")
    found = jobs.forecast_job(spark, small_dir, out_dir=f"{root}/some", symbols=chosen).collect()
    assert {r.symbol for r in found} == set(chosen) and len(found) == 22
    for r in found:
        assert math.isclose(r.predicted, by_symbol[r.symbol][r.step].predicted, rel_tol=1e-9)


def test_pairs_and_errors(spark, small_dir, by_symbol):
    pairs = reports.forecast_vs_actual(spark, small_dir).collect()
    paired = {(s, k): r for s, steps in by_symbol.items() for k, r in steps.items() if r.actual is not None}
    assert {(r.symbol, r.step) for r in pairs} == set(paired) and pairs
    squares = {}
    for r in pairs:
        want = paired[r.symbol, r.step]
        assert r.actual == want.actual and math.isclose(r.predicted, want.predicted, rel_tol=1e-9)
        squares.setdefault(r.symbol, []).append((want.actual - want.predicted) ** 2)
    scores = {r.symbol: r for r in reports.forecast_model_comparison(spark, small_dir).collect()}
    for r in reports.forecast_rmse(spark, small_dir).collect():
        want = math.sqrt(sum(squares[r.symbol]) / len(squares[r.symbol]))
        assert math.isclose(r.rmse, want, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(scores[r.symbol].arima_rmse, want, rel_tol=1e-6, abs_tol=1e-9)


def test_coefficients_belong_to_the_models(spark, small_dir):
    models = {r.symbol: r for r in reports.arima_models(spark, small_dir).where("status = 'ok'").collect()}
    terms = {}
    for r in reports.arima_coefficients(spark, small_dir).collect():
        terms.setdefault(r.symbol, {}).setdefault(r.term, []).append(r.lag)
    assert set(terms) == set(models)
    for symbol, model in models.items():
        assert sorted(terms[symbol].get("ar", [])) == list(range(1, model.p + 1))
        assert sorted(terms[symbol].get("ma", [])) == list(range(1, model.q + 1))
