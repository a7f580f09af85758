"""The physical plans have the shape the library is designed for."""

import contextlib
import io

from marketlens.plans import reports


def _formatted(df) -> str:
    """The physical plan tree as ``explain()`` prints it, one operator per line."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_annual_returns_scan_prices_once_without_joins(spark, sf_dir):
    text = _formatted(reports.annual_returns(spark, sf_dir))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    # only the three columns used are read
    assert "ReadSchema: struct<symbol:string,date:timestamp_ntz,close:double>" in text


def test_portfolio_sweep_has_no_union_and_one_returns_join(spark, sf_dir):
    text = _formatted(reports.portfolio_size_sweep(spark, sf_dir))
    # the two factors' rankings are stacked once and meet the returns in one join
    assert text.count("Union") == 1
    assert text.count("Join ") == 1


def test_top_k_uses_a_partial_group_limit(spark, sf_dir):
    text = _formatted(reports.top_sector_trend(spark, sf_dir))
    assert "WindowGroupLimit" in text


def test_forecast_holdout_cut_happens_before_the_shuffle(spark, sf_dir):
    text = _formatted(reports.drift_forecast_vs_actual(spark, sf_dir))
    assert "WindowGroupLimit" in text


def test_no_python_outside_the_model_fit(spark, sf_dir):
    for name in ["annual_returns", "portfolio_cash_ratio", "drift_forecast_rmse", "ar1_diff_coefficients",
                 "rolling_origin_backtest", "daily_last_close", "series_profile"]:
        text = _formatted(getattr(reports, name)(spark, sf_dir))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_filters_reach_the_scan(spark, sf_dir):
    text = _formatted(reports.drift_forecast(spark, sf_dir))
    assert "PushedFilters" in text and "LessThan(date" in text


def test_factor_rankings_cut_each_year_before_the_shuffle(spark, sf_dir):
    for name in ["portfolio_cash_ratio", "ranked_roe", "portfolio_holdings"]:
        plan = getattr(reports, name)(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
        # every window that numbers filings has a limit beneath it; the other one runs over a symbol's few years
        assert plan.count("WindowGroupLimit") == 2, name


def test_one_price_scan(spark, sf_dir):
    for name in ["ar1_diff_coefficients", "ar1_diff_forecast", "universe_coverage"]:
        text = _formatted(getattr(reports, name)(spark, sf_dir))
        assert text.count("adjusted_prices") == 1, name
