"""Moving-average signals, reactions to filings, predicted returns and the role of luck, on small made-up tables."""

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import factors, prediction, reactions, significance, trends
from marketlens.plans import jobs, reports
from marketlens.sources.schemas import FILED_FIGURES

CLOSES = "symbol string, trade_day date, close double"


def _closes(spark, series):
    start = dt.date(2015, 1, 1)
    rows = [(s, start + dt.timedelta(days=i), float(c)) for s, values in series.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, CLOSES)


def test_trend_returns_equal_a_walk_through_each_day(spark):
    rng = np.random.default_rng(7)
    series = {s: np.exp(np.cumsum(rng.normal(0, 0.05, 60))) for s in "ABC"} | {"FLAT": [0.1] * 30, "SHORT": [1.0] * 10}
    got = {r.symbol: r for r in trends.compare_with_holding(trends.daily_signals(_closes(spark, series), 3, 10)).collect()}
    assert set(got) == {"A", "B", "C", "FLAT"}
    for symbol, row in got.items():
        c = pd.Series(series[symbol])
        is_in = (c.rolling(3).mean() > c.rolling(10).mean() * (1 + 1e-9)).to_numpy()
        value, buys = 1.0, 0
        for i in range(9, len(c) - 1):
            if is_in[i]:
                value *= c[i + 1] / c[i]
                buys += i == 9 or not is_in[i - 1]
        assert (row.n_days, row.n_buys, row.signal) == (len(c) - 10, buys, "in" if is_in[-1] else "out")
        np.testing.assert_allclose([row.trend_return, row.hold_return], [value - 1, c.iloc[-1] / c[9] - 1], atol=1e-12)
    assert got["FLAT"].n_buys == 0 and got["FLAT"].trend_return == 0


def test_a_symbol_that_never_moves_has_a_beta_but_no_correlation(spark):
    fund = [10.0, 11.0, 10.0, 12.0, 11.0]
    closes = _closes(spark, {"QZ": fund, "FLAT": [3.0] * 5, "TWIN": [2 * c for c in fund]})
    got = {r.symbol: r for r in factors.market_beta(closes).collect()}
    assert set(got) == {"FLAT", "TWIN"}
    assert tuple(got["FLAT"]) == ("FLAT", 4, 0.0, None, 0.0)
    np.testing.assert_allclose([got["TWIN"].beta, got["TWIN"].correlation], [1, 1], atol=1e-12)


def test_signal_changes_are_stored_and_alternate(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "trends")
    summary = {r.symbol: r for r in jobs.trend_following_job(spark, sf_dir, out).collect()}
    changes = spark.read.parquet(f"{out}/signal_changes").toPandas().sort_values("trade_day")
    assert list(changes.columns) == ["symbol", "trade_day", "close", "signal"]
    for symbol, rows in changes.groupby("symbol"):
        assert list(rows["signal"]) == (["in", "out"] * len(rows))[: len(rows)]
        if symbol in summary:  # a signal on the very last day buys nothing yet
            assert (rows["signal"] == "in").sum() - summary[symbol].n_buys in (0, 1)
            assert rows["signal"].iloc[-1] == summary[symbol].signal


FILED = "symbol string, period_ending date, loaded_at timestamp_ntz, filing_id long, cash_ratio double, after_tax_roe double"


def test_a_factor_is_compared_with_the_latest_period_known_by_then(spark):
    nan, at = float("nan"), dt.datetime
    rows = [
        ("A", dt.date(2011, 12, 31), at(2012, 3, 1), 1, 10.0, 5.0),
        ("A", dt.date(2012, 12, 31), at(2014, 9, 1), 2, 99.0, 5.0),  # comes in after the next period
        ("A", dt.date(2013, 12, 31), at(2014, 3, 1), 3, 20.0, nan),
        ("A", dt.date(2014, 12, 31), at(2015, 3, 1), 4, 20.0, 1.0),
        ("B", dt.date(2014, 12, 31), at(2015, 3, 1), 5, None, 1.0),
    ]
    changes = reactions.factor_changes(spark.createDataFrame(rows, FILED)).collect()
    got = {(r.symbol, r.loaded_at.year, r.loaded_at.month): (r.cash_ratio, r.after_tax_roe) for r in changes}
    assert got == {
        ("A", 2012, 3): (None, None),
        ("A", 2014, 9): ("up", "same"),
        ("A", 2014, 3): ("up", None),
        ("A", 2015, 3): ("same", None),
        ("B", 2015, 3): (None, None),
    }


def test_reaction_counts_market_days_from_the_first_after_the_filing(spark):
    days = {d: dt.date(2015, 1, d) for d in range(1, 10)}
    market = [("QZ", days[d], 100.0) for d in (1, 2, 5, 6, 7)]  # 3 and 4 January: closed
    stock = [("A", days[d], c) for d, c in ((1, 10.0), (2, 10.0), (3, 50.0), (5, 11.0), (7, 22.0))]
    closes = spark.createDataFrame(market + stock, CLOSES)
    filed = [
        ("A", dt.date(2013, 12, 31), dt.datetime(2014, 3, 1), 1, 1.0, None),  # before the first market day
        ("A", dt.date(2014, 12, 31), dt.datetime(2015, 1, 3, 22), 2, 2.0, None),
    ]
    got = reactions.filing_reaction(spark.createDataFrame(filed, FILED), closes).orderBy("day").collect()
    assert [(r.factor, r.change, r.day, r.n_filings) for r in got] == [("cash_ratio", "up", d, 1) for d in (-1, 0)]
    np.testing.assert_allclose([r.mean_excess for r in got], [0.0, 0.1], atol=1e-12)
    np.testing.assert_allclose([r.cum_excess for r in got], [0.0, 0.1], atol=1e-12)


def _scores(values: pd.Series) -> pd.Series:
    return ((values.rank() - 0.5) / values.count() - 0.5).fillna(0.0)


def test_predictions_equal_ridge_regression_on_ranks(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame(rng.integers(0, 9, (120, len(FILED_FIGURES))).astype(float), columns=list(FILED_FIGURES))
    table = table.mask(rng.random(table.shape) < 0.1)
    table.insert(0, "year", np.repeat([2011, 2012, 2013, 2014], 30))
    table.insert(1, "symbol", [f"S{i % 30}" for i in range(120)])
    table.insert(2, "filing_id", range(120))
    table["roi"] = np.where(rng.random(120) < 0.2, np.nan, rng.normal(size=120))
    raw = [tuple(None if isinstance(v, float) and np.isnan(v) and i % 2 else v for v in r) for i, r in enumerate(table.itertuples(index=False, name=None))]
    schema = "year int, symbol string, filing_id long, " + ", ".join(f"{c} double" for c in (*FILED_FIGURES, "roi"))
    scored = prediction.rank_scores(spark.createDataFrame(raw, schema))
    got = {r.filing_id: r.predicted for r in prediction.predict(scored, prediction.yearly_weights(scored, 2014)).collect()}
    assert set(got) == set(range(30, 120))
    x = table.groupby("year")[list(FILED_FIGURES)].transform(_scores).to_numpy()
    y = table.groupby("year")["roi"].transform(_scores).to_numpy()
    for year in (2012, 2013, 2014):
        known = ((table["year"] < year) & table["roi"].notna()).to_numpy()
        weights = np.linalg.solve(x[known].T @ x[known] + np.eye(x.shape[1]), x[known].T @ y[known])
        for i in np.flatnonzero(table["year"] == year):
            assert got[i] == pytest.approx(x[i] @ weights, abs=1e-9)


def test_prediction_job_stores_a_weight_for_every_figure_and_year(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "predictions")
    years = {r.year for r in jobs.return_prediction_job(spark, small_dir, out).select("year").distinct().collect()}
    weights = spark.read.parquet(f"{out}/weights").groupBy("year").agg(F.count_distinct("figure").alias("n")).collect()
    assert years and years <= {2012, 2013, 2014, 2015, 2016}
    assert {r.year for r in weights} >= years and {r.n for r in weights} == {len(FILED_FIGURES)}


def _total(orders, roi, n):
    """The total of one order for each year, by the portfolios' own rules; 0 where no year counts."""
    total = 0.0
    for year, order in orders.items():
        long, short = ([roi[year, i] for i in leg if (year, i) in roi] for leg in (order[:n], order[::-1][:n]))
        sums = [[v for v in leg if v is not None] for leg in (long, short)]
        if all(sums):
            total += sum(sums[0]) - sum(sums[1])
    return total


@pytest.mark.parametrize("n", [1, 2, 4])
def test_luck_equals_all_orders_counted_out(spark, n):
    # Filing 3 of 2012 has no return, filing 1 of 2013 a null one.
    roi = {(2012, 0): 0.5, (2012, 1): -0.2, (2012, 2): 0.1, (2013, 0): 0.3, (2013, 1): None, (2013, 2): -0.4, (2013, 3): 0.3}
    filed = [("f", y, f"S{i}", i, 1.0) for y in (2012, 2013) for i in range(4)]
    screened = spark.createDataFrame(filed, "factor string, year int, symbol string, filing_id long, factor_value double")
    annual = spark.createDataFrame([(f"S{i}", y, v) for (y, i), v in roi.items()], "symbol string, year int, roi double")
    orders = list(itertools.permutations(range(4)))
    chance = np.abs([_total({2012: a, 2013: b}, roi, n) for a in orders for b in orders])
    for total in (0.0, 0.3, -0.9, None, float("nan")):
        totals = spark.createDataFrame([("f", n, total)], "factor string, n int, total_spread double")
        (row,) = significance.luck(screened, annual, totals, [n]).collect()
        if total is None or np.isnan(total):
            assert row.p_value is None
        else:
            assert row.p_value == pytest.approx(np.mean(chance > abs(total) - 1e-9), abs=0.02)
            assert total or row.p_value == 1


def test_places_are_distinct_and_evenly_spread():
    picked = significance.distinct_places(np.random.default_rng(1), 6000, 5, 3)
    assert all(len(set(row)) == 3 for row in picked.tolist())
    _, counts = np.unique(picked, axis=0, return_counts=True)
    assert len(counts) == 60 and counts.min() > 60 and counts.max() < 145


def test_totals_beside_luck_are_those_of_the_portfolios(spark, small_dir):
    got = {(r.factor, r.n): r.total_spread for r in reports.portfolio_significance(spark, small_dir).collect()}
    want = {("cash_ratio", r.n): r.total_spread for r in reports.portfolio_cash_ratio(spark, small_dir).collect()}
    want |= {("after_tax_roe", r.n): r.total_spread for r in reports.portfolio_roe(spark, small_dir).collect()}
    assert got == pytest.approx(want)
