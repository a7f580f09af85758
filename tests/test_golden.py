"""Hand-checked expectations on the small tables of tests/golden.py."""

import pytest

from marketlens.operators import filings, portfolio, returns, sectors
from tests import golden


@pytest.fixture(scope="module")
def annual(spark):
    return returns.annual_returns(golden.prices(spark))


def test_annual_returns_rules(annual):
    got = {(r.year, r.symbol): r.roi for r in annual.collect()}
    assert got == {
        (2011, "AAA"): 0.5,
        (2011, "BBB"): -0.25,
        (2011, "CCC"): 0.25,
        (2011, "EEE"): None,
        (2011, "FFF"): 2.0,
        (2012, "AAA"): -0.5,
        (2012, "BBB"): 1.0,
        (2012, "EEE"): 0.125,
        (2013, "AAA"): 1.0,
    }


def test_year_end_is_last_observed_date(annual):
    row = [r for r in annual.collect() if (r.year, r.symbol) == (2011, "CCC")][0]
    assert (row.close, row.next_close, row.next_year) == (8.0, 10.0, 2012)


def test_top_sector_trend_with_k_2(spark, annual):
    listed = sectors.with_sector(annual, golden.securities(spark))
    got = {(r.year, r.sector): r.n_companies for r in sectors.sector_counts(sectors.top_performers(listed, 2)).collect()}
    assert got == {
        (2011, "Information Technology"): 2,
        (2012, "Energy"): 1,
        (2012, None): 0,
        (2013, "Information Technology"): 1,
    }


def test_portfolio_totals_for_sizes_1_and_2(spark, annual):
    loaded = filings.load_fundamentals(golden.fundamentals(spark))
    spreads = portfolio.factor_portfolios(loaded, annual, sizes=[1, 2], after_year=2010)
    got = {(r.factor, r.n): r.total_spread for r in portfolio.total_spread(spreads).collect()}
    assert got == pytest.approx(
        {
            ("cash_ratio", 1): 1.5,
            ("cash_ratio", 2): 1.75,
            ("after_tax_roe", 1): -2.25,
            ("after_tax_roe", 2): -2.25,
        }
    )


def test_screen_drops_bound_null_zero_and_negative(spark):
    loaded = filings.load_fundamentals(golden.fundamentals(spark))
    kept = {(r.symbol, r.year) for r in filings.screen_factor(loaded, "cash_ratio").collect()}
    assert ("AAA", 2010) not in kept and ("EEE", 2011) not in kept and ("FFF", 2011) not in kept
    roe = {(r.symbol, r.year) for r in filings.screen_factor(loaded, "after_tax_roe").collect()}
    assert ("DDD", 2011) not in roe and ("CCC", 2011) not in roe
