"""Laws the analyses must obey, checked on generated made-up price panels."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import filings, portfolio, prices, ranking, returns
from marketlens.sources import schemas
from tests.golden import filings_table

SYMBOLS = ["AA", "BB", "CC", "DD"]

panel = st.lists(
    st.tuples(
        st.sampled_from(SYMBOLS),
        st.integers(min_value=0, max_value=5 * 365),
        st.floats(min_value=0.5, max_value=500.0, allow_nan=False),
        st.integers(min_value=0, max_value=5),
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _prices(spark, rows):
    base = dt.datetime(2011, 1, 3)
    data = [
        (s, base + dt.timedelta(days=d), c, c, c, c, 1, base + dt.timedelta(days=d, hours=18 + late))
        for s, d, c, late in rows
    ]
    return spark.createDataFrame(data, schemas.PRICES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=panel, factor=st.floats(min_value=0.1, max_value=50.0))
def test_scaling_a_symbol_leaves_its_returns_unchanged(spark, rows, factor):
    df = _prices(spark, rows)
    scaled = df.withColumn("close", F.when(F.col("symbol") == "AA", F.col("close") * factor).otherwise(F.col("close")))
    a = {(r.symbol, r.year): r.roi for r in returns.annual_returns(df).collect()}
    b = {(r.symbol, r.year): r.roi for r in returns.annual_returns(scaled).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k]))


@SETTINGS
@given(rows=panel)
def test_repeated_deliveries_change_nothing_but_counts(spark, rows):
    df = _prices(spark, rows)
    twice = df.unionByName(df)
    assert _rows(prices.current_prices(df)) == _rows(prices.current_prices(twice))
    assert _rows(prices.dedup_prices(df).drop("n_rows")) == _rows(prices.dedup_prices(twice).drop("n_rows"))
    assert _rows(returns.annual_returns(df)) == _rows(returns.annual_returns(twice))


@SETTINGS
@given(rows=panel, cut=st.integers(min_value=0, max_value=5))
def test_merging_in_any_grouping_gives_the_same_table(spark, rows, cut):
    df = _prices(spark, rows)
    first = df.where(F.hour("loaded_at") < 18 + cut)
    rest = df.where(F.hour("loaded_at") >= 18 + cut)
    staged = prices.current_prices(prices.current_prices(first).unionByName(rest))
    assert _rows(staged) == _rows(prices.current_prices(df))


def _filings(spark, values):
    rows = [(i + 1, SYMBOLS[i % 4] + str(i), "12/31/2012", v, v) for i, v in enumerate(values)]
    return filings.load_fundamentals(filings_table(spark, rows))


@SETTINGS
@given(values=st.lists(st.integers(min_value=1, max_value=9).map(float), min_size=2, max_size=12))
def test_size_at_least_the_universe_gives_zero_spread(spark, values):
    loaded = _filings(spark, values)
    symbols = [SYMBOLS[i % 4] + str(i) for i in range(len(values))]
    rets = spark.createDataFrame([(2012, s, float(i) / 7) for i, s in enumerate(symbols)], "year int, symbol string, roi double")
    n = len(values)
    spreads = portfolio.factor_portfolios(loaded, rets, factors=["cash_ratio"], sizes=[n, n + 3])
    for r in spreads.collect():
        assert abs(r.spread) < 1e-9


@SETTINGS
@given(values=st.lists(st.integers(min_value=1, max_value=9).map(float), min_size=2, max_size=12))
def test_swapping_the_legs_negates_the_spread(spark, values):
    loaded = _filings(spark, values)
    symbols = [SYMBOLS[i % 4] + str(i) for i in range(len(values))]
    rets = spark.createDataFrame([(2012, s, float(i) / 7) for i, s in enumerate(symbols)], "year int, symbol string, roi double")
    ranked = ranking.factor_tails(filings.screen_factors(loaded, ["cash_ratio"]), 3)
    held = portfolio.holdings(ranked, rets, 3)
    swapped = held.withColumnRenamed("rank_desc", "tmp").withColumnRenamed("rank_asc", "rank_desc").withColumnRenamed("tmp", "rank_asc")
    a = {(r.n, r.year): r.spread for r in portfolio.yearly_spreads(held, [1, 2, 3]).collect()}
    b = {(r.n, r.year): r.spread for r in portfolio.yearly_spreads(swapped, [1, 2, 3]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] + b[k]) < 1e-9
