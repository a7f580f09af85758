"""What was known when, and what picks were worth in between."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators import filings, forecast
from marketlens.plans import reports
from marketlens.sources import lake, schemas
from tests.golden import filings_table


def _known(raw, receipts, last_year=2016):
    return {tuple(r) for r in filings.known_at_year_ends(raw, receipts, last_year).collect()}


def test_year_ends_equal_one_look_back_for_each_year(spark, sf_dir):
    raw, receipts = lake.read_fundamentals(spark, sf_dir), lake.read_filing_receipts(spark, sf_dir)
    receipts = receipts.where("filing_id % 7 <> 0 or loaded_at < '2014-06-01'").cache()
    got = filings.known_at_year_ends(raw, receipts, 2016)
    got = {tuple(r) for r in got.select("year", "symbol", "period_ending", "filing_id").collect()}
    want = set()
    for year in range(2009, 2017):
        latest = {}
        for r in filings.filings_as_of(raw, receipts, f"{year + 1}-01-01 00:00:00").collect():
            if r.symbol not in latest or r.period_ending > latest[r.symbol].period_ending:
                latest[r.symbol] = r
        want |= {(year, s, r.period_ending, r.filing_id) for s, r in latest.items()}
    assert got == want and len(want) > 50


def test_later_filings_never_change_an_earlier_year(spark):
    # Made-up filings: the second lands at midnight of 1 January, the last two a moment and two years later.
    rows = [(1, "A", "12/31/2011", 10.0, 1.0), (2, "A", "12/31/2012", 20.0, 1.0), (3, "B", "12/31/2012", 30.0, 1.0)]
    raw = filings_table(spark, [*rows, (4, "A", "12/31/2012", 99.0, 1.0)])
    when = {1: dt.datetime(2012, 3, 1), 2: dt.datetime(2013, 1, 1), 3: dt.datetime(2013, 1, 1, 0, 0, 0, 1), 4: dt.datetime(2014, 5, 1)}
    early = spark.createDataFrame([(i, when[i]) for i in (1, 2)], schemas.FILING_RECEIPTS)
    late = spark.createDataFrame(list(when.items()), schemas.FILING_RECEIPTS)
    before, after = _known(raw, early, 2014), _known(raw, late, 2014)
    assert {r for r in after if r[0] <= 2012} == before - {r for r in before if r[0] > 2012}
    assert {(r[0], r[1], r[3]) for r in after} == {(2012, "A", 2), (2013, "A", 2), (2014, "A", 2), (2013, "B", 3), (2014, "B", 3)}
    assert _known(raw.limit(0), late) == set() and _known(raw, late.limit(0)) == set()


def test_daily_value_ends_each_year_on_its_spread(spark, sf_dir):
    daily = reports.portfolio_daily_value(spark, sf_dir).withColumn("year", F.year("trade_day") - 1)
    ends = daily.groupBy("factor", "n", "year").agg(F.max_by("open_spread", "trade_day").alias("end"), F.min("drawdown").alias("least"))
    spreads = reports.yearly_spreads(spark, sf_dir).where("spread is not null")
    rows = spreads.join(ends, ["factor", "n", "year"], "full").collect()
    assert len(rows) > 20
    for r in rows:
        assert abs(r.end - r.spread) < 1e-9 and r.least >= 0


def test_ar1_fit_is_the_same_for_any_buckets(spark):
    # A made-up walk with gaps, so that buckets hold no, one, two or many values.
    rng = np.random.default_rng(4)
    at = np.cumsum(rng.choice([1, 7, 40, 400, 3000], 600))
    y = np.cumsum(np.cumsum(rng.normal(size=600)) * 0.01 + rng.normal(size=600)) + 50
    start = dt.datetime(2012, 1, 1)
    rows = [("A", start + dt.timedelta(minutes=int(m)), float(v)) for m, v in zip(at, y, strict=True)]
    rows += [("B", start + dt.timedelta(days=d), float(d)) for d in range(9)] + [("C", start, 1.0)]
    series = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, close double")
    z = np.diff(y)
    phi, intercept = np.polyfit(z[:-1], z[1:], 1)
    for grain in ("minute", "hour", "day", "year"):
        (fit,) = forecast.ar1_diff_fit(series, grain).collect()
        assert fit.n_obs == 600 and fit.y_last == y[-1]
        np.testing.assert_allclose([fit.phi, fit.intercept, fit.z_last], [phi, intercept, z[-1]], rtol=1e-9)
