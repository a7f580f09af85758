"""Approximate summaries stay within their stated rank or relative error."""

import math

from pyspark.sql import functions as F

from marketlens.operators import prices as price_ops
from marketlens.plans import reports
from marketlens.sources import lake


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = 0.01 * n + 1
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_return_quantiles_within_rank_bound(spark, sf_dir):
    annual = reports.annual_returns(spark, sf_dir).where(F.col("roi").isNotNull())
    by_year = {}
    for r in annual.collect():
        by_year.setdefault(r.year, []).append(r.roi)
    for r in reports.approx_return_quantiles(spark, sf_dir).collect():
        values = by_year[r.year]
        assert r.n_returns == len(values)
        assert _rank_ok(values, r.p10, 0.1) and _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)
        assert r.p10 <= r.p50 <= r.p90


def test_yearly_median_close_within_rank_bound(spark, sf_dir):
    rows = price_ops.priced(lake.read_prices(spark, sf_dir)).select("symbol", F.year("date").alias("year"), "close")
    groups = {}
    for r in rows.collect():
        groups.setdefault((r.symbol, r.year), []).append(r.close)
    for r in reports.approx_yearly_median_close(spark, sf_dir).collect():
        values = groups[(r.symbol, r.year)]
        assert r.n_rows == len(values) and _rank_ok(values, r.median_close, 0.5)


def test_distinct_symbols_within_five_percent(spark, sf_dir):
    exact = {
        r.trade_day: r.n
        for r in price_ops.priced(lake.read_prices(spark, sf_dir))
        .groupBy(F.to_date("date").alias("trade_day"))
        .agg(F.count_distinct("symbol").alias("n"))
        .collect()
    }
    for r in reports.approx_distinct_symbols_daily(spark, sf_dir).collect():
        assert abs(r.n_symbols - exact[r.trade_day]) <= round(0.05 * exact[r.trade_day])


def test_sector_median_return_within_rank_bound(spark, sf_dir):
    listed = reports.listed_returns(spark, sf_dir).where(F.col("roi").isNotNull())
    groups = {}
    for r in listed.collect():
        groups.setdefault((r.year, r.sector), []).append(r.roi)
    for r in reports.approx_sector_median_return(spark, sf_dir).collect():
        values = groups[(r.year, r.sector)]
        assert r.n_returns == len(values) and _rank_ok(values, r.median_roi, 0.5)
