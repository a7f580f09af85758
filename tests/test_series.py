"""Positions and lags against a brute-force pandas computation on made-up series."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators.series import number_rows, number_series, with_lags


def _quotes(spark):
    rng = np.random.default_rng(11)
    rows = []
    start = dt.datetime(2015, 1, 28, 9, 30)
    # a densely quoted symbol across a month boundary, a daily one, and a short one
    for i in range(700):
        rows.append(("DENSE", start + dt.timedelta(minutes=int(i * 37 % 20000), seconds=int(i)), float(rng.normal())))
    for i in range(60):
        rows.append(("DAILY", dt.datetime(2015, 1, 1) + dt.timedelta(days=i), float(i)))
    rows += [("TINY", dt.datetime(2015, 3, 1), 1.0), ("TINY", dt.datetime(2015, 3, 2), 2.0)]
    pdf = pd.DataFrame(rows, columns=["symbol", "date", "close"]).drop_duplicates(["symbol", "date"])
    df = spark.createDataFrame(pdf, "symbol string, date timestamp, close double")
    return df.withColumn("date", F.col("date").cast("timestamp_ntz")), pdf


def test_positions_match_row_numbers(spark):
    df, pdf = _quotes(spark)
    got = {(r.symbol, r.date): r.pos for r in number_series(df).collect()}
    pdf = pdf.sort_values(["symbol", "date"])
    pdf["pos"] = pdf.groupby("symbol").cumcount() + 1
    want = {(s, d.to_pydatetime()): p for s, d, p in zip(pdf.symbol, pdf.date, pdf.pos)}
    assert got == want


def test_global_numbering_with_coarse_groups(spark):
    names = ["b", "a", "ab", "B", "Zz", "a ", "é", "aa"]
    rows = [(s, y) for s in names for y in (2012, 2011, 2013)]
    df = spark.createDataFrame(rows, "symbol string, year int")
    out = number_rows(df, [], ["year"], F.col("symbol"), name="row_pos", coarse=lambda s: F.substring(s, 1, 1))
    got = [(r.symbol, r.year) for r in out.orderBy("row_pos").collect()]
    assert got == sorted(rows, key=lambda t: (t[0].encode(), t[1]))
    assert sorted(r.row_pos for r in out.collect()) == list(range(1, len(rows) + 1))


def test_halo_lags_match_shifts_across_block_edges(spark):
    df, pdf = _quotes(spark)
    numbered = number_series(df).select("symbol", "pos", "close")
    k = 3
    for block in (4, 5, 64):
        lagged = with_lags(numbered, "close", k, block_rows=block)
        got = {(r.symbol, r.pos): tuple(r[f"close_{j}"] for j in range(k + 1)) for r in lagged.collect()}
        ordered = pdf.sort_values(["symbol", "date"])
        want = {}
        for symbol, group in ordered.groupby("symbol"):
            values = list(group.close)
            for i, v in enumerate(values):
                want[(symbol, i + 1)] = tuple(values[i - j] if i - j >= 0 else None for j in range(k + 1))
        assert got == want, block
