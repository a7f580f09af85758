"""Period-end parsing and the quarantine rules, on made-up rows with the odd cases."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions.dates import parse_us_date
from marketlens.operators import filings, prices
from marketlens.sources import schemas
from tests.golden import filings_table


def test_period_end_parse(spark):
    texts = ["12/31/2012", " 12/31/2012 ", "\t06/30/2011\n", "2012-12-31", "12/31/12", "N/A", "13/01/2012",
             "02/30/2013", "1/5/2012", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_us_date("t").alias("d")).collect()]
    assert got == [dt.date(2012, 12, 31), dt.date(2012, 12, 31), dt.date(2011, 6, 30), None, None, None, None,
                   None, None, None]


def test_filing_reasons_in_order(spark):
    nan = float("nan")
    rows = [
        (1, "AAA", "12/31/2012", 1.0, 1.0),
        (2, "AAA", "12/31/2012", 2.0, 2.0),   # refiled: same symbol and period, larger id
        (3, "AAA", "N/A", nan, 1.0),           # bad period wins over NaN
        (4, "BBB", "12/31/2012", nan, 1.0),    # NaN factor
        (5, "aaa", "12/31/2012", None, None),  # other spelling is another symbol; nulls are fine
    ]
    tagged = filings.tag_filings(filings_table(spark, rows))
    got = {r.filing_id: r.reason for r in tagged.collect()}
    assert got == {1: None, 2: "refiled", 3: "bad_period", 4: "nan_factor", 5: None}


def test_price_reasons_in_order(spark):
    t = dt.datetime(2015, 3, 2)
    rows = [
        ("ok", t, 1.0, 10.0, 9.0, 11.0, 1, t),
        (" AAA", t, 1.0, None, 9.0, 11.0, 1, t),   # bad symbol wins over null close
        ("BBB", t, 1.0, None, 9.0, 11.0, 1, t),
        ("CCC", t, 1.0, 0.0, 9.0, 11.0, 1, t),
        ("DDD", t, 1.0, 10.0, 11.0, 9.0, 1, t),
        ("EEE", t, 1.0, 12.0, 9.0, 11.0, 1, t),
        ("FFF", t, 1.0, 12.0, None, 11.0, 1, t),   # range check needs both ends
        ("GGG", t, 1.0, 10.0, 9.0, 11.0, 1, t),
    ]
    df = spark.createDataFrame(rows, schemas.PRICES).withColumn("symbol", F.when(F.col("symbol") == "ok", "OK").otherwise(F.col("symbol")))
    got = {r.symbol: r.reason for r in prices.tag_price_rows(df).collect()}
    assert got == {"OK": None, " AAA": "bad_symbol", "BBB": "null_close", "CCC": "nonpositive_close",
                   "DDD": "high_below_low", "EEE": "close_outside_range", "FFF": None, "GGG": None}
