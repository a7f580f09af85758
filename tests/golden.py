"""Small hand-made tables covering the edge cases of the return and portfolio rules.

All rows are made up for the tests: AAA has a mid-year row to ignore, CCC stops
in September, DDD skips a year, EEE has a zero close, FFF is missing from the
register; the filings hold a row on the year bound, null, zero and negative
factors, a tie, and picks without a return row.
"""

import datetime as dt

from marketlens.sources import schemas

PRICE_ROWS = [
    ("06/30/2011", "AAA", 90.0),
    ("12/30/2011", "AAA", 100.0),
    ("12/31/2012", "AAA", 150.0),
    ("12/31/2013", "AAA", 75.0),
    ("12/31/2014", "AAA", 150.0),
    ("12/30/2011", "BBB", 40.0),
    ("12/31/2012", "BBB", 30.0),
    ("12/31/2013", "BBB", 60.0),
    ("12/30/2011", "CCC", 8.0),
    ("09/28/2012", "CCC", 10.0),
    ("12/30/2011", "DDD", 20.0),
    ("12/31/2013", "DDD", 50.0),
    ("12/30/2011", "EEE", 0.0),
    ("12/31/2012", "EEE", 16.0),
    ("12/31/2013", "EEE", 18.0),
    ("12/30/2011", "FFF", 10.0),
    ("12/31/2012", "FFF", 30.0),
]

SECURITY_ROWS = [
    ("AAA", "Information Technology"),
    ("BBB", "Energy"),
    ("CCC", "Information Technology"),
    ("DDD", "Energy"),
    ("EEE", None),
]

FILING_ROWS = [
    ("AAA", "12/31/2010", 99.0, 99.0),
    ("AAA", "12/31/2011", 80.0, 5.0),
    ("BBB", "12/31/2011", 10.0, 30.0),
    ("CCC", "06/30/2011", 80.0, None),
    ("DDD", "12/31/2011", 95.0, -4.0),
    ("EEE", "12/31/2011", 0.0, 0.0),
    ("FFF", "12/31/2011", None, 12.0),
    ("AAA", "12/31/2012", 20.0, 25.0),
    ("BBB", "12/31/2012", 60.0, 10.0),
    ("EEE", "12/31/2012", 40.0, 15.0),
    ("AAA", "12/31/2013", 30.0, 8.0),
    ("BBB", "12/31/2013", 15.0, 9.0),
]


def _day(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%m/%d/%Y")


def prices(spark):
    rows = [(s, _day(d), c, c, c, c, 100, _day(d) + dt.timedelta(hours=20)) for d, s, c in PRICE_ROWS]
    return spark.createDataFrame(rows, schemas.PRICES)


def securities(spark):
    rows = [(s, f"{s} Corp", sector, None, None, None, 1000 + i) for i, (s, sector) in enumerate(SECURITY_ROWS)]
    return spark.createDataFrame(rows, schemas.SECURITIES)


def filings_table(spark, rows):
    """Filings from (filing_id, symbol, period_ending, cash_ratio, after_tax_roe); all other figures are null."""
    names = ("filing_id", "symbol", "period_ending", "cash_ratio", "after_tax_roe")
    return spark.createDataFrame([dict(zip(names, row, strict=True)) for row in rows], schemas.FUNDAMENTALS)


def fundamentals(spark):
    return filings_table(spark, [(3_000_000_000 + i, *row) for i, row in enumerate(FILING_ROWS)])
