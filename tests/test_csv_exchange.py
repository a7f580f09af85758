"""CSV exports and readers: every cell survives, columns go by header, and the ETL gives the same from CSV files."""

import os
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlens.operators import filings, returns
from marketlens.plans import jobs
from marketlens.sources import csv, lake
from tests.compare import assert_same_rows, rows_of_spark

READERS = {
    "adjusted_prices": csv.read_prices_csv,
    "fundamentals": csv.read_fundamentals_csv,
    "securities": csv.read_securities_csv,
}


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="marketlens-csv-"), "out")


def _file(text: str) -> str:
    path = _fresh()
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


@pytest.mark.parametrize("table", READERS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_read_back_row_for_row(spark, data_root, table, folder):
    if not os.path.isdir(os.path.join(data_root, folder)):
        pytest.skip("no such copy of the tables")
    rows = lake.read_table(spark, os.path.join(data_root, folder), table)
    path = _fresh()
    csv.write_table_csv(rows.repartition(3), path, table)
    back = READERS[table](spark, path)
    assert back.schema == rows.schema
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()


def test_any_text_survives(spark):
    # Made-up cells from pieces that CSV readers stumble over.
    rng = random.Random(3)
    pieces = ['"', ",", "\n", "\r", "\r\n", " ", "\t", "a", "É", "\\", "#", "N", "🙂", '\\"', "\0"]
    rows = [
        (i, "".join(rng.choices(pieces, k=rng.randrange(6))) if i % 7 else None, rng.uniform(0, 1) * 10 ** (i % 40 - 20))
        for i in range(2000)
    ]
    path = _fresh()
    df = spark.createDataFrame(rows, "i long, t string, x double")
    csv.write_cells(df.repartition(3), path)
    assert sorted(map(tuple, csv.read_cells(spark, path, df.schema).collect())) == rows
    csv.write_cells(df.where("false"), path, replace=True)
    assert csv.read_cells(spark, path, df.schema).isEmpty()


def test_columns_go_by_header(spark):
    plain = _file("Ticker Symbol,Period Ending,Cash Ratio,After Tax ROE\nAAA,12/31/2011,80,5\nBBB,2011-12-31,,7\n")
    mixed = _file(
        "After Tax ROE,note,Gross Margin,Ticker Symbol,Cash Ratio,Period Ending\n5,x,12,AAA,80,12/31/2011\n7,y,n/a,BBB,,2011-12-31\n"
    )
    columns = ["symbol", "period_ending", "cash_ratio", "after_tax_roe"]
    a, b = csv.read_fundamentals_csv(spark, plain), csv.read_fundamentals_csv(spark, mixed)
    assert rows_of_spark(a.select(*columns).orderBy("symbol")) == rows_of_spark(b.select(*columns).orderBy("symbol"))
    assert [r.gross_margin for r in b.orderBy("symbol").collect()] == [12.0, None]
    loaded = filings.load_fundamentals(a).orderBy("symbol").collect()
    assert [(r.symbol, r.year, r.cash_ratio) for r in loaded] == [("AAA", 2011, 80.0), ("BBB", None, None)]
    with pytest.raises(ValueError, match="after_tax_roe"):
        csv.read_fundamentals_csv(spark, _file("Ticker Symbol,Period Ending,Cash Ratio\nAAA,12/31/2011,80\n"))


def test_made_filing_numbers_dont_depend_on_the_files(spark):
    header, lines = "Ticker Symbol,Period Ending,Cash Ratio,After Tax ROE\n", ["A,12/31/2011,80,5\n"] * 3 + ["B,,1,\n"]
    whole = csv.read_fundamentals_csv(spark, _file(header + "".join(lines)))
    folder = tempfile.mkdtemp(prefix="marketlens-csv-")
    for i, line in enumerate(reversed(lines)):
        with open(os.path.join(folder, f"part-{i}.csv"), "w") as fh:
            fh.write(header + line)
    split = csv.read_fundamentals_csv(spark, folder)
    ids = sorted(r.filing_id for r in whole.collect())
    assert ids == sorted(r.filing_id for r in split.collect())
    assert len(set(ids)) == 4 and min(ids) >= 0


def test_prices_with_day_dates_and_bad_numbers(spark):
    path = _file(
        "date,symbol,open,close,low,high,volume\n12/30/2011,AAA,1,100,1,1,5\n12/31/2012,AAA,1,150,1,1,5\n"
        "2012-12-31 10:00:00.000001,BBB,n/a,1d,0x1p3,NaN,7.5\n"
    )
    rows = csv.read_prices_csv(spark, path)
    assert [(r.year, r.roi) for r in returns.annual_returns(rows).collect()] == [(2011, 0.5)]
    odd = rows.where("symbol = 'BBB'").first()
    assert (odd.open, odd.close, odd.low, str(odd.high)) == (None, None, None, "nan")
    assert odd.date.microsecond == 1 and odd.loaded_at == odd.date


def test_etl_from_csv_equals_the_etl_from_the_lake(spark, small_dir):
    paths = {}
    for table in READERS:
        rows = lake.read_table(spark, small_dir, table)
        if table == "adjusted_prices":
            rows = rows.withColumn("close", F.coalesce(F.col("close").cast("string"), F.lit("n/a")))
        paths[table] = _fresh()
        csv.write_table_csv(rows, paths[table], table)
    order = [paths[t] for t in ("adjusted_prices", "fundamentals", "securities")]
    root = _fresh()
    listed = jobs.csv_etl_job(spark, *order, stage_root=root)
    n_listed, lake_root = listed.count(), _fresh()
    want = jobs.etl_job(spark, small_dir, lake_root)
    assert listed.schema == want.schema
    assert_same_rows(rows_of_spark(listed), rows_of_spark(want), rel_tol=0, abs_tol=0)
    for stage in ("annual_returns", "screen_cash_ratio", "screen_after_tax_roe"):
        stored = spark.read.parquet(f"{lake_root}/{stage}")
        back = csv.read_cells(spark, f"{root}/{stage}", stored.schema)
        assert_same_rows(rows_of_spark(back), rows_of_spark(stored), rel_tol=0, abs_tol=0)
    with pytest.raises(AnalysisException):
        jobs.csv_etl_job(spark, *order, stage_root=root)
    assert jobs.csv_etl_job(spark, *order, stage_root=root, replace=True).count() == n_listed
