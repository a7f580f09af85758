"""Stage writers, CSV edges and the staged jobs."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlens.operators import filings, returns
from marketlens.plans import jobs, reports
from marketlens.sources import csv as csv_sources
from marketlens.sources.stages import write_sorted_csv, write_stage
from tests.compare import assert_same_rows, rows_of_spark


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"marketlens-{prefix}-")


def test_stage_writer_refuses_existing_path_unless_replacing(spark):
    path = os.path.join(_fresh("stage"), "t")
    df = spark.range(3)
    write_stage(df, path)
    with pytest.raises(AnalysisException):
        write_stage(df, path)
    write_stage(spark.range(5), path, replace=True)
    assert spark.read.parquet(path).count() == 5


def test_sorted_csv_is_one_file_in_order(spark):
    path = os.path.join(_fresh("csv"), "out")
    df = spark.range(200).select((F.lit(199) - F.col("id")).alias("k"), F.col("id").cast("string").alias("v"))
    write_sorted_csv(df.repartition(7), path, ["k"])
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["k", "v"]
    assert [int(r[0]) for r in rows[1:]] == list(range(200))


def test_export_annual_returns_csv_numbers_rows_in_file_order(spark, sf_dir):
    out = _fresh("annual-csv")
    rows = jobs.export_annual_returns_csv(spark, sf_dir, out_dir=out)
    ordered = [(r.symbol, r.year) for r in rows.orderBy("row_pos").collect()]
    assert ordered == sorted(ordered)
    assert [r.row_pos for r in rows.orderBy("row_pos").collect()] == list(range(1, len(ordered) + 1))
    parts = glob.glob(os.path.join(out, "annual_returns_csv", "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        body = list(csv.reader(fh))
    assert body[0][0] == "row_pos" and [int(r[0]) for r in body[1:]] == list(range(1, len(ordered) + 1))
    with pytest.raises(AnalysisException):
        jobs.export_annual_returns_csv(spark, sf_dir, out_dir=out)


def test_price_history_files_follow_dates(spark, sf_dir):
    out = _fresh("history")
    rows = jobs.export_price_history(spark, sf_dir, out_dir=out)
    train_max = rows.where(F.col("part") == "train").groupBy("symbol").agg(F.max("pos").alias("a"))
    test_min = rows.where(F.col("part") == "test").groupBy("symbol").agg(F.min("pos").alias("b"))
    assert train_max.join(test_min, "symbol").where(F.col("a") >= F.col("b")).count() == 0
    folders = glob.glob(os.path.join(out, "history_csv", "symbol=*"))
    assert folders
    for folder in folders[:5]:
        dates = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
            with open(part) as fh:
                dates += [r[0] for r in list(csv.reader(fh))[1:]]
        assert dates == sorted(dates)


def test_staged_jobs_equal_reports_and_rerun_cleanly(spark, sf_dir):
    root = _fresh("stages")
    listed = jobs.etl_job(spark, sf_dir, root)
    assert_same_rows(rows_of_spark(listed), rows_of_spark(reports.listed_returns(spark, sf_dir)))
    n_listed = listed.count()
    assert {t.name for t in spark.catalog.listTables()} >= {"annual_returns", "returns_with_sector"}
    with pytest.raises(AnalysisException):
        jobs.etl_job(spark, sf_dir, root)
    again = jobs.etl_job(spark, sf_dir, root, replace=True)
    assert again.count() == n_listed
    totals = jobs.insights_job(spark, sf_dir, root)
    want = rows_of_spark(
        reports.portfolio_cash_ratio(spark, sf_dir).select(F.lit("cash_ratio").alias("factor"), "n", "total_spread").unionByName(
            reports.portfolio_roe(spark, sf_dir).select(F.lit("after_tax_roe").alias("factor"), "n", "total_spread")
        )
    )
    assert_same_rows(rows_of_spark(totals), want)
    stored = spark.read.parquet(os.path.join(root, "top_sector_trend"))
    assert_same_rows(rows_of_spark(stored.select("year", "sector", "n_companies")),
                     rows_of_spark(reports.top_sector_trend(spark, sf_dir)))


def test_validation_jobs_route_every_row_once(spark, sf_dir):
    clean, quarantine = jobs.validate_prices_job(spark, sf_dir, _fresh("vp"))
    total = spark.read.parquet(os.path.join(sf_dir, "adjusted_prices.parquet")).count()
    assert clean.count() + quarantine.count() == total
    clean_f, quarantine_f = jobs.validate_fundamentals_job(spark, sf_dir, _fresh("vf"))
    assert clean_f.count() + quarantine_f.count() == spark.read.parquet(os.path.join(sf_dir, "fundamentals.parquet")).count()
