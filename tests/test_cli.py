"""The command-line entry runs a report by name and writes its result."""

import os
import tempfile

from marketlens.__main__ import _catalogue, main


def test_catalogue_lists_reports_and_jobs():
    names = _catalogue()
    assert {"annual_returns", "top_sector_trend", "etl_job", "insights_job", "forecast_job"} <= set(names)


def test_report_is_written_where_asked(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="marketlens-cli-"), "annual")
    assert main(["annual_returns", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
