"""Each query with reference SQL must return exactly the rows DuckDB gives on the same tables."""

import os

import pytest

from marketlens.plans import jobs, reports, sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck_views

# Queries whose result is a job's returned table rather than a report.
JOB_QUERIES = {
    "listed_returns": jobs.etl_job,
    "rank_sector_job": jobs.rank_sector_job,
    "rank_cash_ratio_job": jobs.rank_cash_ratio_job,
    "rank_roe_job": jobs.rank_roe_job,
    "insights_job": jobs.insights_job,
    "validate_fundamentals": jobs.validated_filings_quarantine,
    "trend_following": jobs.trend_following_job,
    "export_annual_returns_csv": jobs.export_annual_returns_csv,
}


def _query(name):
    if name in JOB_QUERIES:
        return JOB_QUERIES[name]
    return getattr(reports, name)


NAMES = [n for n in sql.available() if n in JOB_QUERIES or hasattr(reports, n)]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf_dir, duck, name):
    got = rows_of_spark(_query(name)(spark, sf_dir))
    want = rows_of_duck(duck.sql(sql.load(name)))
    assert_same_rows(got, want)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = rows_of_spark(_query(name)(spark, odd_dir))
    want = rows_of_duck(duck_views(odd_dir).sql(sql.load(name)))
    assert_same_rows(got, want)
