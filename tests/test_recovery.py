"""Jobs and streams carry on after a stop, and results don't depend on stored limits."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators import arima, sectors
from marketlens.operators.returns import annual_returns
from marketlens.operators.series import price_series, split_by_date, with_lags
from marketlens.plans import jobs, reports
from marketlens.sources import lake
from marketlens.streaming import jobs as streams
from tests.compare import assert_same_rows, rows_of_spark


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"marketlens-{prefix}-")


@pytest.mark.parametrize("stage", ["annual_returns", "screen_cash_ratio", "rank_roe_unfinished"])
def test_insights_resume_after_a_stop(spark, small_dir, monkeypatch, stage):
    root = _fresh("resume")
    write, stop_at = jobs.write_stage, {"rank_roe_unfinished": "rank_after_tax_roe"}.get(stage, stage)

    def stopped(df, path, *args, **kwargs):
        write(df, path, *args, **kwargs)
        if path.endswith(stop_at):
            os.remove(f"{path}/_SUCCESS")  # what a write leaves that was stopped before its commit
            raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "write_stage", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.insights_job(spark, small_dir, root)
    monkeypatch.undo()
    got = jobs.insights_job(spark, small_dir, root)
    assert_same_rows(rows_of_spark(got), rows_of_spark(jobs.insights_job(spark, small_dir)))


def test_insights_for_more_names_than_the_stored_ranks_hold(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = jobs.insights_job(spark, folder, sizes=[5, 20, 50])
    want = reports.portfolio_size_sweep(spark, folder).where("n in (5, 20, 50)").select(*got.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_a_new_checkpoint_doesnt_skip_batches(spark, small_dir):
    feed, root = lake.read_prices(spark, small_dir), _fresh("feeds")
    halves = [feed.where("year(loaded_at) < 2014"), feed.where("year(loaded_at) >= 2014")]
    securities = lake.read_securities(spark, small_dir)
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{root}/feed-{i}")
        stream = streams.price_stream(spark, f"{root}/feed-{i}")
        for start, table, extra in (
            (streams.start_annual_returns, "returns", ()),
            (streams.start_validate_prices, "validated", ()),
            (streams.start_top_sector_trend, "sectors", (securities,)),
        ):
            checkpoint = f"{root}/{table}-checkpoint-{i}"
            start(stream, f"{root}/{table}", *extra, checkpoint, available_now=True).awaitTermination()
    clean, quarantined = streams.validated_tables(spark, f"{root}/validated")
    assert clean.count() + quarantined.count() == feed.count()
    trend = sectors.sector_counts(sectors.top_performers(sectors.with_sector(annual_returns(feed), securities)))
    assert_same_rows(rows_of_spark(streams.sector_count_table(spark, f"{root}/sectors")), rows_of_spark(trend))


def test_sector_counts_survive_a_stop_between_two_merges(spark, small_dir, monkeypatch):
    feed, root = lake.read_prices(spark, small_dir), _fresh("sector-stop")
    securities = lake.read_securities(spark, small_dir)
    feed.coalesce(1).write.parquet(f"{root}/feed")
    stream = streams.price_stream(spark, f"{root}/feed")

    def run():
        query = streams.start_top_sector_trend(stream, f"{root}/t", securities, f"{root}/checkpoint", available_now=True)
        query.awaitTermination()

    merge = streams.keyed.merge

    def stopped(spark_, path, *args, **kwargs):
        if path.endswith("sector_counts"):
            raise RuntimeError("stopped")
        return merge(spark_, path, *args, **kwargs)

    monkeypatch.setattr(streams.keyed, "merge", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    trend = sectors.sector_counts(sectors.top_performers(sectors.with_sector(annual_returns(feed), securities)))
    assert_same_rows(rows_of_spark(streams.sector_count_table(spark, f"{root}/t")), rows_of_spark(trend))


def test_short_and_constant_series_get_a_forecast(spark):
    # made-up series: three rising values, five equal ones, two values
    rows = [("UP", d, float(v)) for d, v in ((1, 10), (2, 11), (3, 12))]
    rows += [("FLAT", d, 0.1) for d in range(1, 6)] + [("TWO", 1, 1.0), ("TWO", 2, 2.0)]
    series = spark.createDataFrame(rows, "symbol string, d int, close double").select(
        "symbol", F.expr("timestamp_ntz'2016-01-01' + make_dt_interval(d)").alias("date"), "close"
    )
    found = {r.symbol: r for r in arima.fit_arima(series).collect()}
    assert found["FLAT"].forecast == [0.1] * 11
    assert found["UP"].status == "ok" and len(found["UP"].forecast) == 11
    assert found["TWO"].status == "too_short" and found["TWO"].forecast is None


def test_forecast_file_has_every_symbol_and_no_header(spark, small_dir):
    out = _fresh("forecast-csv")
    rows = jobs.export_forecast_csv(spark, small_dir, out).collect()
    train, _ = split_by_date(price_series(lake.read_prices(spark, small_dir)))
    due = {r.symbol for r in train.groupBy("symbol").count().where("count >= 3").collect()}
    assert sorted((r.symbol, r.step) for r in rows) == sorted((s, k) for s in due for k in range(1, 12))
    assert all(r.predicted is not None for r in rows)
    assert spark.read.option("header", "true").csv(f"{out}/history_csv").columns == ["symbol", "date", "close", "pos", "part"]


def test_clean_filings_keep_every_column(spark, small_dir):
    clean, _ = jobs.validate_fundamentals_job(spark, small_dir)
    assert set(spark.read.parquet(f"{small_dir}/fundamentals.parquet").columns) <= set(clean.columns)


def test_lags_deeper_than_a_block(spark):
    rows = spark.range(1, 60).select(F.lit("A").alias("symbol"), F.col("id").alias("pos"), F.col("id").alias("v"))
    got = {r.pos: r.v_20 for r in with_lags(rows, "v", 20, block_rows=8).collect()}
    assert got == {p: p - 20 if p > 20 else None for p in range(1, 60)}
