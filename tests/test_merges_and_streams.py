"""Keyed merges, the price store, incremental returns and the streaming jobs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators import prices as price_ops
from marketlens.operators import returns
from marketlens.plans import incremental, price_store
from marketlens.sources import lake, schemas
from marketlens.streaming import jobs as streams
from tests.compare import assert_same_rows, rows_of_spark


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"marketlens-{prefix}-")


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return lake.read_prices(spark, small_dir)


def test_price_store_merges_in_any_order_and_ignores_replays(spark, feed):
    root = _fresh("store")
    years = [r[0] for r in feed.select(F.year("loaded_at")).distinct().collect()]
    for year in sorted(years, reverse=True):
        price_store.merge_delivery(spark, root, feed.where(F.year("loaded_at") == year), f"d{year}")
    price_store.merge_delivery(spark, root, feed.where(F.year("loaded_at") == years[0]), f"d{years[0]}")
    assert_same_rows(rows_of_spark(price_store.current_table(spark, root)), rows_of_spark(price_ops.current_prices(feed)))


def test_incremental_returns_equal_a_full_recompute(spark, feed):
    root = _fresh("incr")
    cut = F.lit("2014-06-01").cast("timestamp_ntz")
    incremental.update(spark, root, feed.where(F.col("loaded_at") < cut), "r1")
    assert_same_rows(rows_of_spark(incremental.stored_returns(spark, root)),
                     rows_of_spark(returns.annual_returns(feed.where(F.col("loaded_at") < cut))))
    touched = incremental.update(spark, root, feed.where(F.col("loaded_at") >= cut), "r2")
    assert touched
    assert incremental.update(spark, root, feed.where(F.col("loaded_at") >= cut), "r2") == []
    assert_same_rows(rows_of_spark(incremental.stored_returns(spark, root)), rows_of_spark(returns.annual_returns(feed)))


def _feed_folder(spark, feed, heartbeat=False):
    folder = _fresh("feed")
    years = sorted(r[0] for r in feed.select(F.year("loaded_at")).distinct().collect())
    for i, y in enumerate(years):
        feed.where(F.year("loaded_at") == y).coalesce(1).write.parquet(f"{folder}/s={i:03d}")
    if heartbeat:
        # made-up end-of-feed rows that move the watermark past the real days
        last = feed.agg(F.max("loaded_at")).first()[0]
        for j in range(2):
            beat = last + dt.timedelta(days=400 + j)
            row = spark.createDataFrame([("~end", beat, None, 1.0, None, None, None, beat)], schemas.PRICES)
            row.coalesce(1).write.parquet(f"{folder}/s={len(years) + j:03d}")
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(schemas.PRICES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_streamed_upsert_equals_batch_merge_and_survives_restart(spark, feed):
    folder = _feed_folder(spark, feed)
    root = _fresh("s-upsert")
    ckpt = os.path.join(root, "_ckpt")
    _finish(streams.start_price_upsert(_stream(spark, folder), root, ckpt, available_now=True))
    # a restart from the same checkpoint finds nothing new and changes nothing
    _finish(streams.start_price_upsert(_stream(spark, folder), root, ckpt, available_now=True))
    assert_same_rows(rows_of_spark(streams.keyed_table(spark, root, price_ops.UPSERT_COLUMNS)),
                     rows_of_spark(price_ops.current_prices(feed)))


def test_streamed_validation_and_bounded_close(spark, feed):
    folder = _feed_folder(spark, feed, heartbeat=True)
    root = _fresh("s-valid")
    _finish(streams.start_validate_prices(_stream(spark, folder).where(F.col("symbol") != "~end"), root,
                                          os.path.join(root, "_ckpt"), available_now=True))
    clean, quarantine = streams.validated_tables(spark, root)
    tagged = price_ops.tag_price_rows(feed)
    assert clean.count() == tagged.where(F.col("reason").isNull()).count()
    assert_same_rows(rows_of_spark(quarantine),
                     rows_of_spark(tagged.where(F.col("reason").isNotNull()).select(*price_ops.QUARANTINE_COLUMNS)))
    out = _fresh("s-bounded")
    _finish(streams.start_daily_close_bounded(_stream(spark, folder), os.path.join(out, "days"),
                                              os.path.join(out, "_ckpt"), order_slack_days=1, available_now=True))
    assert_same_rows(_closed_days(spark, out), rows_of_spark(price_ops.daily_last_close(_in_time(feed))))


def _in_time(feed):
    day = F.to_date("date")
    return feed.where(F.col("loaded_at") < day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(4)))


def _closed_days(spark, out):
    days = spark.read.parquet(os.path.join(out, "days"))
    return rows_of_spark(days.select("symbol", "trade_day", "last_date", "close", "n_quotes"))


def test_days_close_once_however_the_feed_is_dealt(spark, feed):
    folder, out = _fresh("dealt"), _fresh("s-dealt")

    def land(rows, name):
        rows.coalesce(1).write.parquet(f"{folder}/s={name}")

    def run():
        _finish(streams.start_daily_close_bounded(_stream(spark, folder), os.path.join(out, "days"),
                                                  os.path.join(out, "_ckpt"), available_now=True))

    dealt = feed.withColumn("part", F.pmod(F.xxhash64(*feed.columns), F.lit(4)))
    for part in (2, 0):
        land(dealt.where(F.col("part") == part).drop("part"), part)
    run()
    for part in (3, 1):
        land(dealt.where(F.col("part") == part).drop("part"), part)
    # Made-up rows that end the feed: far after its last day, in two batches.
    beat = feed.agg(F.max("date")).first()[0] + dt.timedelta(days=streams.UNORDERED_DAYS + 30)
    for j in range(2):
        end = beat + dt.timedelta(days=j)
        land(spark.createDataFrame([("~end", end, None, 1.0, None, None, None, end)], schemas.PRICES), 8 + j)
        run()
    run()  # a restart finds nothing new
    assert_same_rows(_closed_days(spark, out), rows_of_spark(price_ops.daily_last_close(_in_time(feed))))


def test_streamed_year_ends_equal_the_batch_ones(spark, feed):
    root = _fresh("s-year-end")
    query = streams.start_year_end_close(_stream(spark, _feed_folder(spark, feed)), root, os.path.join(root, "_ckpt"), available_now=True)
    _finish(query)
    want = price_ops.year_end_close(feed).select("symbol", "year", "last_date", "close")
    assert_same_rows(rows_of_spark(streams.keyed_table(spark, root, want.columns)), rows_of_spark(want))


def test_price_store_with_day_slices_and_buckets(spark, feed):
    # one year of quotes keeps the number of small day slices modest
    feed = feed.where(F.year("date") == 2016)
    root = _fresh("store-day")
    cut = F.lit("2016-07-01").cast("timestamp_ntz")
    price_store.merge_delivery(spark, root, feed.where(F.col("loaded_at") < cut), "a", grain="day", buckets=4)
    touched = price_store.merge_delivery(spark, root, feed.where(F.col("loaded_at") >= cut), "b", grain="day", buckets=4)
    assert touched and all(len(t) == 2 for t in touched)
    assert_same_rows(rows_of_spark(price_store.current_table(spark, root)), rows_of_spark(price_ops.current_prices(feed)))
