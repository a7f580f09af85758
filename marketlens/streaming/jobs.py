"""Streaming versions of the price-maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import days_after, trade_day
from marketlens.operators import prices as price_ops
from marketlens.operators.ranking import TOP_K
from marketlens.operators.sectors import sector_counts, top_performers, with_sector
from marketlens.plans import incremental, price_store
from marketlens.sources import keyed, schemas
from marketlens.sources.stages import remove_folder

CLOSE_AFTER_DAYS = 4
# Later than any feed: with this slack only a row dated after it ends the feed and closes its days.
UNORDERED_DAYS = 40_000


def price_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The price feed as a stream of the Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schemas.PRICES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _feed_id(batch: DataFrame) -> str:
    """The streaming query's id: kept in its checkpoint, so it survives restarts and differs for a new checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _batch_tag(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch for good. Numbers alone start again with every new checkpoint."""
    return f"{_feed_id(batch)}-batch-{batch_id:012d}"


# --- validation -------------------------------------------------------------------------------


def start_validate_prices(stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Route each arriving row to the clean or the quarantine table, with its reason.

    Every micro-batch is written to partitions ``status=*/feed=*/batch_id=<id>``
    with dynamic overwrite, so a batch replayed after a restart replaces its own
    output instead of doubling it, and another checkpoint's batches are left alone.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = price_ops.tag_price_rows(batch)
        status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
        (
            tagged.withColumn("status", status)
            .withColumn("feed", F.lit(_feed_id(batch)))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("status", "feed", "batch_id")
            .parquet(f"{out_root.rstrip('/')}/prices")
        )

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def validated_tables(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` written by :func:`start_validate_prices`."""
    stored = spark.read.parquet(f"{out_root.rstrip('/')}/prices")
    clean = stored.where(F.col("status") == "clean").select(*schemas.PRICES.fieldNames())
    quarantine = stored.where(F.col("status") == "quarantine").select(*price_ops.QUARANTINE_COLUMNS)
    return clean, quarantine


# --- current price table ----------------------------------------------------------------------


def start_price_upsert(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = False,
    grain: str = "month",
    buckets: int = 1,
) -> StreamingQuery:
    """Merge every micro-batch into the current price table (latest-loaded row per symbol and date).

    ``grain`` and ``buckets`` choose the table layout (see :mod:`marketlens.plans.price_store`).
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            price_store.merge_delivery(
                batch.sparkSession, root, batch, _batch_tag(batch, batch_id), grain=grain, buckets=buckets
            )
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


# --- aggregates kept current ------------------------------------------------------------------


def _upsert_updates(root: str, keys: list[str], partition_col: str):
    """foreachBatch sink for update-mode aggregates: updated rows replace stored ones by key.

    The updated rows are landed once in a staging folder (one action over the
    stateful plan), and the merge reads that copy.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = _batch_tag(batch, batch_id)
        if keyed.is_applied(spark, root, tag):
            return
        incoming = f"{root.rstrip('/')}/_incoming/{tag}"
        batch.write.mode("overwrite").parquet(incoming)
        keyed.merge(spark, root, spark.read.parquet(incoming), [partition_col], keyed.replace_by_key(keys), tag)
        remove_folder(spark, incoming)

    return sink


def start_daily_last_close(stream: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """End-of-day close per symbol and trading day, updated as rows arrive; nothing is dropped as late.

    The aggregate's state holds one row per symbol and day, the size of the table it maintains.
    """
    daily = (
        price_ops.priced(stream)
        .groupBy("symbol", trade_day("date").alias("trade_day"))
        .agg(F.max(F.struct("date", "close")).alias("last"), F.count(F.lit(1)).alias("n_quotes"))
        .select(
            "symbol",
            "trade_day",
            F.col("last.date").alias("last_date"),
            F.col("last.close").alias("close"),
            "n_quotes",
            F.date_format("trade_day", "yyyy-MM").alias("month"),
        )
    )
    sink = _upsert_updates(root, ["symbol", "trade_day"], "month")
    return _start(daily.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def start_daily_close_bounded(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    close_after_days: int = CLOSE_AFTER_DAYS,
    order_slack_days: int = UNORDERED_DAYS,
    available_now: bool = False,
) -> StreamingQuery:
    """End-of-day close per symbol and day, each day emitted once, when it is closed.

    A row counts only if it was loaded before its trading day's midnight plus
    ``close_after_days``, whatever batch it comes in. A day is closed when no such row can
    arrive any more; it is then appended to the output exactly once by the file sink and
    its state dropped.

    When that is depends on the order of the feed. By default rows may come in any order, so all
    days stay open until the feed ends: with a row that is dated more than ``UNORDERED_DAYS``
    after the last day, and one more batch. A feed whose rows are never more than some days behind
    the newest trading day loaded can say so in ``order_slack_days``; its days close as it moves on.
    """
    day = trade_day("date")
    closes = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(close_after_days))
    counted = (
        stream.withColumn("trade_day", day)
        .withColumn("closes_at", closes.cast("timestamp"))
        .withWatermark("closes_at", f"{close_after_days + order_slack_days} days")
        .where(F.col("loaded_at") < closes)
        .where(F.col("close").isNotNull())
    )
    daily = counted.groupBy("symbol", "trade_day", "closes_at").agg(
        F.max(F.struct("date", "close")).alias("last"), F.count(F.lit(1)).alias("n_quotes")
    )
    out = daily.select(
        "symbol",
        "trade_day",
        F.col("last.date").alias("last_date"),
        F.col("last.close").alias("close"),
        "n_quotes",
    )
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return _start(writer, checkpoint, available_now)


def start_year_end_close(stream: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Latest close of each symbol within each calendar year, updated as rows arrive."""
    year_end = (
        price_ops.priced(stream)
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(F.max(F.struct("date", "close")).alias("last"))
        .select("symbol", "year", F.col("last.date").alias("last_date"), F.col("last.close").alias("close"))
    )
    sink = _upsert_updates(root, ["symbol", "year"], "year")
    return _start(year_end.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def start_late_arrivals(stream: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Rows, late rows and the worst delay per trading day, updated as rows arrive."""
    day = trade_day("date")
    delay = days_after(day, F.col("loaded_at"))
    counts = (
        stream.select(day.alias("trade_day"), delay.alias("delay"))
        .groupBy("trade_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > F.lit(float(price_ops.LATE_AFTER_DAYS))).alias("n_late"),
            F.max("delay").alias("max_delay_days"),
        )
        .withColumn("month", F.date_format("trade_day", "yyyy-MM"))
    )
    sink = _upsert_updates(root, ["trade_day"], "month")
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


# --- returns and sectors ----------------------------------------------------------------------


def start_annual_returns(stream: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Annual returns kept current: each micro-batch updates the stored year-ends and
    recomputes only the returns whose year-ends changed."""

    def update_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            incremental.update(batch.sparkSession, root, batch, _batch_tag(batch, batch_id))
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(update_batch), checkpoint, available_now)


def _sector_root(root: str) -> str:
    return f"{root.rstrip('/')}/sector_counts"


def start_top_sector_trend(
    stream: DataFrame, root: str, securities: DataFrame, checkpoint: str, k: int = TOP_K, available_now: bool = False
) -> StreamingQuery:
    """Yearly top-``k`` sector counts kept current against a static register.

    After the returns are updated, the sector counts of every year whose returns
    changed are recomputed whole and replace that year's stored counts, so groups
    that fall out of the top ``k`` disappear.
    """

    def update_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            tag = _batch_tag(batch, batch_id)
            # From the batch itself: a stop may have come after the returns were updated.
            affected = incremental.affected_partitions(batch)
            incremental.update(spark, root, batch, tag)
        finally:
            batch.unpersist()
        years = sorted({y for y, _ in affected})
        if not years:
            return

        def recompute(_old, _new):
            returns = incremental.stored_returns(spark, root).where(F.col("year").isin(years))
            return sector_counts(top_performers(with_sector(returns, securities), k))

        markers = spark.createDataFrame([(y,) for y in years], "year int")
        keyed.merge(spark, _sector_root(root), markers, ["year"], recompute, tag, drop_empty=True)

    return _start(stream.writeStream.foreachBatch(update_batch), checkpoint, available_now)


def sector_count_table(spark: SparkSession, root: str) -> DataFrame:
    table = keyed.read_table(spark, _sector_root(root))
    if table is None:
        raise FileNotFoundError(f"no sector counts below {root}")
    return table.select("year", "sector", "n_companies")


def keyed_table(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """A table maintained by one of the update-mode jobs, in the given column order."""
    table = keyed.read_table(spark, root)
    if table is None:
        raise FileNotFoundError(f"no table below {root}")
    return table.select(*columns)
