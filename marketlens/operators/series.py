"""Per-symbol price series for modelling.

A series is one value per symbol and distinct quote time (the highest close
delivered for it), in time order. Positions and lags are computed without a
window over a whole symbol, because one symbol (the intraday benchmark fund) may
hold a large share of all rows:

* positions come in two levels: rows are counted per (symbol, time bucket), a
  running sum over those small per-bucket counts gives each bucket's offset, and
  a row_number inside the bucket adds the rest;
* lags come from ``lag`` windows over blocks of consecutive positions, each
  block carrying a copy of the previous block's last rows, so no window
  partition holds more than a block plus that halo.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.prices import priced

DEFAULT_CUTOFF = "2016-12-15 00:00:00"
DEFAULT_HORIZON = 11
# Time grain of the position buckets: a densely quoted symbol splits into many of
# them, while a daily series has far fewer buckets than values, and the
# per-bucket offset table of one symbol stays bounded by the calendar.
POSITION_GRAIN = "week"


def as_timestamp(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def price_series(prices: DataFrame) -> DataFrame:
    """``symbol, date, close``: one close per distinct quote time, the highest delivered."""
    return priced(prices).groupBy("symbol", "date").agg(F.max("close").alias("close"))


def split_by_date(series: DataFrame, cutoff=DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Training rows (before ``cutoff``) and holdout rows (on or after it)."""
    c = as_timestamp(cutoff)
    return series.where(F.col("date") < c), series.where(F.col("date") >= c)


def number_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    name: str = "pos",
    coarse: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """1-based position of each row in ``order_cols`` order within ``partition_cols``.

    ``bucket`` must be non-decreasing in the order (e.g. the minute of the
    timestamp being ordered). Rows are counted per bucket, each bucket's offset
    is a running sum of those counts, and a row_number inside the bucket adds
    the rest. With ``coarse`` (a non-decreasing function of the bucket, such as
    its month), the running sum itself is split the same way, so no window
    holds more than one coarse group's buckets: every task's share is bounded
    however dense a key is.
    """
    parts = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))

    def running(keys: list[str], order: str, value: str) -> Column:
        w = (Window.partitionBy(*keys) if keys else Window).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(w), F.lit(0))

    if coarse is None:
        offsets = counts.select(*parts, "_bucket", running(parts, "_bucket", "_n").alias("_offset"))
    else:
        grouped = counts.withColumn("_coarse", coarse(F.col("_bucket")))
        totals = grouped.groupBy(*parts, "_coarse").agg(F.sum("_n").alias("_cn"))
        coarse_offsets = totals.select(*parts, "_coarse", running(parts, "_coarse", "_cn").alias("_co"))
        offsets = grouped.join(coarse_offsets, [*parts, "_coarse"]).select(
            *parts, "_bucket", (F.col("_co") + running([*parts, "_coarse"], "_bucket", "_n")).alias("_offset")
        )
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    return (
        b.join(offsets, [*parts, "_bucket"])
        .withColumn(name, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )


def number_series(series: DataFrame, grain: str = POSITION_GRAIN) -> DataFrame:
    """Add ``pos``, the 1-based position of each value in its symbol's series.

    Buckets are ``grain`` periods of the quote time, so even a densely quoted
    symbol is numbered in many pieces.
    """
    return number_rows(series, ["symbol"], ["date"], F.date_trunc(grain, F.col("date")))


LAG_BLOCK_ROWS = 1024


def with_lags(
    numbered: DataFrame,
    value: str,
    k: int,
    keys: Sequence[str] = ("symbol",),
    pos: str = "pos",
    block_rows: int = LAG_BLOCK_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``keys, pos, *carry, {value}_0 .. {value}_k`` where ``{value}_j`` is the value ``j`` steps back.

    Positions must be consecutive within a key. ``carry`` columns pass through
    from each row unchanged.

    Positions are cut into blocks of ``block_rows``; each block also receives a
    copy of the last ``k`` rows of the block before it (a halo), so a plain
    ``lag`` window over (key, block) sees every predecessor it needs. No window
    partition exceeds ``block_rows + k`` rows (blocks have at least ``4 * k``),
    however long a series is, and the data grows by a quarter at most. Missing predecessors
    (the start of a series) are NULL.
    """
    keys = list(keys)
    block_rows = max(block_rows, 4 * k)  # deep lags take larger blocks, so a halo comes from one block
    block = ((F.col(pos) - 1) / F.lit(block_rows)).cast("long")
    carry = list(carry)
    core = numbered.select(*keys, pos, value, *carry, block.alias("_block"), F.lit(False).alias("_halo"))
    halo = numbered.where(F.pmod(F.col(pos) - 1, F.lit(block_rows)) >= block_rows - k).select(
        *keys, pos, value, *carry, (block + 1).alias("_block"), F.lit(True).alias("_halo")
    )
    w = Window.partitionBy(*keys, "_block").orderBy(pos)
    lags = [F.col(value).alias(f"{value}_0")] + [F.lag(value, j).over(w).alias(f"{value}_{j}") for j in range(1, k + 1)]
    return (
        core.unionByName(halo)
        .select(*keys, pos, *carry, "_halo", *lags)
        .where(~F.col("_halo"))
        .drop("_halo")
    )


def first_steps(rows: DataFrame, horizon: int, keys: Sequence[str] = ("symbol",), name: str = "step") -> DataFrame:
    """The first ``horizon`` rows of each key in date order, numbered from 1.

    A rank cut that Spark plans as a partial group limit ahead of the shuffle,
    so each task ships at most ``horizon`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    return rows.withColumn(name, F.row_number().over(w)).where(F.col(name) <= horizon)


def price_history(prices: DataFrame, symbols: Sequence[str] | None = None, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Chosen symbols' series with position and a train/test mark for forecasting."""
    series = price_series(prices)
    if symbols is not None:
        series = series.where(F.col("symbol").isin(list(symbols)))
    numbered = number_series(series)
    part = F.when(F.col("date") < as_timestamp(cutoff), F.lit("train")).otherwise(F.lit("test"))
    return numbered.select("symbol", "date", "close", "pos", part.alias("part"))
