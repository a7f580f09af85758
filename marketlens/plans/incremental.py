"""Annual returns kept current as price rows arrive, without recomputing untouched history.

Two keyed tables below one folder, both partitioned by (year, symbol bucket):

* ``year_end``: the latest date of each symbol in each year and the highest close
  at that date. A year-end is a maximum, so the year-ends of old and new rows
  combine exactly: merging new rows only touches the (year, bucket) partitions
  they fall in.
* ``returns``: the forward annual returns. A changed year-end of year Y can change
  the returns of Y and Y-1, so only those partitions are recomputed, from the
  year-end partitions of Y-1, Y and Y+1.

Each update carries a run id; a finished run is skipped when replayed, and an
interrupted one can be run again without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.prices import year_end_close
from marketlens.operators.returns import RETURN_COLUMNS, pair_next_year
from marketlens.sources import keyed

DEFAULT_BUCKETS = 16
PARTITIONS = ["year", "bucket"]
YEAR_END_COLUMNS = ["symbol", "year", "last_date", "close"]


def symbol_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def _year_end_root(root: str) -> str:
    return f"{root.rstrip('/')}/year_end"


def _returns_root(root: str) -> str:
    return f"{root.rstrip('/')}/returns"


def _merge_year_ends(old: DataFrame | None, new: DataFrame) -> DataFrame:
    rows = new.select(*YEAR_END_COLUMNS, "bucket")
    if old is not None:
        rows = old.select(*YEAR_END_COLUMNS, "bucket").unionByName(rows)
    return (
        rows.groupBy("symbol", "year", "bucket")
        .agg(F.max(F.struct("last_date", "close")).alias("m"))
        .select("symbol", "year", "bucket", F.col("m.last_date").alias("last_date"), F.col("m.close").alias("close"))
    )


def affected_partitions(new_prices: DataFrame, buckets: int = DEFAULT_BUCKETS) -> list[tuple]:
    """The (year, symbol bucket) partitions of the returns that ``new_prices`` may change."""
    ends = year_end_close(new_prices).withColumn("bucket", symbol_bucket(buckets))
    touched = [tuple(r) for r in ends.select(*PARTITIONS).distinct().collect()]
    return sorted({(y, b) for y, b in touched} | {(y - 1, b) for y, b in touched})


def update(
    spark: SparkSession, root: str, new_prices: DataFrame, run_id: str, buckets: int = DEFAULT_BUCKETS
) -> list[tuple]:
    """Fold ``new_prices`` into the stored year-ends and returns; returns the return partitions rewritten.

    A run id that was fully applied before is skipped and rewrites nothing.
    """
    if keyed.is_applied(spark, _returns_root(root), run_id):
        return []
    partial = year_end_close(new_prices).withColumn("bucket", symbol_bucket(buckets))
    affected = affected_partitions(new_prices, buckets)
    keyed.merge(spark, _year_end_root(root), partial, PARTITIONS, _merge_year_ends, run_id)
    if not affected:
        return []

    needed = sorted(set(affected) | {(y + 1, b) for y, b in affected})

    def recompute(_old: DataFrame | None, _new: DataFrame) -> DataFrame:
        year_ends = keyed.read_table(spark, _year_end_root(root))
        subset = year_ends.where(keyed.partition_filter(PARTITIONS, needed))
        out = pair_next_year(subset).withColumn("bucket", symbol_bucket(buckets))
        return out.where(keyed.partition_filter(PARTITIONS, affected))

    markers = spark.createDataFrame(affected, "year int, bucket int")
    keyed.merge(spark, _returns_root(root), markers, PARTITIONS, recompute, run_id, drop_empty=True)
    return affected


RETURNS_SCHEMA = (
    "year int, symbol string, last_date timestamp_ntz, close double, next_year int, next_close double, roi double"
)


def stored_returns(spark: SparkSession, root: str) -> DataFrame:
    """The stored annual returns in the usual column layout (empty before any returns exist)."""
    table = keyed.read_table(spark, _returns_root(root))
    if table is None:
        return spark.createDataFrame([], RETURNS_SCHEMA)
    return table.select(*RETURN_COLUMNS)
