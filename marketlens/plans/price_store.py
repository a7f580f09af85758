"""The current price table, maintained by merging deliveries.

Each delivery (a file drop, a micro-batch) is merged on (symbol, date): the row
with the greatest loaded_at wins, then the highest close with NULL lowest. The
table is partitioned by the period of the quote (``grain``: month or day) and,
optionally, by a hash bucket of the symbol, so a delivery rewrites only the
slices it touches: a late correction for one symbol rewrites one (period,
bucket) slice, not the whole period. Because the winner is a maximum, merging
deliveries in any grouping or order, or one twice, gives the same table.

For a very large feed use ``grain="day"`` with tens of buckets; the defaults
suit small tables, where fewer, larger files matter more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.prices import UPSERT_COLUMNS, current_prices
from marketlens.sources import keyed

GRAIN_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def _partitions(buckets: int) -> list[str]:
    return ["period", "bucket"] if buckets > 1 else ["period"]


def _with_partition(df: DataFrame, grain: str, buckets: int) -> DataFrame:
    out = df.withColumn("period", F.date_format("date", GRAIN_FORMATS[grain]))
    if buckets > 1:
        out = out.withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int"))
    return out


def merge_delivery(
    spark: SparkSession,
    root: str,
    delivery: DataFrame,
    delivery_id: str,
    grain: str = "month",
    buckets: int = 1,
) -> list[tuple]:
    """Merge one delivery into the price table at ``root``; a delivery already merged is skipped.

    ``grain`` and ``buckets`` fix the table's layout and must stay the same for a table.
    """

    def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new.select(*UPSERT_COLUMNS)
        if old is not None:
            rows = old.select(*UPSERT_COLUMNS).unionByName(rows)
        return _with_partition(current_prices(rows), grain, buckets)

    rows = _with_partition(delivery.select(*UPSERT_COLUMNS), grain, buckets)
    return keyed.merge(spark, root, rows, _partitions(buckets), combine, delivery_id)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged price table, in the price-feed column layout."""
    table = keyed.read_table(spark, root)
    if table is None:
        raise FileNotFoundError(f"no price table below {root}")
    return table.select(*UPSERT_COLUMNS)
