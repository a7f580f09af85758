"""Could a portfolio's result be mere luck? Compare it with portfolios picked in random order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.portfolio import DEFAULT_SIZES, total_spread, yearly_spreads

#: The standard error of a p-value is at most 0.005 with so many random orders.
DRAWS, DRAWS_PER_BLOCK = 10_000, 500
NUMBERING_BUCKETS = 64
#: Totals whose distance from zero differs by less count as equally far.
SAME = 1e-9


def distinct_places(rng: np.random.Generator, draws: int, n: int, k: int) -> np.ndarray:
    """For each draw, ``k`` different numbers below ``n`` in random order, all orders equally likely."""
    taken = np.empty((draws, 0), np.int64)
    picked = np.empty((draws, k), np.int64)
    for i in range(k):
        place = rng.integers(0, n - i, draws)
        for j in range(i):  # the place counts only what isn't taken yet
            place += place >= taken[:, j]
        picked[:, i] = place
        taken = np.sort(np.column_stack([taken, place]), axis=1)
    return picked


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each factor and year from 0 as ``place``, in no special order, without sorting a year in one task."""
    keys = ["factor", "year"]
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("filing_id", "symbol"), F.lit(NUMBERING_BUCKETS)))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys, "bucket").agg(F.count("*").alias("n"))
    first = counts.select(*keys, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(*keys, "bucket").orderBy("filing_id", "symbol", "roi"))
    return rows.withColumn("within", within).join(first, [*keys, "bucket"]).withColumn("place", F.col("first") + F.col("within") - 1)


def random_legs(counts: DataFrame, size: int, draws: int = DRAWS, seed: int = 0) -> DataFrame:
    """Which rows of each factor and year stand in the first and last ``size`` places of random orders.

    ``counts`` has factor, year and n_year. Each block of draws has its own seed, so a repeated task gives the same rows.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rng = np.random.default_rng([seed, row.block, row.year, *row.factor.encode()])
                many = min(DRAWS_PER_BLOCK, draws - row.block * DRAWS_PER_BLOCK)
                k = min(row.n_year, 2 * size)
                from_top = np.arange(1, k + 1)
                from_bottom = from_top[::-1]
                yield pd.DataFrame(
                    {
                        "factor": row.factor,
                        "year": row.year,
                        "draw": np.repeat(row.block * DRAWS_PER_BLOCK + np.arange(many), k),
                        "place": distinct_places(rng, many, row.n_year, k).ravel(),
                        "rank_desc": np.tile(from_top, many),
                        "rank_asc": np.tile(from_bottom, many),
                    }
                )

    last_block = (draws - 1) // DRAWS_PER_BLOCK
    blocks = counts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last_block))))
    schema = "factor string, year int, draw long, place long, rank_desc int, rank_asc int"
    dealt = blocks.repartition("factor", "year", "block").mapInPandas(deal, schema)
    return dealt.where((F.col("rank_desc") <= size) | (F.col("rank_asc") <= size))


def luck(
    screened: DataFrame,
    returns: DataFrame,
    totals: DataFrame,
    sizes: Iterable[int] = DEFAULT_SIZES,
    draws: int = DRAWS,
) -> DataFrame:
    """Add ``p_value`` to the totals: how often picks in random order end at least as far from 0, on either side.

    ``screened`` has every filing that could be picked. In each year all orders are equally likely, and a filing
    without a return takes its place like any other. A random total that is missing or not finite counts as 0. The
    p-value is null where the total is.
    """
    sizes = tuple(sizes)
    known = returns.select("symbol", "year", "roi", F.lit(True).alias("has_return"))
    pool = _numbered(screened.join(known, ["symbol", "year"], "left").select("factor", "year", "symbol", "filing_id", "roi", "has_return"))
    counts = screened.groupBy("factor", "year").agg(F.count("*").alias("n_year"))
    held = random_legs(counts, max(sizes), draws).join(pool.where("has_return"), ["factor", "year", "place"])
    # Every draw is a portfolio of its own.
    drawn = held.select(F.struct("factor", "draw").alias("factor"), "year", "rank_desc", "rank_asc", "roi")
    chance = total_spread(yearly_spreads(drawn, sizes)).select("factor.factor", "n", F.abs("total_spread").alias("distance"))
    chance = chance.where(F.col("distance") < float("inf"))

    def is_number(column: str) -> Column:
        return F.abs(column) < float("inf")

    least = totals.where(is_number("total_spread")).select("factor", "n", (F.abs("total_spread") - SAME).alias("least"))
    as_far = chance.join(least, ["factor", "n"]).groupBy("factor", "n").agg(
        F.count_if(F.col("distance") > F.col("least")).alias("n_far"), F.count("*").alias("n_drawn")
    )
    # Draws without a total count as 0, which is as far only where the total itself is 0.
    missing = F.when(F.abs("total_spread") < SAME, draws - F.coalesce("n_drawn", F.lit(0))).otherwise(0)
    p_value = F.when(is_number("total_spread"), (F.coalesce("n_far", F.lit(0)) + missing) / draws)
    return totals.join(as_far, ["factor", "n"], "left").select("factor", "n", "total_spread", p_value.alias("p_value"))
