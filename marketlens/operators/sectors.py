"""Sector views of the annual returns: who the top performers are and how sectors move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import TOP_K, rank_returns


def with_sector(returns: DataFrame, securities: DataFrame) -> DataFrame:
    """Attach the register's sector to each return; symbols not in the register drop out.

    No broadcast hint: the register grows with the number of symbols, so the
    planner's size check (and adaptive execution at run time) decides whether it
    is broadcast or shuffled.
    """
    return returns.join(securities.select("symbol", "sector"), "symbol", "inner")


def top_performers(listed_returns: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each year's ``k`` best returns among listed symbols, with their sector."""
    return rank_returns(listed_returns, k).select("year", "rank", "symbol", "roi", "sector")


def sector_counts(top: DataFrame) -> DataFrame:
    """Top performers per year and sector; a NULL sector is its own group and counts 0."""
    return top.groupBy("year", "sector").agg(F.count("sector").alias("n_companies"))


def sector_top_share(listed_returns: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each sector's share of a year's top ``k`` against its share of all listed returns.

    Listed returns are only counted; the ranking is cut to the top ``k`` before
    its shuffle.
    """
    keys = ["year", "sector"]
    listed = listed_returns.select(*keys, F.lit(1).alias("n_listed"), F.lit(0).alias("n_top"))
    top = rank_returns(listed_returns, k).select(*keys, F.lit(0).alias("n_listed"), F.lit(1).alias("n_top"))
    counts = listed.union(top).groupBy(*keys).agg(F.sum("n_listed").alias("n_listed"), F.sum("n_top").alias("n_top"))
    by_year = Window.partitionBy("year")
    return counts.select(
        "year",
        "sector",
        "n_listed",
        "n_top",
        (F.col("n_listed") / F.sum("n_listed").over(by_year)).alias("listed_share"),
        (F.col("n_top") / F.sum("n_top").over(by_year)).alias("top_share"),
    )


def sector_return_summary(listed_returns: DataFrame) -> DataFrame:
    """Count and spread of annual returns per sector and year."""
    return listed_returns.groupBy("year", "sector").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count("roi").alias("n_with_roi"),
        F.avg("roi").alias("mean_roi"),
        F.min("roi").alias("min_roi"),
        F.max("roi").alias("max_roi"),
    )


def repeat_top_performers(top: DataFrame) -> DataFrame:
    """Listed symbols by how often they reach a year's top performers."""
    return top.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("rank").alias("best_rank"),
        F.avg("roi").alias("mean_roi"),
    )
