"""Per-year rankings of returns and of filing factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 20
TAIL_K = 10


def rank_returns(returns: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """Number each year's returns from 1, best roi first, NULL roi last, ties to the smaller symbol.

    With ``k`` set, only ranks up to ``k`` are kept; Spark turns that filter into a
    partial group limit before the shuffle, so each task ships at most ``k`` rows
    per year.
    """
    by_year = Window.partitionBy("year").orderBy(F.col("roi").desc_nulls_last(), F.col("symbol").asc())
    ranked = returns.withColumn("rank", F.row_number().over(by_year))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def _end_of_year(screened: DataFrame, k: int, highest: bool) -> DataFrame:
    """The ``k`` highest or lowest filings of each factor and year, numbered from that end as ``place``.

    Ties go to the smaller symbol, then the smaller filing_id. ``first_tied`` is the place of the first filing with
    the same value. The cut becomes a partial group limit, so each task ships at most ``k`` rows per factor and year
    and no task sorts a whole year.
    """
    year = Window.partitionBy("factor", "year")
    value = F.col("factor_value").desc() if highest else F.col("factor_value").asc()
    place = F.row_number().over(year.orderBy(value, F.col("symbol"), F.col("filing_id")))
    cut = screened.withColumn("place", place).where(F.col("place") <= k)
    return cut.withColumn("first_tied", F.rank().over(year.orderBy(value)))


def factor_legs(screened: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest filings of each factor and year with ``rank_desc`` and the ``k`` lowest with ``rank_asc``.

    A row stands for one end only: the other rank is null, and a filing at both ends has two rows.
    """
    columns = ["factor", "year", "symbol", "filing_id", "factor_value"]
    none = F.lit(None).cast("int")
    top = _end_of_year(screened, k, True).select(*columns, F.col("place").alias("rank_desc"), none.alias("rank_asc"))
    low = _end_of_year(screened, k, False).select(*columns, none.alias("rank_desc"), F.col("place").alias("rank_asc"))
    return top.unionByName(low)


def factor_tails(screened: DataFrame, k: int = TAIL_K) -> DataFrame:
    """Filings among the ``k`` highest or the ``k`` lowest of their factor and year, one row each with both ranks.

    A filing's rank from the far end follows from its rank at the near one: only the number of filings of the year
    and of those with the same value are counted for it.
    """
    tied = screened.groupBy("factor", "year", "factor_value").agg(F.count("*").alias("n_tied"))
    year = tied.groupBy("factor", "year").agg(F.sum("n_tied").alias("n_year"))

    def both_ranks(end: DataFrame, near: str, far: str) -> DataFrame:
        among_tied = F.col("place") - F.col("first_tied") + 1
        rank = F.col("n_year") - F.col("place") - F.col("n_tied") + 2 * among_tied
        found = end.join(tied, ["factor", "year", "factor_value"]).join(year, ["factor", "year"])
        return found.withColumn(near, F.col("place")).withColumn(far, rank.cast("int"))

    top = both_ranks(_end_of_year(screened, k, True), "rank_desc", "rank_asc")
    low = both_ranks(_end_of_year(screened, k, False), "rank_asc", "rank_desc").where(F.col("rank_desc") > k)
    columns = ["factor", "year", "symbol", "filing_id", "factor_value", "rank_desc", "rank_asc"]
    return top.select(*columns).unionByName(low.select(*columns))
