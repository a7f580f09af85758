"""Predict next year's returns from all filed figures at once: ridge regression on ranks, learnt from earlier years."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.schemas import FILED_FIGURES


def rank_scores(rows: DataFrame, figures: Sequence[str] = FILED_FIGURES) -> DataFrame:
    """Columns year, symbol, filing_id, roi, roi_score and ``scores``, an array in the order of ``figures``.

    A score runs from -0.5 to 0.5 by a value's place among those of its year; ties share their mean place. Null and
    NaN take no place and score 0. ``rows`` has one row for each year and symbol.
    """
    columns = [*figures, "roi"]
    values = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    long = rows.select("year", "symbol", F.inline(values)).where("value is not null and not isnan(value)")
    # One shuffle and one sort serve all three windows.
    year = Window.partitionBy("at", "year")
    tied = F.count("*").over(Window.partitionBy("at", "year", "value"))
    place = F.rank().over(year.orderBy("value")) + (tied - 1) / 2
    scored = long.withColumn("score", (place - 0.5) / F.count("*").over(year) - 0.5)
    by_row = scored.groupBy("year", "symbol").agg(
        *[F.coalesce(F.max(F.when(F.col("at") == i, F.col("score"))), F.lit(0.0)).alias(f"s{i}") for i in range(len(columns))]
    )
    zero = F.lit(0.0)
    scores = F.array(*[F.coalesce(f"s{i}", zero) for i in range(len(figures))])
    return rows.join(by_row, ["year", "symbol"], "left").select(
        "year", "symbol", "filing_id", "roi", F.coalesce(f"s{len(figures)}", zero).alias("roi_score"), scores.alias("scores")
    )


def yearly_weights(scored: DataFrame, last_year: int, figures: Sequence[str] = FILED_FIGURES) -> DataFrame:
    """Columns year, figure and weight: for each year up to ``last_year`` the ridge weights of all earlier years' rows.

    Tasks add up the products of scores; only these sums, a matrix for each year, are shuffled and solved.
    """
    n = len(figures)

    def add_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for year, rows in batch.groupby("year"):
                x = np.column_stack([np.stack(rows["scores"]), rows["roi_score"]])
                sums[year] = sums.get(year, 0) + x[:, :n].T @ x
        at = np.arange(n * (n + 1))
        for year, products in sums.items():
            yield pd.DataFrame({"learnt": year, "at": at, "product": products.ravel()})

    def solve(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        products = rows.sort_values("at")["product"].to_numpy().reshape(n, n + 1)
        weights = np.linalg.solve(products[:, :n] + np.eye(n), products[:, n])
        return pd.DataFrame({"year": key[0], "figure": list(figures), "weight": weights})

    known = scored.where("roi is not null and not isnan(roi)").select("year", "roi_score", "scores")
    products = known.mapInPandas(add_products, "learnt int, at int, product double")
    return (
        products.groupBy("learnt", "at")
        .agg(F.sum("product").alias("product"))
        .where(F.col("learnt") < last_year)
        .withColumn("year", F.explode(F.sequence(F.col("learnt") + 1, F.lit(last_year))))
        .groupBy("year", "at")
        .agg(F.sum("product").alias("product"))
        .groupBy("year")
        .applyInPandas(solve, "year int, figure string, weight double")
    )


def predict(scored: DataFrame, weights: DataFrame, figures: Sequence[str] = FILED_FIGURES) -> DataFrame:
    """Columns year, symbol, filing_id, predicted and roi for every row of a year that has weights."""
    in_order = F.array(*[F.max(F.when(F.col("figure") == f, F.col("weight"))) for f in figures])
    vectors = weights.groupBy("year").agg(in_order.alias("weights"))
    products = F.zip_with("scores", "weights", lambda s, w: s * w)
    predicted = F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    return scored.join(vectors, "year").select("year", "symbol", "filing_id", predicted.alias("predicted"), "roi")
