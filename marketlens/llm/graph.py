"""Connected components of links that are far too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to shared storage and read it back: later steps neither repeat its work nor depend on a task's disk."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Columns node and component for every node of `links` (columns a and b of one type).

    In each round every node joins the neighbour that comes first in a random order drawn anew, and the links are
    redrawn between the nodes that these lead to. A constant share of the nodes goes each time, whatever the shape of the
    graph, so a long chain takes no more rounds than a star. A component is named by one of its nodes.
    """
    links = links.where("a <> b").select("a", "b")
    joined: list[DataFrame] = []
    while True:
        at = f"{folder}/round-{len(joined)}"
        both = links.union(links.select("b", "a")).union(links.select("a", "a"))
        first = F.min_by("b", F.xxhash64("b", F.lit(len(joined))))
        to = store(both.groupBy("a").agg(first.alias("to")).withColumnRenamed("a", "node"), f"{at}-first")
        for _ in range(2):  # follow the ones joined, to the fourth
            to = to.join(to.select(F.col("node").alias("to"), F.col("to").alias("next")), "to").select("node", F.col("next").alias("to"))
        to = store(to, f"{at}-to")
        joined.append(to)
        links = (
            links.join(to.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(to.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        links = store(links, f"{at}-links")
        if links.isEmpty():
            break
    found = joined.pop().withColumnRenamed("to", "component")
    while joined:
        later = found.withColumnRenamed("node", "to")
        found = joined.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
        found = store(found, f"{folder}/found-{len(joined)}")
    return found
