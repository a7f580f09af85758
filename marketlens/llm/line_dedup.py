"""Removal of boilerplate lines, found by the number of distinct sites that carry them.

Each line is reduced to a hash, and the sites of a hash to a HyperLogLog sketch. Sketches merge in any order, so a
line that stands in a third of all documents costs no more than one sketch per task. Only lines whose estimate is
too close to the limit to decide are counted exactly.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textscan import spare_name

#: A line on so many sites is boilerplate.
MIN_SITES = 10
SKETCH_BITS = 10


def _line_keys(text: Column) -> Column:
    """A hash for each line, without the white space at its ends; null for lines without a word."""
    bare = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(F.translate(line, "\t\r", "  ")))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))


def find_boilerplate(
    docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text", min_sites: int = MIN_SITES
) -> DataFrame:
    """Columns line (hash) and keeper (smallest id with it) for every line on at least `min_sites` sites."""
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.col(site_col).cast("string").alias("site"),
        F.explode(F.array_distinct(F.array_compact(_line_keys(F.col(text_col))))).alias("line"),
    )
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("id").alias("keeper")
    )
    doubt = ceil(3 * 1.04 / sqrt(1 << SKETCH_BITS) * min_sites)  # three standard errors
    spread = spread.where(F.col("sites") >= min_sites - doubt)
    sure = spread.where(F.col("sites") > min_sites + doubt).select("line", "keeper")
    near = spread.where(F.col("sites") <= min_sites + doubt).select("line", "keeper")
    # One row per line and site before the join, so that no frequent line meets in one task.
    pairs = lines.where(F.col("site").isNotNull()).select("line", "site").distinct()
    counted = pairs.join(near, "line").groupBy("line").agg(F.count("*").alias("sites"), F.first("keeper").alias("keeper"))
    return sure.unionByName(counted.where(F.col("sites") >= min_sites).select("line", "keeper"))


def drop_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    min_sites: int = MIN_SITES,
    removed_col: str | None = None,
) -> DataFrame:
    """The documents with boilerplate lines taken out of the text, all columns kept.

    A line on `min_sites` or more distinct sites goes everywhere but in the document with the smallest id, so the
    corpus loses no line altogether. Lines are compared without white space at their ends; those without a word
    stay. removed_col adds the number of lines taken out.

    Rows without a site don't add to the spread of a line but lose it like others. Null texts stay null, rows that
    share an id are treated alike, and an empty table gives an empty table.
    """
    boilerplate = find_boilerplate(docs, id_col, site_col, text_col, min_sites)
    found = (
        docs.select(F.col(id_col).alias("id"), F.explode(_line_keys(F.col(text_col))).alias("line"))
        .join(boilerplate, "line")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
    )
    drop = spare_name(docs, "lines_to_drop")
    key = spare_name(docs, "id_with_lines")
    per_doc = found.groupBy(F.col("id").alias(key)).agg(F.collect_set("line").alias(drop))
    joined = docs.join(per_doc, docs[id_col].eqNullSafe(per_doc[key]), "left")
    lines = F.split(F.col(text_col), "\n")
    keyed = F.arrays_zip(lines.alias("line"), _line_keys(F.col(text_col)).alias("key"))
    kept = F.filter(keyed, lambda x: ~F.coalesce(F.array_contains(F.col(drop), x["key"]), F.lit(False)))
    text = F.when(F.col(drop).isNull(), F.col(text_col)).otherwise(F.array_join(kept["line"], "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != removed_col]
    if removed_col:
        removed = F.when(F.col(drop).isNull(), 0).otherwise(F.size(keyed) - F.size(kept))
        columns.append(removed.cast("long").alias(removed_col))
    return joined.select(*columns)


def boilerplate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(docs, removed_col="n_removed").select("doc_id", "n_removed", "text")
