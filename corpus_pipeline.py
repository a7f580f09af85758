"""Prepare a table of documents for training: filter, deduplicate, decontaminate and tokenise.

Each stage gets the documents that the one before has kept, in files, and decides over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, jaccard_join, line_dedup, quality_rules, tokens
from marketlens.llm.graph import store
from marketlens.session import new_run_folder


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality_rules.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without boilerplate lines; one that had nothing else goes."""
    cleaned = line_dedup.drop_boilerplate(docs).where(F.trim("text") != "")
    return cleaned.withColumns({c: F.char_length("text").cast("long") for c in docs.columns if c == "n_chars"})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give away benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document. The stage fails if they don't decode to the text that went in."""
    ranks = tokens.read_ranks()
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"))
    decoded = tokens.decode_ids(tokens.encode_texts(keyed, ranks, ["doc_id", "text_key"]), ranks)
    checked = F.assert_true(F.xxhash64("decoded") == F.col("text_key"), "the ids must decode to the text")
    return decoded.where(checked.isNull()).select("doc_id", "ids", "n_tokens")


STAGES = [
    ("quality_rules", drop_repetitive),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below spark.checkpoint.dir and read by the next."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
