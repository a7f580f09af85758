"""Labelled documents: which are held out for measuring, and a bounded sample of the rest to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """Whether a document is kept from every fit, to measure accuracy on: one in four, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Columns text and label of labelled documents that aren't held out: all of them, or about `max_rows`.

    The sample is taken by a hash of the document id, so it is the same in every run and spread over all labels.
    Rows without an id, a label or a document are left out.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    known = known.select("doc_id", F.col(label_col).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label")
