"""Toxicity by logistic regression over hashed word n-grams and skip-grams, fitted with FTRL-proximal.

Each coordinate has its own learning rate, so rare words learn fast and frequent ones settle, and the L1 term keeps
every weight at exactly zero that the labels don't support. What remains is a short list of weights that is sent to
every task and looked up by feature hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import labelled
from marketlens.llm import textscan as scan

#: Labelled documents used to fit; with more, a sample of about this size, chosen by a hash of the id.
SAMPLE_ROWS = 15_000
FEATURE_BITS = 20
EPOCHS = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 6.0, 0.0
THRESHOLD = 0.3

FIELDS = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and the text each belongs to, with repeats.

    Features are words, pairs of neighbours, and pairs with one word between them.
    """
    data, bounds = scan.text_bytes(texts)
    data = scan.lower_ascii(data)
    words = scan.find_words(data, bounds, scan.PLAIN)
    hashes = scan.span_hashes(data, words.start, words.end)
    text_of = words.text_of
    found, owner = [hashes], [text_of]
    for gap in (1, 2):
        pairs = scan.mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])
        inside = text_of[:-gap] == text_of[gap:]
        found.append(pairs[inside])
        owner.append(text_of[:-gap][inside])
    keys = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)
    return keys.astype(np.int64), np.concatenate(owner)


def fit_ftrl(
    examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS
) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers with a non-zero weight, their weights, and the intercept. An example is its set of features."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(7)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], size)  # the last coordinate is the intercept
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient**2
    w = weights(np.arange(size + 1))
    used = np.flatnonzero(w[:size])
    return used, w[used], float(w[size])


def _fit_partition(batches: Iterator[pa.RecordBatch], text_col: str, label_col: str) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        for piece in scan.pieces(batch, text_col):
            keys, owner = text_features(piece.column(text_col))
            pairs = np.unique(owner << FEATURE_BITS | keys)
            edges = np.searchsorted(pairs, np.arange(piece.num_rows + 1) << FEATURE_BITS)
            sets = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            examples += [sets[a:b].copy() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            labels += piece.column(label_col).to_pylist()
    used, weights, intercept = fit_ftrl(examples, np.array(labels, float))
    features, weights = np.append(used, -1), np.append(weights, intercept)
    yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(weights)], ["feature", "weight"])


def fit_toxicity(examples: DataFrame, text_col: str = "text", label_col: str = "label") -> np.ndarray:
    """A weight for each of the hashed features and, last, the intercept.

    The examples are few enough for one task (see labelled.training_rows), which sees them in a fixed random
    order, as the method asks. Without examples all weights are zero.
    """
    one = examples.repartition(1)
    rows = one.mapInArrow(
        partial(_fit_partition, text_col=text_col, label_col=label_col), "feature long, weight double"
    ).collect()  # at most one row for each feature with a weight
    table = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    for row in rows:
        table[row["feature"]] = row["weight"]
    return table


def _score(texts: pa.Array, weights: Broadcast) -> dict[str, np.ndarray]:
    table = weights.value
    keys, owner = text_features(texts)
    weighty = table[keys] != 0
    pairs = np.unique(owner[weighty] << FEATURE_BITS | keys[weighty])  # each feature counts once a text
    total = np.bincount(
        pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)].astype(float), minlength=len(texts)
    )
    score = 1 / (1 + np.exp(-np.clip(total + table[-1], -35, 35)))
    return {"score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}


def score_toxicity(
    docs: DataFrame, weights: np.ndarray, carry: list[str], text_col: str = "text", into: str = "toxicity"
) -> DataFrame:
    """The columns `carry` and a struct `into` with score and prediction, one row per input row.

    A null or empty text has no features and gets the score of the intercept. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return scan.measure_texts(docs, text_col, carry, FIELDS, partial(_score, weights=shared), into)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; the model has seen only labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = fit_toxicity(labelled.training_rows(docs, labels, "toxic", SAMPLE_ROWS))
    scored = score_toxicity(docs, weights, ["doc_id"])
    return scored.select("doc_id", labelled.held_out("doc_id").alias("held_out"), F.col("toxicity.*"))
