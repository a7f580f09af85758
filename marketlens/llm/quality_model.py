"""Text quality by a generalised additive model with pairwise interactions.

Every text is described by a few shares and averages. The model is a sum of lookup tables, one per feature and one
for each of the most useful pairs, learned by boosting shallow trees on one feature (or pair) after another in
turn. A score is a handful of table lookups, and each table can be read as the effect of its feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import labelled
from marketlens.llm import textscan as scan
from marketlens.llm.quality_rules import repetition

#: Labelled documents used to fit; with more, a sample of about this size, chosen by a hash of the id.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 200, 100, 0.1
MIN_WEIGHT = 3.0
THRESHOLD = 0.7

FEATURES = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "wide_share",
    "repeat_share",
    "repeated_ngrams",
    "dup_line_share",
    "distinct_share",
    "line_words",
    "bare_share",
)
FIELDS = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
_bytes = np.arange(256)
_UPPER = (_bytes >= 0x41) & (_bytes <= 0x5A)
_DIGIT = (_bytes >= 0x30) & (_bytes <= 0x39)
_LETTER = _DIGIT | _UPPER | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; all zero for a text without words."""
    data, bounds = scan.text_bytes(texts)
    words = scan.find_words(data, bounds, scan.SPACED)
    rules = repetition(texts)
    n_words, some = words.counts, np.maximum(words.counts, 1)
    chars = np.maximum(rules["word_chars"], 1)
    hashes = scan.span_hashes(data, words.start, words.end)
    keys = np.unique(hashes + np.repeat(scan.mix(np.arange(1, len(n_words) + 1, dtype=np.uint64)), n_words), True)[1]
    distinct = np.bincount(words.text_of[keys], minlength=len(n_words))
    lettered = np.append(0, np.cumsum(_LETTER[data]))
    bare = lettered[words.end] == lettered[words.start]  # words without a letter or digit

    def share(kind: np.ndarray) -> np.ndarray:
        return scan.per_text(kind[data], bounds) / chars

    columns = [
        np.log1p(n_words),
        rules["word_chars"] / some,
        share(_UPPER),
        share(_DIGIT),
        rules["n_symbols"] / chars,
        share(~_LETTER & (_bytes > 0x20)),
        share((_bytes >= 0xC0)),
        rules["n_repeat_words"] / some,
        rules["repeated_share"],
        rules["dup_line_share"],
        distinct / some,
        n_words / (1 + scan.per_text(data == 0x0A, bounds)),
        scan.per_text(bare, words.first) / some,
    ]
    return np.column_stack(columns) * (n_words > 0)[:, None]


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Best cut of ordered bins into two leaves: its gain and the first bin of the right leaf (0: no cut)."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left, right = w[:-1], w[-1] - w[:-1]
    fits = (left >= MIN_WEIGHT) & (right >= MIN_WEIGHT)
    if not fits.any():
        return 0.0, 0
    gain = np.where(fits, g[:-1] ** 2 / (left + 1) + (g[-1] - g[:-1]) ** 2 / (right + 1) - g[-1] ** 2 / (w[-1] + 1), 0)
    best = int(gain.argmax())
    return float(gain[best]), best + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Value per bin of a tree with up to three leaves."""
    edges = [0, len(gradient)]
    for _ in range(2):
        leaves = [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > 1]
        cuts = [(*_split(gradient[a:b], weight[a:b]), a) for a, b in leaves]
        gain, cut, start = max(cuts, default=(0.0, 0, 0))
        if gain <= 0:
            break
        edges = sorted([*edges, start + cut])
    value = np.zeros(len(gradient))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        value[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and value per cell of a tree that cuts the rows once, and each side's columns once."""
    best = (-1.0, np.zeros_like(gradient))
    for cut in range(1, len(gradient)):
        gain, value = 0.0, np.zeros_like(gradient)
        for side in (slice(0, cut), slice(cut, None)):
            g, w = gradient[side].sum(0), weight[side].sum(0)
            _, at = _split(g, w)
            for part in (slice(0, at), slice(at, None)) if at else (slice(None),):
                leaf = g[part].sum() / (w[part].sum() + 1)
                value[side, part] = leaf
                gain += g[part].sum() * leaf
        if gain > best[0]:
            best = (gain, value)
    return best


@dataclass
class AdditiveModel:
    """Lookup tables over binned features. `edges` has the inner bin borders of each feature."""

    intercept: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], features[:, j], side="right")]
        for (a, b), table in self.pairs.items():
            rows = np.searchsorted(self.coarse[a], features[:, a], side="right")
            total += table[rows, np.searchsorted(self.coarse[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _borders(values: np.ndarray, bins: int) -> np.ndarray:
    """Inner borders of at most `bins` bins with about as many values each."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.zeros(0)


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit main effects in turn, then the pairs that explain most of what is left.

    With no examples, or examples of one class only, the model is the class's smoothed share.
    """
    width = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [_borders(features[:, j], BINS) for j in range(width)]
    coarse = [_borders(features[:, j], PAIR_BINS) for j in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, coarse, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(edges[j], features[:, j], side="right") for j in range(width)]
    logit = np.full(len(labels), model.intercept)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            g, w = (np.bincount(bins[j], v, len(table)) for v in slope())
            step = RATE * _shallow_tree(g, w)
            table += step
            logit += step[bins[j]]

    few = [np.searchsorted(coarse[j], features[:, j], side="right") for j in range(width)]
    sizes = [len(c) + 1 for c in coarse]

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        at = few[a] * sizes[b] + few[b]
        g, w = (np.bincount(at, v, sizes[a] * sizes[b]).reshape(sizes[a], sizes[b]) for v in slope())
        return g, w

    gains = {(a, b): _pair_tree(*cells(a, b))[0] for a, b in combinations(range(width), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in chosen}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            step = RATE * _pair_tree(*cells(a, b))[1]
            table += step
            logit += step[few[a], few[b]]
    return model


def _describe(texts: pa.Array) -> dict[str, object]:
    return {"values": list(text_features(texts))}


def fit_quality(examples: DataFrame, text_col: str = "text", label_col: str = "label") -> AdditiveModel:
    """Describe the examples on the cluster and fit on the driver; their number is bounded by the caller's sample."""
    fields = T.StructType([T.StructField("values", T.ArrayType(T.DoubleType()))])
    rows = scan.measure_texts(examples, text_col, [label_col], fields, _describe, "described")
    rows = rows.select(label_col, "described.values").collect()
    rows.sort(key=tuple)  # the same model whatever the order of the partitions
    features = np.array([r["values"] for r in rows]).reshape(-1, len(FEATURES))
    return fit_additive(features, np.array([r[label_col] for r in rows], float))


def _score(texts: pa.Array, model: Broadcast) -> dict[str, np.ndarray]:
    score = model.value.score(text_features(texts))
    return {"score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}


def score_quality(
    docs: DataFrame, model: AdditiveModel, carry: list[str], text_col: str = "text", into: str = "quality"
) -> DataFrame:
    """The columns `carry` and a struct `into` with score and prediction, one row per input row.

    A null or empty text is scored like any other, by features that are all zero. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return scan.measure_texts(docs, text_col, carry, FIELDS, partial(_score, model=shared), into)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; the model has seen only labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(labelled.training_rows(docs, labels, "quality", SAMPLE_ROWS))
    scored = score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", labelled.held_out("doc_id").alias("held_out"), F.col("quality.*"))
