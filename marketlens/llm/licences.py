"""Licence scan by a positional index of rare words.

Every licence notice is a template, indexed by its words and their positions. A word's rarity (inverse document
frequency) is counted over the scanned documents themselves, and only the rarest words of each template are
looked up in a document. Each one found proposes where the template would start; proposals that agree are
verified word by word, and the notice counts only if its key phrase stands there in full.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import textscan as scan


@dataclass(frozen=True)
class Notice:
    """A licence notice. `key` is the part of the text that must stand in full; base notices are plain names."""

    label: str
    text: str
    key: str = ""
    base: bool = False


#: Names that identify a licence wherever they stand.
NAMES = (
    Notice("gpl", "gnu general public license", base=True),
    Notice("apache", "apache license", base=True),
    Notice("cc-by", "cc by", base=True),
    Notice("mit", "mit license", base=True),
)
#: Variants of those licences, and notices that don't name their licence or name another one.
NOTICES = (
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("mpl-2.0", "mozilla public license v 2 0", "mozilla public license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
        "free of charge to any person obtaining a copy",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted",
        "distribute this software for any purpose with or without fee",
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)
#: Rarest words looked up per template, and the share of its rarity that must stand in place.
RAREST = 3
MIN_SHARE = 0.7

PLACE = T.StructType(
    [T.StructField("label", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("start_word", "n_words")]
)
FIELDS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "n_base", "first_word", "last_word")]
    + [T.StructField(c, T.ArrayType(T.StringType())) for c in ("base_labels", "labels")]
    + [T.StructField("score", T.DoubleType()), T.StructField("places", T.ArrayType(PLACE))]
)


def _plain_words(texts: pa.Array) -> tuple[scan.Words, np.ndarray]:
    data, bounds = scan.text_bytes(texts)
    data = scan.lower_ascii(data)
    words = scan.find_words(data, bounds, scan.PLAIN)
    return words, scan.span_hashes(data, words.start, words.end)


class NoticeIndex:
    """Postings from each template's rarest words to the template and the word's position in it."""

    def __init__(self, notices: tuple[Notice, ...], frequency: dict[str, int], n_docs: int):
        self.notices = notices
        self.words = [n.text.split() for n in notices]
        rarity = [np.array([1 + np.log((1 + n_docs) / (1 + frequency.get(w, 0))) for w in ws]) for ws in self.words]
        self.weights = [r / r.sum() for r in rarity]
        self.keys = []
        for notice, words in zip(notices, self.words, strict=True):
            key = (notice.key or notice.text).split()
            at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            self.keys.append(np.isin(np.arange(len(words)), np.arange(at, at + len(key))))
        self.hashes = [_plain_words(pa.array([" ".join(ws)]))[1] for ws in self.words]
        #: One row per looked-up word: its hash, the template, its position there.
        rows = []
        for t, weight in enumerate(self.weights):
            rows += [(int(self.hashes[t][i]), t, int(i)) for i in np.argsort(-weight, kind="stable")[:RAREST]]
        rows.sort()
        self.posting_hash = np.array([r[0] for r in rows], np.uint64)
        self.posting_notice = np.array([r[1] for r in rows])
        self.posting_at = np.array([r[2] for r in rows])

    def find(self, words: scan.Words, hashes: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Per template: where it stands (word numbers in the batch) and the share of its rarity found there."""
        hits = np.flatnonzero(scan.is_in(hashes, self.posting_hash))
        low = np.searchsorted(self.posting_hash, hashes[hits])
        many = np.searchsorted(self.posting_hash, hashes[hits], side="right") - low
        at = np.repeat(low - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
        hits = np.repeat(hits, many)
        text_of = np.searchsorted(words.first, hits, side="right") - 1
        start = hits - self.posting_at[at]
        out = []
        for t, wanted in enumerate(self.hashes):
            mine = self.posting_notice[at] == t
            starts, place, votes = np.unique(start[mine], return_index=True, return_counts=True)
            text = text_of[mine][place]
            # Agreeing proposals only: long notices need two rare words at the right distance.
            fits = votes >= min(2, len(wanted) // 5 + 1)
            fits &= (starts >= words.first[text]) & (starts + len(wanted) <= words.first[text + 1])
            starts = starts[fits]
            share, whole = np.zeros(len(starts)), np.ones(len(starts), bool)
            for i, word in enumerate(wanted):
                same = hashes[starts + i] == word
                share += self.weights[t][i] * same
                whole &= same | ~self.keys[t][i]
            good = whole & (share >= MIN_SHARE)
            out.append((t, starts[good], np.minimum(share[good], 1.0)))
        return out


def _scan(texts: pa.Array, index: NoticeIndex) -> dict[str, object]:
    words, hashes = _plain_words(texts)
    n = len(texts)
    n_base, score = np.zeros(n, np.int64), np.zeros(n)
    first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    labels, base_labels, places = defaultdict(set), defaultdict(set), defaultdict(list)
    for t, starts, share in index.find(words, hashes):
        notice = index.notices[t]
        text = np.searchsorted(words.first, starts, side="right") - 1
        own = starts - words.first[text]
        np.maximum.at(score, text, share)
        if notice.base:
            np.add.at(n_base, text, 1)
            np.minimum.at(first, text, own)
            np.maximum.at(last, text, own)
        for d, at in zip(text.tolist(), own.tolist(), strict=True):
            labels[d].add(notice.label)
            places[d].append((at, notice.label, len(index.words[t])))
            if notice.base:
                base_labels[d].add(notice.label)
    none = n_base == 0
    return {
        "n_words": words.counts,
        "n_base": n_base,
        "first_word": pa.array(first, mask=none),
        "last_word": pa.array(last, mask=none),
        "base_labels": [sorted(base_labels[d]) if d in base_labels else [] for d in range(n)],
        "labels": [sorted(labels[d]) if d in labels else [] for d in range(n)],
        "score": score,
        "places": [
            [{"label": name, "start_word": at, "n_words": k} for at, name, k in sorted(places.get(d, ()))]
            for d in range(n)
        ],
    }


def document_frequency(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> tuple[dict[str, int], int]:
    """In how many documents each word of a fixed vocabulary stands, and the number of documents."""
    hashes = np.array([_plain_words(pa.array([w]))[1][0] for w in vocabulary], np.uint64)
    order = np.argsort(hashes)
    ordered = hashes[order]

    def count(batches):
        docs_with, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for piece in scan.pieces(batch, text_col):
                words, found = _plain_words(piece.column(text_col))
                hits = np.flatnonzero(scan.is_in(found, ordered))
                word = order[np.searchsorted(ordered, found[hits])]
                pairs = np.unique(words.text_of[hits] * len(vocabulary) + word)
                docs_with[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                rows += piece.num_rows
        docs_with[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(docs_with))), pa.array(docs_with)], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in counted.collect()}  # a row for each word of the vocabulary
    return {w: found.get(i, 0) for i, w in enumerate(vocabulary)}, found.get(len(vocabulary), 0)


def find_licences(
    docs: DataFrame,
    carry: list[str],
    text_col: str = "text",
    into: str = "licences",
    notices: tuple[Notice, ...] = NAMES + NOTICES,
) -> DataFrame:
    """The columns `carry` and a struct `into` with labels, places and a score, one row per input row.

    The documents are read twice: once to count how rare the licence words are, once to scan. The score is the
    largest share of a notice's rarity found in place: 1 for a complete notice, 0 without any. A null or empty
    text has no words, no labels, null places and score 0. Repeated rows are scanned one by one; an empty table
    gives an empty table.
    """
    vocabulary = sorted({w for n in notices for w in re.split(" ", n.text)})
    index = NoticeIndex(notices, *document_frequency(docs, vocabulary, text_col))
    return scan.measure_texts(docs, text_col, carry, FIELDS, partial(_scan, index=index), into)


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document names a licence, which ones, and how completely."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_licences(docs, ["doc_id"])
    joined = [F.array_join(F.col("licences")[c], ",").alias(c) for c in ("base_labels", "labels")]
    return found.select(
        "doc_id",
        *(F.col("licences")[c].alias(c) for c in ("n_words", "n_base", "first_word", "last_word")),
        *joined,
        F.col("licences")["score"].alias("score"),
    )
