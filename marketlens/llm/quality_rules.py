"""Quality rules on repetition: how much of a text stands inside repeated word sequences and lines.

Rolling hashes of several n-gram lengths are taken over all words of a batch at once. An n-gram that the same
text has had before marks its characters, and a text with too many marked characters is rejected. The limits
are those published with the Gopher rules: the longer the repeated sequence, the less of it is allowed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import textscan as scan

#: Largest share of a text's characters inside repeated n-grams, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.20
#: Largest number of markup and currency signs per word.
SYMBOL_LIMIT = 0.5
MIN_WORDS = 50
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

FIELDS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    + [T.StructField("repeated_share", T.DoubleType()), T.StructField("dup_line_share", T.DoubleType())]
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return scan.is_in(keys, twice)


def _in_repeated_windows(
    words: scan.Words, hashes: np.ndarray, salt: np.ndarray, n: int, first_too: bool = False
) -> np.ndarray:
    """Which words stand in a window of n words that its text has had before (first_too: or has again later)."""
    inside = np.flatnonzero(scan.window_starts(words, n))
    keys = scan.window_hashes(hashes, n)[inside] + salt[inside]
    twice = np.flatnonzero(_repeated(keys))
    if not first_too:
        again = np.ones(len(twice), bool)
        again[np.unique(keys[twice], return_index=True)[1]] = False
        twice = twice[again]
    hit = inside[twice]
    if not len(hit):
        return np.zeros(len(hashes), bool)
    size = len(hashes) + 1
    depth = np.bincount(hit, minlength=size) - np.bincount(hit + n, minlength=size)
    return np.cumsum(depth[:-1]) > 0


def repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures in FIELDS for each text."""
    data, bounds = scan.text_bytes(texts)
    words = scan.find_words(data, bounds, scan.SPACED)
    n_words = words.counts
    points = np.zeros(len(data) + 1, np.int64)  # code points before each byte
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[words.end] - points[words.start]
    word_chars = scan.per_text(chars, words.first)
    hashes = scan.span_hashes(data, words.start, words.end)
    salt = scan.mix(np.arange(1, len(n_words) + 1, dtype=np.uint64))
    word_salt = np.repeat(salt, n_words)
    n_repeat = scan.per_text(_in_repeated_windows(words, hashes, word_salt, 3, first_too=True), words.first)

    some = np.maximum(word_chars, 1)
    excess = np.zeros(len(n_words), bool)
    share = np.zeros(len(n_words))
    for n, limit in NGRAM_LIMITS.items():
        covered = scan.per_text(chars * _in_repeated_windows(words, hashes, word_salt, n), words.first) / some
        excess |= covered > limit
        share = np.maximum(share, covered)

    # Lines: cut at \n and between texts; only those with a word count.
    filled = bounds[:-1][np.diff(bounds) > 0]
    line_start = np.union1d(filled, np.flatnonzero(data == 0x0A) + 1)
    text_of = np.searchsorted(bounds, line_start, side="right") - 1
    within = (line_start < len(data)) & (line_start >= bounds[np.minimum(text_of, len(n_words) - 1)])
    line_start, text_of = line_start[within], text_of[within]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - (data[line_end - 1] == 0x0A) if len(line_start) else line_end[:0]
    first_word, after_word = np.searchsorted(words.start, line_start), np.searchsorted(words.start, line_end)
    worded = after_word > first_word
    line_start, line_end, text_of = line_start[worded], line_end[worded], text_of[worded]
    first_word, after_word = first_word[worded], after_word[worded]
    keys = scan.span_hashes(data, line_start, line_end) + salt[text_of]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    so_far = np.append(0, np.cumsum(chars))
    line_chars = so_far[after_word] - so_far[first_word]
    dup_lines = np.bincount(text_of[again], minlength=len(n_words))
    dup_share = np.bincount(text_of[again], line_chars[again], minlength=len(n_words)) / some

    n_symbols = scan.per_text(_SYMBOLS[data], bounds)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    kept = ~(base_failed | excess | (dup_share > LINE_LIMIT) | (n_symbols > SYMBOL_LIMIT * n_words))
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": kept,
        "repeated_share": share,
        "dup_line_share": dup_share,
    }


def measure_repetition(
    docs: DataFrame, carry: list[str], text_col: str = "text", into: str = "repetition"
) -> DataFrame:
    """The columns `carry` and a struct `into` with the measures and the verdict `kept`, one row per input row.

    A null or empty text has no words and is rejected, as is any text under 50 words. Repeated rows are judged
    one by one, an empty table gives an empty table, and a text of any length is measured whole.
    """
    return scan.measure_texts(docs, text_col, carry, FIELDS, repetition, into)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows that pass the rules, with all their columns."""
    into = scan.spare_name(docs, "repetition")
    return measure_repetition(docs, docs.columns, text_col, into).where(F.col(into)["kept"]).drop(into)


def repetition_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return measure_repetition(docs, ["doc_id"]).select("doc_id", "repetition.*")
