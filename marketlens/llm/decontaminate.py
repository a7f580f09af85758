"""Benchmark decontamination with suffix arrays over the training text.

Each piece of a training batch is a shard: its word suffixes are sorted once, and every suffix of every benchmark
item is then found in it by binary search, one more word at a time. The range of suffixes that share a window of
words with an item gives all its occurrences; following the range down to its last match gives the longest
verbatim passage and its location. No document text is shuffled. The benchmark is sent to the tasks in blocks of
bounded size, which are searched one after another.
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

from marketlens.llm import textscan as scan
from marketlens.llm.suffixes import sort_suffixes

WINDOW = 13
#: A document is contaminated if benchmark passages cover at least one in so many of its words.
ONE_IN = 20
#: Text of the training batch sorted as one shard, and text of the benchmark sent as one block.
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 32 << 20

FIELDS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "n_hit", "n_items")]
    + [T.StructField("items", T.ArrayType(T.StringType())), T.StructField("contaminated", T.BooleanType())]
    + [T.StructField(c, T.LongType()) for c in ("longest", "longest_at")]
    + [T.StructField("hits", T.BinaryType())]
)


def _plain_words(texts: pa.Array) -> tuple[scan.Words, np.ndarray]:
    data, bounds = scan.text_bytes(texts)
    data = scan.lower_ascii(data)
    words = scan.find_words(data, bounds, scan.PLAIN)
    return words, scan.span_hashes(data, words.start, words.end)


class Queries:
    """All distinct suffixes of a block of benchmark items that begin a window, those with one window in a row."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words, self.hashes = _plain_words(pa.array(texts, pa.string()))
        counts = words.counts
        length = np.minimum(counts, window)  # an item of fewer words is one window
        per_item = np.where(counts > 0, counts - length + 1, 0)
        item = np.repeat(np.arange(len(counts)), per_item)
        start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        size = length[item]
        keys = scan.mix(size.astype(np.uint64))
        for k in range(window):
            more = k < size
            keys[more] = scan.mix(keys[more] ^ self.hashes[start[more] + k]) + np.uint64(k)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        end = words.first[item + 1]
        suffix = np.unique(scan.run_hashes(self.hashes, start, end), return_index=True)[1]
        suffix = suffix[np.argsort(which[suffix], kind="stable")]
        self.start, self.size = start[suffix], size[suffix]
        self.left = end[suffix] - self.start  # words to the end of the item
        self.window = np.searchsorted(which[suffix], np.arange(len(first)))  # the first suffix with each window
        # The items that hold each distinct window.
        order = np.argsort(which, kind="stable")
        self.item = item[order]
        self.item_first = np.searchsorted(which[order], np.arange(len(first) + 1))
        self.ids = np.array(ids, object)


def _narrow(
    symbols: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Within ranges of suffixes that agree on `depth` items, the part whose next item is the wanted one."""
    edges = []
    for right in (False, True):
        lo, hi = low.copy(), high.copy()
        while len(busy := np.flatnonzero(lo < hi)):
            mid = (lo[busy] + hi[busy]) >> 1
            here = symbols[order[mid] + depth]
            up = here <= wanted[busy] if right else here < wanted[busy]
            lo[busy[up]] = mid[up] + 1
            hi[busy[~up]] = mid[~up]
        edges.append(lo)
    return edges[0], edges[1]


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """first[i], first[i] + 1, ... counts[i] times each, and i for every entry."""
    owner = np.repeat(np.arange(len(first)), counts)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts), owner


def find_passages(
    texts: pa.Array, before: pa.Array | None = None, *, block: Broadcast, one_in: int
) -> dict[str, object]:
    """The measures in FIELDS for each text, added to those found `before` in earlier blocks."""
    queries: Queries = block.value
    words, hashes = _plain_words(texts)
    n_texts, counts = len(texts), words.counts
    # One symbol per word, 0 after each text; 0 is asked for by no query.
    known, symbols_of = np.unique(hashes, return_inverse=True)
    text_of = words.text_of
    place = np.arange(len(hashes)) + text_of  # of each word among the symbols
    deepest = int(queries.left.max(initial=1))
    symbols = np.zeros(len(hashes) + n_texts, np.int64)
    symbols[place] = symbols_of + 1
    order = sort_suffixes(symbols, deepest)
    symbols = np.append(symbols, np.zeros(deepest + 1, np.int64))

    asked = np.searchsorted(known, queries.hashes)
    asked[asked == len(known)] = 0
    asked = np.where(known[asked] == queries.hashes, asked + 1, -1) if len(known) else np.full(len(asked), -1)
    alive = np.arange(len(queries.start))
    low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(order))
    window_low, window_high = np.zeros_like(low), np.zeros_like(low)
    longest, longest_at = np.zeros(n_texts, np.int64), np.full(n_texts, -1)
    text_start = words.first[:-1] + np.arange(n_texts)  # of each text among the symbols
    for depth in range(deepest):
        lo, hi = _narrow(symbols, order, low[alive], high[alive], depth, asked[queries.start[alive] + depth])
        found = lo < hi
        alive = alive[found]
        low[alive], high[alive] = lo[found], hi[found]
        done = queries.size[alive] == depth + 1
        window_low[alive[done]], window_high[alive[done]] = low[alive[done]], high[alive[done]]
        matched = alive[queries.size[alive] <= depth + 1]
        # Suffixes that agree so far have the same range.
        matched = matched[np.sort(np.unique(low[matched], return_index=True)[1])]
        at, _ = _spread(low[matched], high[matched] - low[matched])
        text = np.searchsorted(text_start, order[at], side="right") - 1
        longest[text], longest_at[text] = depth + 1, order[at] - text_start[text]
        alive = alive[queries.left[alive] > depth + 1]
        if not len(alive):
            break

    window_low, window_high = window_low[queries.window], window_high[queries.window]
    at, window = _spread(window_low, window_high - window_low)
    text = np.searchsorted(text_start, order[at], side="right") - 1
    start = order[at] - text  # the word's number in the batch
    edge = np.bincount(start, minlength=len(hashes) + 1) - np.bincount(
        start + queries.size[queries.window[window]], minlength=len(hashes) + 1
    )
    hit = np.cumsum(edge)[: len(hashes)] > 0
    n_windows = max(1, len(queries.window))
    text, window = np.divmod(np.unique(text * n_windows + window), n_windows)
    item, owner = _spread(queries.item_first[window], np.diff(queries.item_first)[window])
    items = [set() for _ in range(n_texts)]
    for t, name in zip(text[owner].tolist(), queries.ids[queries.item[item]].tolist(), strict=True):
        items[t].add(name)
    if before is not None:
        for t, old in enumerate(before.to_pylist()):
            bits = np.unpackbits(np.frombuffer(old["hits"], np.uint8), count=counts[t]).astype(bool)
            hit[words.first[t] : words.first[t + 1]] |= bits
            items[t].update(old["items"])
            if old["longest"] > longest[t]:
                longest[t], longest_at[t] = old["longest"], old["longest_at"]
    n_hit = scan.per_text(hit, words.first)
    return {
        "n_words": counts,
        "n_hit": n_hit,
        "n_items": [len(s) for s in items],
        "items": [sorted(s) for s in items],
        "contaminated": (n_hit > 0) & (one_in * n_hit >= counts),
        "longest": longest,
        "longest_at": pa.array(longest_at, mask=longest == 0),
        "hits": [np.packbits(hit[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)],
    }


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[tuple[list[str], list[str]]]:
    """The items in blocks of at most `limit` bytes of text (or one item), read one partition at a time."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    )
    for name, text in rows.toLocalIterator():
        if texts and size + len(text) > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(text)
        size += len(text)
    yield ids, texts


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    carry: list[str],
    text_col: str = "text",
    into: str = "contamination",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    one_in: int = ONE_IN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The columns `carry` and a struct `into` with what each document shares with the benchmark.

    Words are runs of digits, a-z (after lower-casing) and characters beyond ASCII. A document word is hit if it
    lies in an occurrence of any `window` consecutive words of an item, or of a whole shorter item. The struct
    has the hit words, the items they come from, the longest verbatim match and where it begins.

    Null and empty texts have no words on either side and match nothing; an item without an id counts under the
    empty name, and repeated ids count once. Repeated documents are judged one by one. An empty benchmark
    contaminates nothing, an empty table gives an empty table.
    """
    sc = docs.sparkSession.sparkContext
    found, last = docs, None
    for number, (ids, texts) in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        block = sc.broadcast(Queries(ids, texts, window))
        name = scan.spare_name(docs, f"{into}_{number}")
        measure = partial(find_passages, block=block, one_in=one_in)
        keep = list(dict.fromkeys([*carry, text_col]))
        found = scan.measure_texts(
            found, text_col, keep, FIELDS, measure, name, SHARD_BYTES, also=(last,) if last else ()
        )
        last = name
    return found.select(*(F.col(f"`{c}`") for c in carry), F.col(last).dropFields("hits").alias(into))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that the benchmark doesn't contaminate, with all their columns."""
    into = scan.spare_name(docs, "contamination")
    found = find_contamination(docs, benchmark, docs.columns, text_col, into)
    return found.where(~F.col(into)["contaminated"]).drop(into)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    return found.select(
        "doc_id",
        *(F.col("contamination")[c].alias(c) for c in ("n_words", "n_hit", "n_items")),
        F.sha2(F.array_join(F.col("contamination")["items"], ","), 256).alias("items_sha256"),
        *(F.col("contamination")[c].alias(c) for c in ("contaminated", "longest", "longest_at")),
    )
