"""Removal of long passages that an earlier document has already, found with compressed full-text indexes.

Every window of WINDOW words has an anchor: the run of ANCHOR words in it with the smallest hash. Equal windows have
equal anchors, so passages can be dealt out by anchor and each shard of the cluster sees all passages that could
match. A shard indexes its distinct passages (an FM-index: the Burrows-Wheeler transform in a wavelet tree) and
streams them against the index by backward search. Each match of WINDOW words or more with a document of smaller id
is an interval to remove. Passages whose anchor stands in one document only never leave it.

An anchor can have more passages than an index holds, as when thousands of documents quote the same paragraph, each in
other surroundings. Their windows are dealt out one by one instead, by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import textscan as scan
from marketlens.llm.graph import store
from marketlens.llm.suffixes import FullTextIndex
from marketlens.session import new_run_folder

WINDOW, ANCHOR = 50, 10
#: Words of one index. A shard of the cluster builds as many as its passages need; an anchor with more is crowded.
INDEX_WORDS = 1_000_000

PASSAGES = "to int, n int, anchors binary, hashes binary, ids binary, texts binary, starts binary, sizes binary"
PLACE = "id long, text_key long, start long, size long"
#: A passage to search: `also` has the other places where the same document says the same.
SEARCHED = f"{PLACE}, anchor long, also array<long>"
SHARED = f"{SEARCHED}, crowded boolean"


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def find_passages(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text, first word, number of words, anchor and hash of each passage: a run of windows that share an anchor."""
    data, bounds = scan.text_bytes(texts)
    words = scan.find_words(data, bounds, scan.SPACED)
    none = np.zeros(0, np.int64)
    if len(words.start) < WINDOW:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    hashes = scan.span_hashes(data, words.start, words.end)
    runs = scan.window_hashes(hashes, ANCHOR)
    # The place breaks ties, so equal windows choose alike.
    bits = np.uint64(int(len(runs)).bit_length())
    place = np.arange(len(runs), dtype=np.uint64)
    least = _window_minima((runs >> bits << bits) | place, WINDOW - ANCHOR + 1)
    start = np.flatnonzero(scan.window_starts(words, WINDOW))
    if not len(start):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1))
    begin = start[new]
    end = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] + WINDOW
    text = words.text_of[begin]
    return text, begin - words.first[text], end - begin, runs[anchor[new]], scan.run_hashes(hashes, begin, end)


def _deal_passages(docs: DataFrame, tasks: int) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in scan.pieces(batch, "text", 4 << 20):
                text, start, size, anchor, hashes = find_passages(piece.column("text"))
                ids, keys = piece.column("id").to_numpy(), piece.column("text_key").to_numpy()
                order = np.argsort(anchor)
                text, start, size, anchor, hashes = (x[order] for x in (text, start, size, anchor, hashes))
                edges = np.searchsorted(anchor, [(t << 64) // tasks for t in range(tasks)])
                columns = (np.diff(anchor, prepend=np.uint64(0)), hashes, ids[text], keys[text], start, size)
                rows = []
                for task, (a, b) in enumerate(zip(edges, [*edges[1:], len(anchor)], strict=True)):
                    if a < b:
                        part = [c[a:b].copy() for c in columns]
                        part[0][0] = anchor[a]
                        rows.append((task, b - a, *map(scan.pack_numbers, part)))
                if rows:
                    kinds = [pa.int32()] * 2 + [pa.binary()] * 6
                    parts = zip(zip(*rows, strict=True), kinds, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in parts], [f.split()[0] for f in PASSAGES.split(", ")]
                    )

    return docs.mapInArrow(deal, PASSAGES).repartitionById(tasks, "to")


def _compare_anchors(batches: Iterator[pa.RecordBatch], index_words: int) -> Iterator[pa.RecordBatch]:
    """Of the passages whose anchor stands in several documents, the first of each wording, and the later copies."""
    kinds = {"anchors": np.uint64, "hashes": np.uint64} | dict.fromkeys(("ids", "texts", "starts", "sizes"), np.int64)
    parts = [
        [scan.unpack_numbers(row[c], row["n"], kind) for c, kind in kinds.items()]
        for batch in batches
        for row in batch.to_pylist()
    ]
    if not parts:
        return
    parts = [(np.cumsum(steps), *rest) for steps, *rest in parts]
    anchor, hashes, ids, texts, start, size = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((start, texts, ids, hashes, anchor))
    anchor, hashes, ids, texts, start, size = (x[order] for x in (anchor, hashes, ids, texts, start, size))
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_wording = new_anchor | np.append(True, hashes[1:] != hashes[:-1])
    new_text = new_wording | np.append(True, (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]))
    first = np.maximum.accumulate(np.where(new_wording, np.arange(len(ids)), 0))
    group = np.flatnonzero(new_anchor)
    several = np.minimum.reduceat(ids, group) < np.maximum.reduceat(ids, group)
    wordings = np.add.reduceat(new_wording.astype(np.int64), group)
    copy = ids[first] < ids
    search = np.repeat(several & (wordings > 1), np.diff(np.append(group, len(ids)))) & new_text & ~copy
    crowded = np.repeat(np.add.reduceat(size * search, group) > index_words, np.diff(np.append(group, len(ids))))
    out = np.flatnonzero(search | copy)
    after = np.append(np.flatnonzero(new_text), len(ids))
    after = after[np.searchsorted(after, out, side="right")]
    also = [
        start[i + 1 : j].tolist() if searched and j > i + 1 else None
        for i, j, searched in zip(out, after, search[out], strict=True)
    ]
    columns = [ids[out], texts[out], start[out], size[out], pa.array(anchor[out].view(np.int64), mask=copy[out])]
    yield pa.RecordBatch.from_arrays(
        [*map(pa.array, columns), pa.array(also, pa.list_(pa.int64())), pa.array(crowded[out])],
        ["id", "text_key", "start", "size", "anchor", "also", "crowded"],
    )


def repeated_intervals(
    words: np.ndarray, first: np.ndarray, size: np.ndarray, owner: np.ndarray, window: int = WINDOW
) -> list[tuple[int, int, int]]:
    """Passage, start and length of all matches of `window` words or more with a passage of a smaller owner.

    words has the word hashes of all passages, passage p from first[p] on.
    """
    _, symbols = np.unique(words, return_inverse=True)
    passage = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(words)) + passage  # a 0 ends each passage
    text = np.zeros(len(words) + len(size), np.int64)
    text[place] = symbols + 1
    first = first + np.arange(len(size))
    index = FullTextIndex(text, window)
    owner_at = np.repeat(owner, size + 1)[index.order]
    covered = np.zeros(len(text) + 1, np.int64)
    start = np.zeros(len(size), np.int64)
    while len(busy := np.flatnonzero(start + window <= size)):
        low, high = np.zeros(len(busy), np.int64), np.full(len(busy), len(text))
        asked, begin = busy, first[busy] + start[busy]
        for back in range(window - 1, -1, -1):
            low, high = index.extend(text[begin + back], low, high)
            alone = high - low == 1  # nothing else has the words from here on: no window with them can match
            start[asked[alone]] += back + 1
            asked, begin, low, high = (x[~alone] for x in (asked, begin, low, high))
            if not len(asked):
                break
        if len(asked):
            ranges, which = np.unique(low, return_inverse=True)
            ends = high[np.unique(low, return_index=True)[1]]
            pairs = np.column_stack([ranges, ends]).reshape(-1)
            least = np.minimum.reduceat(np.append(owner_at, owner_at[-1]), pairs)[::2][which]
            hit = begin[least < owner[asked]]
            covered[hit] += 1
            covered[hit + window] -= 1
            start[asked] += 1
    inside = np.cumsum(covered[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))).reshape(-1, 2)
    owners = np.searchsorted(first, edges[:, 0], side="right") - 1
    return [(int(p), int(a - first[p]), int(b - a)) for p, (a, b) in zip(owners, edges, strict=True)]


def _search_shard(batches: Iterator[pa.RecordBatch], index_words: int) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).sort_by("anchor").combine_chunks()
    anchor, size = table["anchor"].to_numpy(), table["size"].to_numpy()
    owner, start = table["id"].to_numpy(), table["start"].to_numpy()
    begin = 0
    while begin < len(anchor):
        # Whole anchors only, as many as fit into an index.
        end = begin + int(np.searchsorted(np.cumsum(size[begin:]), index_words, side="right"))
        if end < len(anchor):
            end = int(np.searchsorted(anchor, anchor[end]))
        if end == begin:  # repeated rows can still make one anchor larger
            end = int(np.searchsorted(anchor, anchor[begin], side="right"))
        data, bounds = scan.text_bytes(table["passage"].slice(begin, end - begin))
        words = scan.find_words(data, bounds, scan.SPACED)
        hashes = scan.span_hashes(data, words.start, words.end)
        found = repeated_intervals(hashes, words.first[:-1], words.counts, owner[begin:end])
        if found:
            passage, at, length = np.array(found).T
            passage += begin
            also = table["also"].take(pa.array(passage)).to_pylist()
            again = np.repeat(np.arange(len(passage)), [len(more or ()) for more in also])
            starts = np.append(start[passage], np.array([s for more in also for s in more or ()], np.int64))
            which = np.append(np.arange(len(passage)), again)
            passage, at, length = passage[which], at[which], length[which]
            columns = [owner[passage], table["text_key"].to_numpy()[passage], starts + at, length]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text_key", "start", "size"])
        begin = end


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in scan.pieces(batch, "text"):
            data, bounds = scan.text_bytes(piece.column("text"))
            words = scan.find_words(data, bounds, scan.SPACED)
            wanted = piece.column("wanted")
            text = np.repeat(np.arange(piece.num_rows), wanted.value_lengths().to_numpy())
            *places, also = wanted.flatten().flatten()
            start, size = (c.to_numpy() for c in places[:2])
            at = words.first[text] + start
            raw = data.tobytes()
            spans = zip(words.start[at].tolist(), words.end[at + size - 1].tolist(), strict=True)
            cut = pa.array([raw[a:b] for a, b in spans], pa.binary()).cast(pa.string())
            ids, keys = (piece.column(c).take(pa.array(text)) for c in ("id", "text_key"))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, *places, also, cut],
                ["id", "text_key", "start", "size", "anchor", "also", "passage"],
            )


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of every window of the passages."""
    for batch in batches:
        for piece in scan.pieces(batch, "passage"):
            data, bounds = scan.text_bytes(piece.column("passage"))
            words = scan.find_words(data, bounds, scan.SPACED)
            hashes = scan.window_hashes(scan.span_hashes(data, words.start, words.end), WINDOW)
            at = np.flatnonzero(scan.window_starts(words, WINDOW))
            passage = words.text_of[at]
            start = piece.column("start").to_numpy()[passage] + at - words.first[passage]
            ids, keys = (piece.column(c).take(pa.array(passage)) for c in ("id", "text_key"))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, pa.array(start), pa.array(hashes[at].view(np.int64))], ["id", "text_key", "start", "window"]
            )


def repeated_passages(docs: DataFrame, folder: str, index_words: int = INDEX_WORDS) -> DataFrame:
    """Columns id, text_key, start and size (in words) of all that a document repeats from one with a smaller id.

    docs has the columns id, text and text_key, a hash that tells apart texts of the same id.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where("id is not null and text is not null")
    compare = partial(_compare_anchors, index_words=index_words)
    shared = store(_deal_passages(docs, tasks).mapInArrow(compare, SHARED), f"{folder}/shared")

    def cut(places: DataFrame) -> DataFrame:
        wanted = places.groupBy("id", "text_key").agg(
            F.collect_list(F.struct("start", "size", "anchor", "also")).alias("wanted")
        )
        return docs.join(wanted, ["id", "text_key"]).mapInArrow(_cut_passages, f"{SEARCHED}, passage string")

    search = partial(_search_shard, index_words=index_words)
    found = cut(shared.where("anchor is not null and not crowded")).repartition(tasks, "anchor").mapInArrow(search, PLACE)
    found = shared.where("anchor is null").select("id", "text_key", "start", "size").union(found)
    crowded = shared.where("anchor is not null and crowded")
    if crowded.isEmpty():
        return found
    starts = F.explode(F.concat(F.array("start"), F.coalesce("also", F.array().cast("array<long>"))))
    crowded = crowded.withColumn("start", starts).withColumn("also", F.lit(None).cast("array<long>"))
    windows = cut(crowded).mapInArrow(_hash_windows, "id long, text_key long, start long, window long")
    windows = store(windows, f"{folder}/windows")
    least = windows.groupBy("window").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    later = windows.join(least, "window").where("id > least")
    return found.union(later.select("id", "text_key", "start", F.lit(WINDOW).cast("long").alias("size")))


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    into: str = "kept",
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Columns id_col, n_words, n_removed and `into`: the words that stay, joined by one space.

    A word goes if a run of 50 words around it also stands in a document with a smaller id, judged on the input. Ids
    are whole numbers. Rows without an id stay whole and take nothing from others, as do rows that share an id among
    themselves; null and blank texts keep no words; an empty table gives an empty table. Intermediate tables go
    below spark.checkpoint.dir.
    """
    folder = new_run_folder(docs.sparkSession, "repeated-passages")
    docs = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{text_col}`").alias("text"),
        F.xxhash64(F.col(f"`{text_col}`")).alias("text_key"),
    )
    places = repeated_passages(docs, folder, index_words).groupBy("id", "text_key")
    drop = store(places.agg(F.collect_list(F.struct("start", "size")).alias("drop")), f"{folder}/drop")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in scan.pieces(batch, "text"):
                kept, n_words, n_removed = [], [], []
                for text, places in zip(piece.column("text"), piece.column("drop"), strict=True):
                    words = (text.as_py() or "").encode().split()
                    stay = np.ones(len(words), bool)
                    for place in places.as_py() or ():
                        stay[place["start"] : place["start"] + place["size"]] = False
                    kept.append(b" ".join(words if stay.all() else [words[i] for i in np.flatnonzero(stay)]).decode())
                    n_words.append(len(words))
                    n_removed.append(len(words) - int(stay.sum()))
                counts = (pa.array(n, pa.int64()) for n in (n_words, n_removed))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), *counts, pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"]
                )

    joined = docs.join(drop, ["id", "text_key"], "left").select("id", "text", "drop")
    cleaned = joined.mapInArrow(clean, "id long, n_words long, n_removed long, kept string")
    return cleaned.toDF(id_col, "n_words", "n_removed", into)


def substring_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = drop_repeated_passages(docs)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
