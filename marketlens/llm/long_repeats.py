"""Removal of long byte strings that stand anywhere else too, found with suffix arrays.

Every string of WINDOW bytes (a window) has an anchor: the GRAM bytes in it with the smallest hash. Equal windows have
equal anchors, so the windows are dealt out by anchor, in passages: runs of windows that share one. Passages whose anchor
stands nowhere else stay where they are. The others meet in a task that sorts their windows, as a suffix array does, and
those with an equal neighbour in the order are repeated.

The order is built blockwise with a difference cover. Of every PERIOD places, COVER has a few such that any two places
reach a pair of covered ones in the same few steps. The suffixes at covered places are ranked first. Then one bucket
of suffixes after the other is sorted by its first bytes, and whatever is still tied is settled by those ranks, so
nothing longer than a few words is ever compared.

Of passages alike in every byte two take part; each further copy repeats them by definition. An anchor can have more
text than a task should hold, as when very many documents quote one sentence, each in other surroundings. Its windows
are dealt out one by one, by a hash of all their bytes.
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
from marketlens.session import new_run_folder

WINDOW, GRAM = 400, 64
#: Any difference of two places modulo PERIOD is one of two places in COVER.
PERIOD, COVER = 16, (0, 1, 2, 5, 8)
#: Text sorted at once, and the most that one anchor may have; suffixes in a bucket.
SORTED_BYTES, CROWDED_BYTES, BUCKET = 2_000_000, 8_000_000, 1 << 18
#: Longer texts are cut into overlapping slices on the way.
SLICE_BYTES = 4_000_000


def _extremes(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[: len(values) - rest], values[rest:])


def find_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The passages of several texts: text, first window, number of windows, anchor, a hash of their bytes, and
    whether the anchor stands in them more than once, so that they may repeat themselves."""
    grams = WINDOW - GRAM + 1
    enough = np.flatnonzero(np.diff(bounds) >= WINDOW)
    if not len(enough):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    place = np.arange(len(data) - GRAM + 1)
    hashes = scan.span_hashes(data, place, place + GRAM)
    least = _extremes(hashes, grams, np.minimum)
    change = np.zeros(len(least) + 1, np.int8)
    change[bounds[enough]] += 1
    change[bounds[enough + 1] - WINDOW + 1] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    new, last = inside.copy(), inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    last[:-1] &= new[1:] | ~inside[1:]
    begin, end = np.flatnonzero(new), np.flatnonzero(last) + 1
    anchor = least[begin]
    # A gram is an anchor where it is as small as the greatest minimum of the windows around it.
    edge = np.zeros(grams - 1, np.uint64)
    chosen = np.flatnonzero(_extremes(np.concatenate([edge, least, edge]), grams, np.maximum) == hashes)
    kinds, kind = np.unique(hashes[chosen], return_inverse=True)
    places = np.sort(kind * len(data) + chosen)
    mine = np.searchsorted(kinds, anchor) * len(data)
    again = np.searchsorted(places, mine + end + grams - 1) - np.searchsorted(places, mine + begin) > 1
    text = np.searchsorted(bounds, begin, side="right") - 1
    return text, begin - bounds[text], end - begin, anchor, scan.span_hashes(data, begin, end + WINDOW - 1), again


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Rank of each item by several whole-number keys; equal items share the place of their first."""
    bits = [max(1, int(k.max(initial=0)).bit_length()) for k in keys]
    if sum(bits) <= 63:
        packed = keys[0].astype(np.int64)
        for key, width in zip(keys[1:], bits[1:], strict=True):
            packed = (packed << width) | key
        order = np.argsort(packed)
        new = np.diff(packed[order], prepend=-1) != 0
    else:
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        for key in keys:
            new |= np.diff(key[order], prepend=-1) != 0
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return rank


def _steps_to_cover() -> np.ndarray:
    """For two places modulo PERIOD, the steps after which both are covered."""
    covered = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    a, b, step = np.ogrid[:PERIOD, :PERIOD, :PERIOD]
    return np.argmax(covered[a + step] & covered[b + step], axis=2)


def repeated_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each window of `data`, given by its start, equals another of them."""
    padded = np.concatenate([data, np.zeros(2 * WINDOW + 8, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(eights)
    ordered = eights[order]
    word = np.empty(len(eights), np.int64)  # ranks of the eight bytes from each place on
    word[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    del eights, order, ordered

    # Ranks of covered suffixes by their first 16, 48, 144 and at last WINDOW - PERIOD bytes.
    place = np.arange(len(data) + WINDOW)
    sample = place[np.isin(place % PERIOD, COVER)]
    rank = np.zeros(len(padded) + WINDOW, np.int64)
    rank[sample] = _ranks(word[sample], word[sample + 8])
    reach = PERIOD
    while reach < WINDOW - PERIOD:
        upto = min(3 * reach, WINDOW - PERIOD)
        rank[sample] = _ranks(rank[sample], rank[sample + min(reach, upto - reach)], rank[sample + upto - reach])
        reach = upto
    steps = _steps_to_cover()

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sign of the order of windows that agree in their first PERIOD bytes."""
        step = steps[a % PERIOD, b % PERIOD]
        sign = np.sign(rank[a + step] - rank[b + step])
        for more in (WINDOW - PERIOD, WINDOW - PERIOD + 8):
            tied = np.flatnonzero(sign == 0)
            sign[tied] = np.sign(word[a[tied] + more] - word[b[tied] + more])
        return sign

    repeated = np.zeros(len(starts), bool)
    shift = max(0, int(len(padded) // (len(starts) // BUCKET + 1)).bit_length())
    bucket = (word[starts] >> shift).astype(np.int16)
    by_bucket = np.argsort(bucket, kind="stable")
    for which in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1):
        suffix = starts[which]
        head = _ranks(word[suffix], word[suffix + 8])
        order = np.argsort(head)
        head = head[order]
        first = np.flatnonzero(np.diff(head, prepend=-1))
        size = np.repeat(np.diff(np.append(first, len(head))), np.diff(np.append(first, len(head))))
        tied = size > 1
        which, size, within = which[order][tied], size[tied], (np.arange(len(head)) - head)[tied]
        suffix = starts[which]
        for low, high in _network(size, within):
            swap = compare(suffix[low], suffix[high]) > 0
            low, high = low[swap], high[swap]
            suffix[low], suffix[high] = suffix[high], suffix[low]
            which[low], which[high] = which[high], which[low]
        after = np.flatnonzero(within[1:] > 0) + 1
        after = after[compare(suffix[after - 1], suffix[after]) == 0]
        repeated[which[after]] = repeated[which[after - 1]] = True
    return repeated


def _network(size: np.ndarray, within: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of items to compare so that every group gets sorted: Batcher's odd-even merge sort, all groups at once.

    size is that of each item's group, within its place there.
    """
    merged = 1
    while True:
        large = np.flatnonzero(size > merged)
        if not len(large):
            return
        at, room = within[large], size[large]
        step = merged
        while step:
            offset = step % merged
            low = (at >= offset) & ((at - offset) % (2 * step) < step) & (at + step < room)
            low &= at // (2 * merged) == (at + step) // (2 * merged)
            yield large[low], large[low] + step
            step //= 2
        merged *= 2


PLACE = "id long, text_key long, start long, size long"
FOUND = f"{PLACE}, anchor long, bytes_key long, again boolean"


def _batch(columns: list, names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in names.split(", ")])


def _list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in scan.pieces(batch, "text"):
            data, bounds = scan.text_bytes(piece.column("text"))
            ids, keys = piece.column("id").to_numpy(), piece.column("text_key").to_numpy()
            for cut in range(0, max(1, len(data)), SLICE_BYTES if piece.num_rows == 1 else max(1, len(data))):
                part = data[cut : cut + SLICE_BYTES + WINDOW - 1] if piece.num_rows == 1 else data
                edges = np.array([0, len(part)]) if piece.num_rows == 1 else bounds
                text, start, size, anchor, key, again = find_passages(part, edges)
                yield _batch(
                    [ids[text], keys[text], start + cut, size, anchor.view(np.int64), key.view(np.int64), again], FOUND
                )


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted passages of each text."""
    for batch in batches:
        for piece in scan.pieces(batch, "text"):
            data, bounds = scan.text_bytes(piece.column("text"))
            raw, wanted = data.tobytes(), piece.column("wanted")
            text = np.repeat(np.arange(piece.num_rows), wanted.value_lengths().to_numpy())
            start, size, anchor = wanted.flatten().flatten()
            begin = bounds[text] + start.to_numpy()
            spans = zip(begin.tolist(), (begin + size.to_numpy() + WINDOW - 1).tolist(), strict=True)
            ids, keys = (piece.column(c).take(pa.array(text)) for c in ("id", "text_key"))
            cut = pa.array([raw[a:b] for a, b in spans], pa.binary())
            yield _batch([ids, keys, start, size, anchor, cut], f"{PLACE}, anchor long, passage binary")


def _sort_passages(batches: Iterator[pa.RecordBatch], sorted_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of passages that come in order of their anchors."""
    held: list[pa.RecordBatch] = []
    n_bytes = 0

    def settle(table: pa.Table) -> pa.RecordBatch:
        passages, size = table["passage"].combine_chunks(), table["size"].to_numpy()
        length = size + WINDOW - 1
        first = np.cumsum(length) - length
        data = np.frombuffer(b"".join(passages.to_pylist()), np.uint8)
        owner = np.repeat(np.arange(len(size)), size)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        hit = np.flatnonzero(repeated_windows(data, first[owner] + within))
        # Runs of repeated windows.
        new = np.append(True, (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])) if len(hit) else hit.astype(bool)
        begin = hit[new]
        run = np.diff(np.append(np.flatnonzero(new), len(hit)))
        of = owner[begin]
        return _batch(
            [table["id"].to_numpy()[of], table["text_key"].to_numpy()[of], table["start"].to_numpy()[of] + within[begin], run],
            PLACE,
        )

    last = None
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        sizes = np.cumsum(batch.column("size").to_numpy() + WINDOW - 1)
        edges = np.flatnonzero(np.append(len(anchors) > 0 and anchors[0] != last, np.diff(anchors) != 0))
        begin = 0
        for edge in edges.tolist():  # an anchor's passages stay together
            upto = n_bytes + int(sizes[edge - 1] if edge else 0) - int(sizes[begin - 1] if begin else 0)
            if upto >= sorted_bytes:
                yield settle(pa.Table.from_batches([*held, batch.slice(begin, edge - begin)]))
                held, n_bytes, begin = [], 0, edge
        held.append(batch.slice(begin))
        n_bytes += int(sizes[-1] if len(sizes) else 0) - int(sizes[begin - 1] if begin else 0)
        last = anchors[-1] if len(anchors) else last
    if n_bytes:
        yield settle(pa.Table.from_batches(held))


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of every single window of the passages."""
    for batch in batches:
        for id_, key, start, size, passage in zip(
            *(batch.column(c).to_pylist() for c in ("id", "text_key", "start", "size", "passage")), strict=True
        ):
            at = np.arange(size)
            hashes = scan.span_hashes(np.frombuffer(passage, np.uint8), at, at + WINDOW)
            yield _batch([np.full(size, id_), np.full(size, key), start + at, hashes.view(np.int64)], WINDOWS)


WINDOWS = "id long, text_key long, start long, window long"


def repeated_places(
    docs: DataFrame, folder: str, sorted_bytes: int = SORTED_BYTES, crowded_bytes: int = CROWDED_BYTES
) -> DataFrame:
    """Columns id, text_key, start and size: runs of windows that stand elsewhere too, by their first bytes."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where("text is not null")
    passages = store(docs.mapInArrow(_list_passages, FOUND), f"{folder}/passages")
    place = F.struct("id", "text_key", "start", "size")
    alike = passages.groupBy("anchor", "bytes_key").agg(
        F.count("*").alias("n"), F.min(place).alias("one"), F.max(place).alias("other"), F.max("again").alias("again")
    )
    alike = store(alike, f"{folder}/alike")
    text = F.sum((F.col("one.size") + WINDOW - 1) * F.least("n", F.lit(2)))
    anchors = alike.groupBy("anchor").agg(F.sum("n").alias("all"), F.max("again").alias("any"), text.alias("bytes"))
    anchors = anchors.where("all > 1 or any").select("anchor", (F.col("bytes") > crowded_bytes).alias("crowded"))
    two = F.when(F.col("n") > 1, F.array("one", "other")).otherwise(F.array("one"))
    sent = alike.join(anchors, "anchor").select("anchor", "crowded", F.explode(two).alias("p"))
    sent = sent.groupBy("p.id", "p.text_key", "crowded").agg(F.collect_list(F.struct("p.start", "p.size", "anchor")).alias("wanted"))
    sent = store(sent, f"{folder}/sent")

    def cut(crowded: bool) -> DataFrame:
        wanted = sent.where(F.col("crowded") == crowded).drop("crowded")
        return docs.join(wanted, ["id", "text_key"]).mapInArrow(_cut_passages, f"{PLACE}, anchor long, passage binary")

    in_order = cut(False).repartition(tasks, "anchor").sortWithinPartitions("anchor")
    found = in_order.mapInArrow(partial(_sort_passages, sorted_bytes=sorted_bytes), PLACE)
    many = alike.where("n > 2").select("anchor", "bytes_key", "one", "other")
    copies = passages.join(many, ["anchor", "bytes_key"]).where(~place.isin(F.col("one"), F.col("other")))
    found = found.unionByName(copies.select("id", "text_key", "start", "size"))
    if sent.where("crowded").isEmpty():
        return found
    windows = store(cut(True).mapInArrow(_hash_windows, WINDOWS), f"{folder}/windows")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    return found.unionByName(windows.join(again, "window").select("id", "text_key", "start", F.lit(1).cast("long").alias("size")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in scan.pieces(batch, "text"):
            data, bounds = scan.text_bytes(piece.column("text"))
            places = piece.column("places")
            text = np.repeat(np.arange(piece.num_rows), places.fill_null([]).value_lengths().to_numpy())
            start, size = (c.to_numpy() for c in places.flatten().flatten()) if len(text) else (text, text)
            begin = bounds[text] + start
            change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + size + WINDOW - 1, minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            new = gone.copy()
            new[1:] &= ~gone[:-1]
            new[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
            stay = scan.per_text(~gone, bounds)
            kept, ends = data[~gone].tobytes(), np.cumsum(stay)
            texts = [kept[b - n : b] for b, n in zip(ends.tolist(), stay.tolist(), strict=True)]
            sizes = np.diff(bounds)
            yield _batch([piece.column("id"), sizes, sizes - stay, scan.per_text(new, bounds), pa.array(texts, pa.binary())], KEPT)


KEPT = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


def drop_long_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    into: str = "kept",
    sorted_bytes: int = SORTED_BYTES,
    crowded_bytes: int = CROWDED_BYTES,
) -> DataFrame:
    """Columns id_col, n_bytes, n_removed, n_spans and `into`: the UTF-8 bytes that stay, and how many runs went.

    A byte goes if 400 bytes around it also start anywhere else, in another document or the same one, judged on the
    input; that leaves none of several copies. Ids are whole numbers. Every row is a document of its own, also where
    it repeats another row or has no id. A null text is an empty one; an empty table gives an empty table.
    Intermediate tables go below spark.checkpoint.dir.
    """
    folder = new_run_folder(docs.sparkSession, "long-repeats")
    id_, text = F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")
    docs = docs.select(
        id_.alias("shown"), F.coalesce(id_, F.lit(0)).alias("id"), text.alias("text"), F.xxhash64(id_, text).alias("text_key")
    )
    places = repeated_places(docs, folder, sorted_bytes, crowded_bytes)
    places = places.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    joined = docs.join(store(places, f"{folder}/places"), ["id", "text_key"], "left")
    joined = joined.select(F.col("shown").alias("id"), "text", "places")
    return joined.mapInArrow(_remove, KEPT).toDF(id_col, "n_bytes", "n_removed", "n_spans", into)


def long_repeats_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document stand elsewhere too, with a digest of the others."""
    found = drop_long_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
