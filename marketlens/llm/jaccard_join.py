"""Near duplicates: all documents linked by a Jaccard similarity of their word shingles, as connected groups.

Two similar sets must share tokens among the first of each, in any order common to all. The join looks only at these
prefixes, rarest tokens first, and adapts them: a document whose prefix meets many others takes a longer one, and a
pair must then share correspondingly more tokens of it before the sets themselves are compared. As a pair must share
several tokens, each document can do without its most frequent ones when it looks for partners, so documents that have
only a passage in common never meet.

Documents with equal sets are one node. Where a token stands in many sets, its nodes are first compared with a single
leader, the smallest of these sets. Two nodes that are both similar to it are connected. Any others can be similar only
if they share tokens that the leader lacks: what they share with it is too little for their sizes, which are no smaller
than its own. So they are joined once more, on prefixes of what they have beside the leader. Where many still meet, as
in a family of copies that each differ from one original in other places, the most central node leads them next. A group
of thousands of copies thus costs a few comparisons per copy, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import textscan as scan
from marketlens.llm.graph import components, store
from marketlens.session import new_run_folder

SHINGLE_WORDS = 5
#: Similarity as a fraction: 3/4.
OVER, UNDER = 3, 4
#: A prefix is made longer by one token in so many of the set, or by twice as many.
LONGER_BY = 10
#: Up to so many nodes with a token are compared with each other at once, more by way of a leader.
SMALL_GROUP = 16
#: How often nodes that are apart from their leader get a more central one before they are compared with each other.
CENTRAL_ROUNDS = 2
#: Shingle hashes have 52 bits, which leaves 12 for the number of a text among those in work.
TOKEN_BITS, MAX_TEXTS, SET_BYTES = 52, 4096, 1 << 20
#: Counters of the frequency sketch, whatever the size of the corpus.
SLOTS, CHUNKS = 1 << 20, 64


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text's set in rising order, their bounds, and a key that equal sets share (0: no words)."""
    data, bounds = scan.text_bytes(texts)
    data = scan.lower_ascii(data)
    words = scan.find_words(data, bounds, scan.SPACED)
    hashes = scan.span_hashes(data, words.start, words.end)
    inside = scan.window_starts(words, SHINGLE_WORDS)
    found, owner = [scan.window_hashes(hashes, SHINGLE_WORDS)[inside]], [words.text_of[: len(inside)][inside]]
    for n in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
        short = np.flatnonzero(words.counts == n)
        found.append(scan.window_hashes(hashes, n)[words.first[short]] + np.uint64(n) if len(short) else hashes[:0])
        owner.append(short)
    keys = np.concatenate(found) >> np.uint64(64 - TOKEN_BITS)
    keys = np.unique(keys | np.concatenate(owner).astype(np.uint64) << np.uint64(TOKEN_BITS))
    first = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(TOKEN_BITS))
    first = np.append(first, len(keys))
    tokens = keys & np.uint64((1 << TOKEN_BITS) - 1)
    sums = np.append(np.uint64(0), np.cumsum(scan.mix(tokens + np.uint64(1))))
    sizes = np.diff(first)
    node = scan.mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
    return tokens, first, np.where(sizes > 0, node, 0)


def _each_piece(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from scan.pieces(batch, column, SET_BYTES, MAX_TEXTS)


def slot_counts(df: DataFrame, slots_of: Callable[[pa.RecordBatch], np.ndarray], column: str) -> np.ndarray:
    """How many items of the whole table fall into each of SLOTS counters; only the counters reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for piece in _each_piece(batches, column) if column == "text" else batches:
            total += np.bincount(slots_of(piece), minlength=SLOTS)
        packed = [scan.pack_numbers(part) for part in total.reshape(CHUNKS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array(packed)], ["chunk", "n"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(scan.unpack_numbers(p, SLOTS // CHUNKS, np.int64) for p in parts["n"].to_pylist())
        return pa.table({"chunk": parts["chunk"][:1], "n": pa.array([scan.pack_numbers(total)])})

    schema = "chunk int, n binary"
    rows = df.select(column).mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    counts = np.zeros((CHUNKS, SLOTS // CHUNKS), np.int64)
    for row in rows:
        counts[row["chunk"]] = scan.unpack_numbers(row["n"], SLOTS // CHUNKS, np.int64)
    return counts.reshape(-1)


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(SLOTS - 1)).astype(np.int64)


def _least_overlap(sizes: np.ndarray) -> np.ndarray:
    """Tokens that a set must share at least with any similar one; also the size of the smallest similar set."""
    return (OVER * sizes + UNDER - 1) // UNDER


def _base_matches(sizes: np.ndarray) -> np.ndarray:
    """Prefix tokens that a set of this size must share at least."""
    return np.maximum(1, sizes // LONGER_BY)


def _spared(sizes: np.ndarray) -> np.ndarray:
    """How many prefix tokens a set can do without: one less than what its smallest partner may ask for."""
    return _base_matches(_least_overlap(sizes)) - 1


def _token_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each slot: 0 for ordinary ones, else about log2 of how many more documents it has than the average."""
    counts = slot_counts(docs, lambda piece: _slots(shingle_sets(piece.column("text"))[0]), "text")
    excess = counts - counts.mean()
    return np.where(excess > 8 + 6 * np.sqrt(counts.mean()), 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def _prefixes(
    tokens: np.ndarray, first: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of every text's adapted prefix, the text of each, and the matches that each text asks for."""
    sizes = np.diff(first)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    rank = ranks[_slots(tokens)]
    order = np.lexsort((tokens, rank, text_of))
    tokens, rank = tokens[order], rank[order]
    meets = np.append(0, np.cumsum(np.where(rank > 0, 2.0**rank, 1.0)))
    least = _least_overlap(sizes)
    best, chosen, length = np.full(len(sizes), np.inf), np.ones(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for times in (1, 2):
        matches = times * _base_matches(sizes)
        upto = sizes - least + matches
        able = (matches <= least) & (sizes > 0)
        upto = np.where(able, upto, 0)
        # Tokens to send, and sets to compare: at most the meetings over the matches asked for.
        cost = upto + (meets[first[:-1] + upto] - meets[first[:-1]]) / matches
        better = able & (cost < best)
        best, chosen, length = np.where(better, cost, best), np.where(better, matches, chosen), np.where(better, upto, length)
    within = np.arange(len(tokens)) - first[text_of] < length[text_of]
    return tokens[within], text_of[within], chosen


PARCEL = "to int, n_texts int, n_tokens int, nodes binary, sizes binary, matches binary, tokens binary, texts binary"


def _deal_prefixes(docs: DataFrame, tasks: int) -> DataFrame:
    """Every document's prefix, each token sent to the task that has its range of hashes."""
    ranks = docs.sparkSession.sparkContext.broadcast(_token_ranks(docs))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _each_piece(batches):
            all_tokens, first, nodes = shingle_sets(piece.column("text"))
            sizes = np.diff(first)
            tokens, texts, matches = _prefixes(all_tokens, first, ranks.value)
            order = np.argsort(tokens, kind="stable")
            tokens, texts = tokens[order], texts[order]
            edges = np.searchsorted(tokens, [(t << TOKEN_BITS) // tasks for t in range(tasks)] + [1 << TOKEN_BITS])
            rows = []
            for task, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if a < b:
                    mine, at = np.unique(texts[a:b], return_inverse=True)
                    numbers = (nodes[mine], sizes[mine].astype(np.int32), matches[mine].astype(np.int16))
                    steps = np.diff(tokens[a:b], prepend=np.uint64(0))
                    rows.append((task, len(mine), b - a, *map(scan.pack_numbers, (*numbers, steps, at.astype(np.int16)))))
            if rows:
                kinds = [pa.int32()] * 3 + [pa.binary()] * 5
                names = [field.split()[0] for field in PARCEL.split(", ")]
                columns = zip(zip(*rows, strict=True), kinds, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    return docs.select("text").mapInArrow(deal, PARCEL).repartitionById(tasks, "to")


SHARED = "node long, token long, n_with int, size int, matches int"


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefix tokens that several nodes have, with the number of nodes."""
    parts = []
    for batch in batches:
        for row in batch.to_pylist():
            n = row["n_texts"]
            at = scan.unpack_numbers(row["texts"], row["n_tokens"], np.int16)
            tokens = np.cumsum(scan.unpack_numbers(row["tokens"], row["n_tokens"], np.uint64))
            numbers = (("nodes", np.int64), ("sizes", np.int32), ("matches", np.int16))
            parts.append((tokens, *(scan.unpack_numbers(row[c], n, kind)[at] for c, kind in numbers)))
    if not parts:
        return
    token, node, size, matches = (np.concatenate(c) for c in zip(*parts, strict=True))
    del parts
    order = np.lexsort((node, token))
    token, node = token[order], node[order]
    fresh = np.ones(len(token), bool)
    fresh[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])
    token, node, size, matches = token[fresh], node[fresh], size[order][fresh], matches[order][fresh]
    begin = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    many = np.diff(np.append(begin, len(token)))
    n_with = np.repeat(many, many)
    some = n_with > 1
    columns = (node, token.astype(np.int64), n_with, size, matches)
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
    yield pa.RecordBatch.from_arrays(
        [pa.array(c[some], t) for c, t in zip(columns, kinds, strict=True)], [f.split()[0] for f in SHARED.split(", ")]
    )


def _meet(batches: Iterator[pa.RecordBatch], small_group: int) -> Iterator[pa.RecordBatch]:
    """Nodes that share tokens, from all rows of a range of tokens.

    Rows with a token: node b stands with many others at that token, whose leader is a, with a set of that size.
    Rows without: a and b share so many tokens of small groups. They must share `matches` in all.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    token, node, size, matches = (table[c].to_numpy() for c in ("token", "node", "size", "matches"))
    order = np.lexsort((node, size, token))
    token, node, size, matches = token[order], node[order], size[order], matches[order]
    spared = _spared(size)
    begin = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    many = np.diff(np.append(begin, len(token)))
    lead, group = np.repeat(begin, many), np.repeat(many, many)
    wide = np.flatnonzero(group > small_group)
    yield _met(token[wide], node[lead[wide]], node[wide], np.ones_like(wide), matches[wide], size[lead[wide]])
    some = np.flatnonzero((group > 1) & (group <= small_group))
    left, right = [], []
    for step in range(1, small_group):
        a = some[some + step < len(token)]
        a = a[token[a] == token[a + step]]
        near = UNDER * np.minimum(size[a], size[a + step]) >= OVER * np.maximum(size[a], size[a + step])
        left.append(a[near])
        right.append(a[near] + step)
    a, b = np.concatenate(left), np.concatenate(right)
    order = np.lexsort((node[b], node[a]))
    a, b = a[order], b[order]
    if len(a):
        first = np.flatnonzero(np.append(True, (node[a][1:] != node[a][:-1]) | (node[b][1:] != node[b][:-1])))
        shared = np.diff(np.append(first, len(a)))
        a, b = a[first], b[first]
        # Both have left out their most frequent tokens, in one common order.
        least = np.maximum(1, np.minimum(matches[a], matches[b]) - np.maximum(spared[a], spared[b]))
        yield _met(pa.nulls(len(a), pa.int64()), node[a], node[b], shared, least, pa.nulls(len(a), pa.int32()))


MET = "token long, a long, b long, shared int, matches int, size int"


def _met(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.int32()] * 3
    names = [field.split()[0] for field in MET.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def _node_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns node and tokens: the whole set of every node in `nodes` (and of some others)."""
    wanted = docs.sparkSession.sparkContext.broadcast(
        np.packbits(slot_counts(nodes, lambda rows: _slots(rows.column(0).to_numpy().view(np.uint64)), "node") > 0)
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_need, sent = np.unpackbits(wanted.value).astype(bool), set()
        for piece in _each_piece(batches):
            tokens, first, found = shingle_sets(piece.column("text"))
            rows = [i for i in np.flatnonzero((found != 0) & may_need[_slots(found.view(np.uint64))]) if found[i] not in sent]
            sent.update(found[rows].tolist())
            # 40 of the 52 bits tell the tokens of two sets apart.
            data = [np.sort(tokens[first[i] : first[i + 1]] & 0xFFFFFFFFFF).view(np.uint8).reshape(-1, 8)[:, :5] for i in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[rows]), pa.array([d.tobytes() for d in data], pa.binary())], ["node", "tokens"]
            )

    found = docs.select("text").mapInArrow(sets, "node long, tokens binary")
    return found.groupBy("node").agg(F.first("tokens").alias("tokens"))


def _tokens(packed: pa.BinaryScalar) -> np.ndarray:
    tokens = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
    wide = np.zeros((len(tokens), 8), np.uint8)
    wide[:, :5] = tokens
    return wide.view(np.int64).reshape(-1)


def _with_sets(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("set_a")), "a")
    return joined.join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("set_b")), "b")


COMPARED = "a long, b long, similar boolean, size int, reach int"


def _similarities(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Columns a, b and similar for pairs of nodes, from their whole sets, with the size of b and its reach.

    A set that is similar to b and larger than its reach shares a token with b that a lacks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = _tokens(a), _tokens(b)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar = UNDER * shared >= OVER * (len(a) + len(b) - shared)
                rows.append((similar, len(b), (OVER + UNDER) * shared // OVER - len(b)))
            found = np.array(rows, np.int32).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(found[0] > 0), pa.array(found[1]), pa.array(found[2])],
                [f.split()[0] for f in COMPARED.split(", ")],
            )

    return _with_sets(sets, pairs).select("a", "b", "set_a", "set_b").mapInArrow(compare, COMPARED)


BESIDE = "leader long, node long, similar boolean, size int, token long, upto int"


def _beside_leaders(sets: DataFrame, led: DataFrame, small_group: int) -> DataFrame:
    """Tokens that nodes have beside their leader, where nodes that aren't similar to it may meet similar ones.

    `led` has the leader a of each node b, and how they compare. Nodes must share so many tokens that the leader lacks
    that only a prefix of these matters, rarest first. Each row tells how many nodes with its token are apart from the
    leader, and which node with it is the most central: the one with most common and fewest rare tokens.
    """

    def list_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, upto = [], []
            for a, b, least in zip(*(batch.column(c) for c in ("set_a", "set_b", "least")), strict=True):
                a, b = _tokens(a), _tokens(b)
                beside = np.setdiff1d(b, a, assume_unique=True)
                # What b shares at least with the smallest set that is similar to it and has the same leader.
                partner = max(least.as_py(), -(-OVER * len(b) // UNDER))
                shared = -(-OVER * (len(b) + partner) // (OVER + UNDER))
                found.append(beside)
                upto.append(len(beside) - max(1, shared - (len(b) - len(beside))) + 1)
            sizes = [len(beside) for beside in found]
            rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = [batch.column(c).take(rows) for c in ("a", "b", "similar", "size")]
            tokens = np.concatenate([*found, np.zeros(0, np.int64)])
            columns += [pa.array(tokens), pa.array(np.repeat(np.array(upto, np.int32), sizes))]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in BESIDE.split(", ")])

    # Where all are similar to their leader, they are connected already.
    apart = led.groupBy("a").agg(F.min("similar").alias("all"), F.min("size").alias("least")).where("not all").drop("all")
    tokens = _with_sets(sets, led.join(apart, "a")).mapInArrow(list_tokens, BESIDE)
    meeting, own = Window.partitionBy("leader", "token"), Window.partitionBy("leader", "node")
    tokens = tokens.withColumn("n_with", F.count("*").over(meeting))
    common = F.sum(F.when(F.col("n_with") > small_group, 1).otherwise(-1)).over(own)
    tokens = tokens.withColumn("place", F.row_number().over(own.orderBy("n_with", "token"))).withColumn("common", common)
    tokens = tokens.where("place <= upto and n_with > 1")
    tokens = tokens.withColumn("n_apart", F.count(F.when(~F.col("similar"), 1)).over(meeting))
    tokens = tokens.withColumn("central", F.max(F.struct("common", "node")).over(meeting)["node"])
    return tokens.where("n_apart > 0").select("leader", "token", "node", "similar", "size", "n_apart", "central")


def _meet_beside(one: DataFrame, other: DataFrame, condition: str = "true") -> DataFrame:
    """Pairs a, b of nodes x and y that share a token beside their leader and have sizes that similar sets can have."""
    near = f"{UNDER} * least(x.size, y.size) >= {OVER} * greatest(x.size, y.size)"
    same = F.expr(f"x.leader = y.leader and x.token = y.token and x.node <> y.node and {near} and {condition}")
    met = one.alias("x").join(other.alias("y"), same)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _follow_central(sets: DataFrame, led: DataFrame, folder: str, small_group: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of nodes with a common leader that may be similar though they aren't both similar to it, and new links.

    Where many nodes with a token are apart from their leader, they get the most central of them as their next one. Most
    are similar to it, and the others have few tokens beside it in common.
    """
    pairs, links = [], []
    for at in range(CENTRAL_ROUNDS + 1):
        tokens = store(_beside_leaders(sets, led, small_group), f"{folder}/beside-{at}")
        many = tokens.where(F.col("n_apart") > small_group)
        if at == CENTRAL_ROUNDS or many.isEmpty():
            pairs.append(_meet_beside(tokens.where("not similar"), tokens))
            break
        few = tokens.where(F.col("n_apart") <= small_group)
        pairs.append(_meet_beside(few.where("not similar"), few))
        follow = many.select(F.col("central").alias("a"), F.col("node").alias("b")).where("a <> b").distinct()
        led = store(_similarities(sets, follow), f"{folder}/central-{at}")
        links.append(led.where("similar").select("a", "b"))
        # A central node may be larger than others, which can then be similar without a common token beside it.
        short = led.where(f"not similar and {UNDER} * reach >= {OVER} * size")
        short = many.join(short.select(F.col("a").alias("central"), F.col("b").alias("node"), "reach"), ["central", "node"])
        pairs.append(_meet_beside(short, many, "y.size <= x.reach"))
    return reduce(DataFrame.union, pairs), reduce(DataFrame.union, links, led.where("false").select("a", "b"))


def _linked_rows(docs: DataFrame, id_col: str, text_col: str, small_group: int = SMALL_GROUP) -> DataFrame:
    """Columns id, text_key (a hash of the text), n and component of every row; empty sets have no component."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similar-texts")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _each_piece(batches):
            _, first, nodes = shingle_sets(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("text_key"), pa.array(np.diff(first)), pa.array(nodes, mask=nodes == 0)],
                ["id", "text_key", "n", "node"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    rows = store(keyed.mapInArrow(members, f"id {id_type}, text_key long, n long, node long"), f"{folder}/members")

    shared = _deal_prefixes(docs, tasks).mapInArrow(_count_nodes, SHARED)
    # Each node leaves out the most frequent tokens that it can do without: a window of one prefix.
    by_use = Window.partitionBy("node").orderBy(F.desc("n_with"), "token")
    smallest = F.ceil(F.col("size") * OVER / UNDER)
    spared = F.greatest(F.lit(1), F.floor(smallest / LONGER_BY)) - 1
    useful = shared.withColumn("place", F.row_number().over(by_use)).where(F.col("place") > spared)
    useful = useful.select("token", "node", "size", "matches").repartition(tasks, "token")
    met = store(useful.mapInArrow(partial(_meet, small_group=small_group), MET), f"{folder}/met")

    few = met.where("token is null").groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("matches").alias("matches"))
    few = few.where("shared >= matches").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    # A node follows the smallest leader that it meets. Where nodes with a common token follow several, all of them
    # follow that token's own leader too, so any two nodes that meet have a leader in common.
    wide = met.where("token is not null").select("token", "a", "b", F.struct("size", "a").alias("leader"))
    first = wide.groupBy("b").agg(F.min("leader").alias("first"))
    wide = wide.join(first, "b")
    mixed = wide.groupBy("token").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low <> high")
    led = first.select("first.a", "b").union(wide.join(mixed, "token", "left_semi").select("a", "b"))
    led = store(led.where("a <> b").distinct(), f"{folder}/led")

    ends = few.union(led).select(F.explode(F.array("a", "b")).alias("node"))
    sets = store(_node_sets(docs, ends), f"{folder}/sets")
    led = store(_similarities(sets, led), f"{folder}/led-known")
    beside, central = _follow_central(sets, led, folder, small_group)
    pairs = few.union(beside).distinct()
    links = _similarities(sets, pairs).where("similar").union(led.where("similar")).select("a", "b").union(central)
    groups = components(store(links, f"{folder}/links"), f"{folder}/groups")

    return rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", small_group: int = SMALL_GROUP
) -> DataFrame:
    """Columns id_col, n_shingles and component_id: the smallest id that a document reaches by links.

    A text's set has its distinct runs of five words (up to white space, A-Z lower-cased), or all its words as one
    run if it has fewer. Null and blank texts have an empty set and link with nothing. Repeated rows stay, each with
    its result; an empty table gives an empty table. Intermediate tables go below spark.checkpoint.dir.
    """
    labelled = _linked_rows(docs, id_col, text_col, small_group)
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group one row stays, with all its columns.

    It is the one with the smallest id. Ids may repeat: among different texts of that id a hash decides, and of rows
    that repeat both id and text any one stays. Rows without an id come last. Null and blank texts all stay.
    """
    rows = _linked_rows(docs, id_col, text_col).where("component is not null")
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    rows = rows.select("component", row.alias("row"))
    extra = rows.join(rows.groupBy("component").agg(F.min("row").alias("kept")), "component").where("not row <=> kept")
    repeated = rows.groupBy("row").count().where("count > 1")
    key = scan.spare_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col(text_col)))

    def pick(found: DataFrame, marked: DataFrame, how: str) -> DataFrame:
        marked = marked.select(F.col("row.id").alias("marked_id"), F.col("row.text_key").alias("marked_key")).distinct()
        same = found[id_col].eqNullSafe(marked["marked_id"]) & (found[key] == marked["marked_key"])
        return found.join(marked, same, how)

    kept = pick(keyed, extra, "left_anti")
    if not repeated.isEmpty():
        once = pick(kept, repeated, "left_semi").dropDuplicates([id_col, key])
        kept = pick(kept, repeated, "left_anti").union(once)
    return kept.drop(key)


def similar_documents_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return link_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
