"""Byte-level BPE encoding by a global shuffle of distinct words, and decoding by the table of token bytes.

A text is split into pre-tokens. Within a block of texts each distinct one is numbered, the text becomes a list of
numbers (the positions), and the distinct words are dealt out by their hash over the whole cluster. All blocks'
copies of a word meet in one task, which encodes it once. The ids travel back to their block and are put in the
place of the numbers. A frequent word costs one entry per block, however often it stands there.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm import textscan as scan

#: Splits text into the pieces that are encoded separately; belongs to the published 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 32 << 20

#: What travels: a block's texts as word numbers (rows set), or the words that one task encodes.
PARCEL = "to int, block string, rows binary, n long, numbers binary, sizes binary, data binary"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A tiktoken rank file on the driver: token bytes to id. By default the 50k file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(numbers: np.ndarray) -> bytes:
    return scan.pack_numbers(numbers.astype("<u4"))


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return scan.unpack_numbers(packed, n, "<u4")


def _binary(sizes: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """An Arrow array of byte strings that stand one after another in `data`."""
    ends = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=ends[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _as_ipc(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _parcels(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    types = [pa.int32(), pa.string(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = ["to", "block", "rows", "n", "numbers", "sizes", "data"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _split_block(piece: pa.RecordBatch, carry: list[str], text_col: str, block: str, tasks: int) -> Iterator[tuple]:
    """One parcel with the block's texts as word numbers, and one for each task that gets words of the block."""
    split = regex.compile(SPLIT_PATTERN)
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__  # a new word gets the next number
    codes, counts = [], np.zeros(piece.num_rows, np.int64)
    for i, text in enumerate(piece.column(text_col)):
        found = np.fromiter(map(number.__getitem__, split.findall(text.as_py() or "")), np.uint32)
        codes.append(found)
        counts[i] = len(found)
    codes = np.concatenate(codes)
    words = [w.encode() for w in number]
    # Frequent words get small numbers, which compress well.
    by_use = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[by_use] = np.arange(len(words))
    rows = _as_ipc(piece.select(carry))
    yield crc32(block.encode()) % tasks, block, rows, len(codes), _pack(rank[codes]), _pack(counts), None
    to = np.fromiter((crc32(w) % tasks for w in words), np.int64, len(words))[by_use]
    order = np.argsort(to, kind="stable")
    edges = np.searchsorted(to[order], np.arange(tasks + 1))
    for task in np.flatnonzero(np.diff(edges)):
        numbers = order[edges[task] : edges[task + 1]]
        mine = [words[w] for w in by_use[numbers]]
        sizes = np.fromiter(map(len, mine), np.int64, len(mine))
        steps = np.diff(numbers, prepend=0)
        yield int(task), block, None, len(mine), _pack(steps), _pack(sizes), pa.compress(b"".join(mine), "zstd", True)


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], carry: list[str], text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The columns `carry`, `ids` and `n_tokens`: the ids as little-endian unsigned 32-bit integers.

    Special tokens are never produced: their spelling in a text is ordinary text. Null and empty texts give no
    ids. Repeated rows are encoded each, an empty table gives an empty table, and a column of `carry` with the
    name of a new one gives way to it.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    shown = [c for c in carry if c.lower() not in ("ids", "n_tokens")]
    read, plain = scan.plain_names(docs, [*shown, text_col])
    carry, text_col = [plain[c] for c in shown], plain[text_col]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in scan.pieces(batch, text_col, block_bytes):
                yield _parcels(list(_split_block(piece, carry, text_col, f"{part}-{n}", tasks)))
                n += 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One piece per word: it has been split before.
        encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["rows"] is None:
                    sizes = _unpack(row["sizes"], row["n"]).astype(np.int64)
                    text = pa.decompress(row["data"], int(sizes.sum()), "zstd", True)
                    ids, at = [], 0
                    for end in np.cumsum(sizes).tolist():
                        word, at = text[at:end], end
                        if word not in known:
                            known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                        ids.append(known[word])
                    row["sizes"] = _pack(np.fromiter(map(len, ids), np.int64, len(ids)))
                    row["data"] = _pack(np.frombuffer(b"".join(ids), "<u4"))
                yield _parcels([tuple(row.values())])

    def join(parcels: pa.Table) -> pa.Table:
        texts, sizes, numbers, data = None, [], [], []
        for row in parcels.to_pylist():
            if row["rows"] is not None:
                texts = row
                continue
            sizes.append(_unpack(row["sizes"], row["n"]).astype(np.int64))
            numbers.append(np.cumsum(_unpack(row["numbers"], row["n"])))
            data.append(_unpack(row["data"], int(sizes[-1].sum()) // 4))
        carried = pa.ipc.open_stream(texts["rows"]).read_next_batch()
        counts = _unpack(texts["sizes"], carried.num_rows).astype(np.int64)
        bounds = np.append(0, np.cumsum(counts))
        if sizes:
            place = np.empty(sum(map(len, numbers)), np.int64)
            place[np.concatenate(numbers)] = np.arange(len(place))
            words = _binary(np.concatenate(sizes), np.concatenate(data))
            found = words.take(pa.array(place[_unpack(texts["numbers"], texts["n"])]))
            _, ends, ids = found.buffers()
            bounds = np.frombuffer(ends, np.int64)[bounds]
        else:
            ids = pa.py_buffer(b"")
        ids = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), ids]).cast(pa.binary())
        return pa.Table.from_arrays([*carried.columns, ids, pa.array(np.diff(bounds) // 4)], [*carry, "ids", "n_tokens"])

    schema = T.StructType(
        [*(read.schema[c] for c in carry), T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    )
    dealt = read.mapInArrow(split, PARCEL).repartitionById(tasks, "to")
    return dealt.mapInArrow(encode, PARCEL).groupBy("block").applyInArrow(join, schema).toDF(*shown, "ids", "n_tokens")


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """All columns and `into`: the bytes that the ids stand for. Null ids decode to no bytes.

    The bytes of a whole text are valid UTF-8; those of a part may not be, so they are not made a string here.
    Every id is looked up in the table of token bytes, which is as large as the vocabulary.
    """
    spark = tokens.sparkSession
    shown = [c for c in tokens.columns if c.lower() != into.lower()]
    read, plain = scan.plain_names(tokens, [*shown, ids_col])
    columns, ids_col = [plain[c] for c in shown], plain[ids_col]
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = spark.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                given = [v or b"" for v in rows.column(ids_col).to_pylist()]
                bounds = np.append(0, np.cumsum([len(v) // 4 for v in given]))
                found = token_bytes.take(pa.array(np.frombuffer(b"".join(given), "<u4")))
                _, ends, data = found.buffers()
                bounds = np.frombuffer(ends, np.int64)[bounds] if len(found) else bounds
                decoded = pa.Array.from_buffers(
                    pa.large_binary(), len(given), [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")]
                )
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns), decoded.cast(pa.binary())], [*columns, "decoded"]
                )

    schema = T.StructType([*(read.schema[c] for c in columns), T.StructField("decoded", T.BinaryType())])
    return read.mapInArrow(decode, schema).toDF(*shown, into)


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ranks = read_ranks()
    decoded = decode_ids(encode_texts(docs, ranks, ["doc_id"]), ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
