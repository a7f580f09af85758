"""Vectorised scanning of text columns: words, hashes and windows of whole Arrow batches at once.

The operators of this package look at every byte of every document. They do it in NumPy, on the raw
UTF-8 bytes of a batch, so no Python code runs per word. Memory is a fixed multiple of the piece of a
batch in work (PIECE_BYTES, or one document if that is longer).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PIECE_BYTES = 1 << 20

_bytes = np.arange(256)
#: Bytes of words that run up to white space, case and punctuation included.
SPACED = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
#: Bytes of plain words: digits, a-z and all that is not ASCII. Use on lower-cased bytes.
PLAIN = ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80)
_LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)

_BYTE_KEYS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """The words of several texts. Text t has the words first[t] to first[t + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins (one more entry for the end). Null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or not len(bounds) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return _LOWER[data]


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes, never across two texts."""
    inside = np.zeros(len(data) + 2, bool)
    np.take(word_bytes, data, out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = True
    ends[cuts] = True
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends), np.searchsorted(start, bounds))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        powers = np.full(size, base & _MASK, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that all bits depend on all bits."""
    keys = keys ^ (keys >> np.uint64(30))
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    return run_hashes(_BYTE_KEYS[data], start, end)


def run_hashes(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run keys[start:end]."""
    powers, inverses = _powers(1 << max(20, int(len(keys)).bit_length()))
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * powers[: len(keys)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverses[start])


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive items; windows that cross two texts must be left out by the caller."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    factor = 1
    for k in range(n):
        out += hashes[k : k + count] * np.uint64(factor)
        factor = factor * _BASE & _MASK
    return mix(out)


def window_starts(words: Words, n: int) -> np.ndarray:
    """For every window of n words of the whole batch, whether it lies within one text."""
    count = max(0, len(words.start) - n + 1)
    inside = np.ones(count, bool)
    for back in range(1, n):
        late = words.first[1:-1] - back
        inside[late[(late >= 0) & (late < count)]] = False
    return inside


def is_in(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys stand in the sorted array `ordered`. A table of leading bits settles most keys without a search."""
    leading = np.zeros(1 << 16, bool)
    leading[ordered >> np.uint64(48)] = True
    found = leading[keys >> np.uint64(48)]
    maybe = np.flatnonzero(found)
    at = np.searchsorted(ordered, keys[maybe])
    at[at == len(ordered)] = 0
    found[maybe] = ordered[at] == keys[maybe] if len(ordered) else False
    return found


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between consecutive bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def pieces(
    batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES, max_rows: int = 1 << 62
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each piece has at most `limit` bytes of text, or one row."""
    _, bounds = text_bytes(batch.column(column))
    at, rows = 0, batch.num_rows
    while at < rows:
        upto = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
        upto = min(rows, at + max_rows, max(at + 1, upto))
        yield batch.slice(at, upto - at)
        at = upto


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by byte planes, so that small or slowly growing ones take little room."""
    width = numbers.dtype.itemsize
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, width).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpack_numbers(packed: bytes, n: int, kind: type) -> np.ndarray:
    """The n numbers of type `kind` that pack_numbers has packed."""
    width = np.dtype(kind).itemsize
    planes = pa.decompress(packed, width * n, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, n).T.copy().view(kind).reshape(-1)


def spare_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def plain_names(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """The columns under plain names, which mapInArrow needs where a name has a dot in it, and the name of each."""
    plain = {c: f"c{i}" for i, c in enumerate(dict.fromkeys(columns))}
    return df.select(*(F.col(f"`{c}`").alias(name) for c, name in plain.items())), plain


def measure_texts(
    docs: DataFrame,
    text_col: str,
    carry: list[str],
    fields: T.StructType,
    measure: Callable[..., dict[str, object]],
    into: str,
    piece_bytes: int = PIECE_BYTES,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Run `measure` over the texts, batch by batch, without a shuffle.

    measure gets a string array (and the columns `also`) and returns one array per field. The result has the columns `carry` and a
    struct column `into` with the fields. Row order within a partition, repeated rows and nulls stay.
    """
    read, plain = plain_names(docs, [*carry, text_col, *also])
    kept = [plain[c] for c in carry]
    schema = T.StructType([*(read.schema[c] for c in kept), T.StructField("found", fields)])
    types = {f.name: to_arrow_type(f.dataType) for f in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, plain[text_col], piece_bytes):
                found = measure(*(piece.column(plain[c]) for c in (text_col, *also)))
                arrays = [pa.array(found[k], type=t) for k, t in types.items()]
                struct = pa.StructArray.from_arrays(arrays, names=list(types))
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), struct], names=[*kept, "found"])

    return read.mapInArrow(run, schema).toDF(*carry, into)
