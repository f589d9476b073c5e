"""Bytes and words of document batches, read with numpy inside Spark tasks.

The operators hand Arrow batches to tasks (``mapInArrow``). Here a batch's text column becomes one
byte array with document offsets, cut into pieces of about a megabyte so that temporary arrays stay
small whatever the batch holds; a single longer document is one piece.

A word is a maximal run of ASCII digits, ASCII letters and non-ASCII characters, with A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[ord("0") : ord("9") + 1] = True
IN_WORD[ord("A") : ord("Z") + 1] = True
IN_WORD[ord("a") : ord("z") + 1] = True
IN_WORD[128:] = True


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    h = values.astype(np.uint64)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


#: A random 64-bit value for each byte value; polynomial hashes are sums of these.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(length: int, base: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for at least ``length`` positions."""
    size = max(2 * PIECE_BYTES, 1 << length.bit_length())
    return _powers(size, _MULTIPLIER), _powers(size, _INVERSE)


class Hasher:
    """Hashes of any substrings of one byte array, each at a constant cost."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``len + 1`` offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``limit`` text bytes each, or one row.

    Yields the slice, its bytes and its row offsets. Empty batches yield nothing.
    """
    for batch in batches:
        data, bounds = column_bytes(batch.column(column))
        start, rows = 0, batch.num_rows
        while start < rows:
            end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
            end = min(rows, max(end, start + 1))
            yield batch.slice(start, end - start), data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
            start = end


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and ``rows + 1`` offsets into them by document.

    ``in_word`` tells for each byte value whether it belongs to words.
    """
    inside = in_word[data]
    begin, end = inside.copy(), inside.copy()
    if len(data):
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begin[cuts] = inside[cuts]
        end[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lowered word, and the word offsets of the documents."""
    starts, ends, offsets = word_spans(data, bounds)
    return Hasher(LOWERED[data]).of(starts, ends), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one document, the word each starts at, and offsets.

    A document of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(len(per_row) + 1, np.int64)
    np.cumsum(per_row, out=out[1:])
    at = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], per_row)
    last = np.repeat(offsets[1:], per_row)
    total = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    short = bool((counts < size).any())
    for k in range(size):
        part = padded[at + k]
        if short:
            part[at + k >= last] = 0
        total = (total + part) * np.uint64(_MULTIPLIER)
    return mixed(total), at, out


def per_row(reduce: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float = 0) -> np.ndarray:
    """``reduce`` over the values of each row, ``empty`` for rows that have none."""
    full = np.diff(offsets) > 0
    out = np.full((len(full), *values.shape[1:]), empty, values.dtype)
    if full.any():
        out[full] = reduce.reduceat(values, offsets[:-1][full])
    return out


def extended(schema_of: DataFrame, columns: list[str], extra: str) -> str:
    """A DDL schema of some columns of a DataFrame followed by more, for ``mapInArrow``."""
    kept = [f"`{c}` {schema_of.schema[c].dataType.simpleString()}" for c in columns]
    return ", ".join([*kept, extra] if extra else kept)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the text column for the way to another task: ``size`` and ``packed`` take its place."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        data, bounds = column_bytes(batch.column("text"))
        texts = [codec.compress(data[a:b].tobytes(), asbytes=True) for a, b in zip(bounds[:-1], bounds[1:])]
        columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
        yield pa.RecordBatch.from_pydict(columns | {"size": pa.array(np.diff(bounds)), "packed": pa.array(texts, pa.binary())})


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """Rows of packed texts, as Arrow values by column, with their UTF-8 bytes."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row] for name in batch.schema.names}
            yield one, codec.decompress(one["packed"].as_py(), one["size"].as_py(), asbytes=True)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by the keys, and where the groups start.

    The last group of a batch waits for the next batch, which may continue it. The second value has
    one entry more than there are groups; the last is the number of rows.
    """
    waiting: pa.Table | None = None

    def starts_of(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        change[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(change)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        starts = starts_of(waiting)
        if len(starts) > 1:
            yield waiting.slice(0, int(starts[-1])), starts
            waiting = waiting.slice(int(starts[-1]))
    if waiting is not None:
        yield waiting, np.append(starts_of(waiting), waiting.num_rows)
