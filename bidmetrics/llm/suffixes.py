"""Repeated byte strings: distributed ranking of positions by ever longer strings, and their removal.

A string of 200 bytes that starts at two places is repeated, and so is every string of 200 bytes
inside a longer repeated passage. Sorting all positions of a corpus, as for a suffix array, takes many
times the room of the corpus. Here positions are ranked through anchors: of the 32-byte strings inside
a 200-byte window, the one with the smallest hash. The choice depends on the window's bytes alone, so
equal windows have equal anchors at equal places, and one anchor stands for some 70 windows in a row.

Spark sorts (position, rank) pairs while the ranked strings grow:

1. by the anchor's 32 bytes, then by all bytes that its windows cover. An anchor alone in its first
   rank is unique and drops out; anchors with both ranks in common have repeated windows throughout.
2. Anchors that share the first rank but not the second are ambiguous. One of each kind goes on, and
   their windows are ranked one by one by the full 200 bytes.

A rank is the 64-bit hash of its string, so ranks agree between tasks. The first sort deals rows
into ranges of ranks, ties by document, so a passage in a third of all documents is spread over many
tasks; rows at the edge of a range count as ambiguous. Texts are compressed while they travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import Hasher, column_bytes, mixed, packed, pieces, read_table, unpacked, whole_groups
from bidmetrics.session import cut_lineage

LENGTH = 200
ANCHOR = 32
CROWD = 20_000  # ambiguous anchors of one rank that a task compares; more are dealt out by window
PARTS = 64  # parts of a rank's anchors that are told apart from crowds by tasks of their own

_PLACE_BITS = np.uint64(31)


def anchors(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The anchors of all windows: both ranks, document, and first and last window start, in its bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    hasher = Hasher(data)
    starts = np.arange(len(data) - ANCHOR + 1)
    ranks = hasher.of(starts, starts + ANCHOR)
    # The hash above the position, so that the leftmost of equal anchors is the smallest.
    least = (ranks >> _PLACE_BITS << _PLACE_BITS) | starts.astype(np.uint64)
    span, wanted = 1, length - ANCHOR + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if rest := wanted - span:
        least = np.minimum(least[:-rest], least[rest:])
    anchor = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    window = np.flatnonzero(np.arange(len(anchor)) + length <= bounds[1:][row])
    if not len(window):
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    anchor, row = anchor[window], row[window]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    low, high = window[first], window[np.append(first[1:], len(window)) - 1]
    at, row = anchor[first], row[first]
    reach = ((at - low).astype(np.uint64) << np.uint64(32)) + (high - at + length).astype(np.uint64)
    return ranks[at], hasher.of(low, high + length) ^ mixed(reach), row, low - bounds[row], high - bounds[row]


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, data, bounds in pieces(batches):
        short, long, row, low, high = anchors(data, bounds)
        keys = piece.column("key").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(short.view(np.int64)), pa.array(long.view(np.int64)), pa.array(keys[row]), pa.array(low << 16 | high - low)],
            ["short", "long", "key", "place"],
        )


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each anchor with its neighbours in rank order: repeated, ambiguous or unique.

    Gives ``key, low, high, weight, short``: weight 0 for repeated windows, else how many places an
    ambiguous anchor stands for (2 for many).
    """

    def judge(rows: list[np.ndarray], from_edge: bool, to_edge: bool) -> pa.RecordBatch:
        # rows has one neighbour before and after those to judge, unless they lie at an edge.
        short, long, key, place = rows
        alike = short[1:] == short[:-1]
        equal = alike & (long[1:] == long[:-1])
        near = np.append(alike & ~equal, to_edge) | np.append(from_edge, alike & ~equal)
        copied = np.append(equal, False) | np.append(False, equal)
        inner = slice(0 if from_edge else 1, None if to_edge else -1)
        near, copied = near[inner], copied[inner]
        short, key, low, width = short[inner], key[inner], place[inner] >> 16, place[inner] & 0xFFFF
        take = np.concatenate([np.flatnonzero(copied), np.flatnonzero(near)])
        weight = np.concatenate([np.zeros(copied.sum(), np.int32), np.where(copied[near], 2, 1).astype(np.int32)])
        columns = [key[take], low[take], (low + width)[take], weight, short[take]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "low", "high", "weight", "short"])

    held: list[np.ndarray] | None = None
    at_start = True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(i).to_numpy() for i in range(4)]
        held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
        if len(held[0]) > 2:
            yield judge(held, at_start, False)
            held, at_start = [column[-2:] for column in held], False
    if held is not None:
        yield judge(held, at_start, True)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of each ambiguous anchor cover."""
    names = ["key", "short", "weight", "low", "crowded", "context"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
    rows: list[tuple] = []
    for one, text in unpacked(batches):
        key = one["key"].as_py()
        for want in one["wanted"].as_py():
            context = text[want["low"] : want["high"] + LENGTH]
            rows.append((key, want["short"], want["weight"], want["low"], want["crowded"], context))
        if len(rows) > 2000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, row and start (in its document) of every window of the contexts."""
    data, bounds = column_bytes(table.column("context").cast(pa.binary()))
    counts = np.diff(bounds) - LENGTH + 1
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[row] + step
    return Hasher(data).of(starts, starts + LENGTH), row, table.column("low").to_numpy()[row] + step


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among the contexts of each anchor, as runs ``key, low, high`` of starts."""
    for table, _ in whole_groups(batches, ["short"]):
        table = table.combine_chunks()
        ranks, row, start = _windows(table)
        _, same = np.unique(ranks, return_inverse=True)
        repeated = np.flatnonzero(np.bincount(same, table.column("weight").to_numpy()[row])[same] >= 2)
        if len(repeated):
            row, start = row[repeated], start[repeated]
            cut = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
            first, last = np.append(True, cut), np.append(cut, True)
            keys = table.column("key").to_numpy()[row[first]]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(start[first]), pa.array(start[last])], ["key", "low", "high"])


def _dealt_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4000):
            part = batch.slice(at, 4000)
            ranks, row, start = _windows(part)
            keys, weights = part.column("key").to_numpy()[row], part.column("weight").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranks.view(np.int64)), pa.array(keys), pa.array(start), pa.array(weights)], ["rank", "key", "low", "weight"]
            )


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``key, low, high``: runs of starts of repeated 200-byte strings, from ``key, text``.

    Keys tell texts apart; rows with the same key and text count as copies of each other.
    """
    shuffled = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = documents.select("key", "text").mapInArrow(_ranked, "short bigint, long bigint, key bigint, place bigint")
    by_rank = ranked.repartitionByRange(shuffled, "short", "long", "key", "place").sortWithinPartitions("short", "long", "key", "place")
    judged = cut_lineage(by_rank.mapInArrow(_sorted_out, "key bigint, low bigint, high bigint, weight int, short bigint"))

    ambiguous = judged.where("weight > 0")
    # A rank may hold a third of all anchors. They are dealt into parts, and the few crowded ranks are repeated for each.
    crowds = ambiguous.groupBy("short").count().where(F.col("count") > CROWD).select("short", F.lit(True).alias("crowded"))
    wanted = (
        ambiguous.withColumn("part", F.pmod(F.xxhash64("key", "low"), F.lit(PARTS)).cast("int"))
        .join(crowds.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")), ["short", "part"], "left")
        .withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        .groupBy("key")
        .agg(F.collect_set(F.struct("short", "weight", "low", "high", "crowded")).alias("wanted"))
    )
    travelling = documents.select("key", "text").mapInArrow(packed, "key bigint, size bigint, packed binary")
    one_each = travelling.join(wanted, "key")
    fields = "key bigint, short bigint, weight int, low bigint, crowded boolean, context binary"
    contexts = cut_lineage(one_each.mapInArrow(_contexts, fields))
    compared = (
        contexts.where("NOT crowded").repartition(shuffled, "short").sortWithinPartitions("short")
        .mapInArrow(_compared, "key bigint, low bigint, high bigint")
    )
    windows = contexts.where("crowded").mapInArrow(_dealt_windows, "rank bigint, key bigint, low bigint, weight int")
    repeated = windows.groupBy("rank").agg(F.sum("weight").alias("places")).where("places >= 2")
    dealt = windows.join(repeated, "rank").select("key", "low", F.col("low").alias("high"))
    return judged.where("weight = 0").select("key", "low", "high").unionByName(compared).unionByName(dealt)


_RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _without_ranges(with_text: bool):
    """Cut the runs out of each text; gives digests, or the text that is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for one, text in unpacked(iter([batch])):
                change = np.zeros(len(text) + 1, np.int32)
                ranges = one["ranges"].values
                if ranges is not None and len(ranges):
                    np.add.at(change, ranges.field("low").to_numpy(), 1)
                    np.add.at(change, ranges.field("high").to_numpy() + LENGTH, -1)
                removed = np.cumsum(change[:-1]) > 0
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes() if spans else text
                out = kept.decode("utf-8", "ignore") if with_text else hashlib.sha256(kept).hexdigest()
                rows.append((one["doc_id"].as_py(), len(text), int(removed.sum()), spans, out))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "text" if with_text else "kept_sha256"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def remove_repeated_strings(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove from each document every byte covered by a 200-byte string that also starts elsewhere.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Gives ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed runs) and the SHA-256 of what is left, or with ``with_text``
    what is left (characters cut in two at an edge are left out). Overlaps within a document count.
    Null texts are empty, and texts under 200 bytes are kept whole. Repeated rows are copies of each
    other.
    """
    keyed = documents.select(
        F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    ranges = repeated_ranges(keyed).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    travelling = keyed.mapInArrow(packed, "key bigint, doc_id bigint, size bigint, packed binary")
    schema = _RESULT.replace("kept_sha256", "text") if with_text else _RESULT
    return travelling.join(ranges, "key", "left").mapInArrow(_without_ranges(with_text), schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    return remove_repeated_strings(read_table(spark, folder, "documents"))
