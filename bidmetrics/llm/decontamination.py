"""Benchmark decontamination: find runs of benchmark words in documents with a Wu-Manber search.

Every benchmark item is cut into windows of 13 consecutive words; an item of fewer words is one
window. All windows of one length are searched together over the documents' words:

* a shift table tells for each block of two words how far the search may jump ahead, because no
  window holds the block nearer to its end;
* where the shift is zero, the hash of the suffix and of the whole window selects the windows that
  may end there;
* a direct comparison of the words confirms an occurrence.

Many stretches of many documents are searched in step, so that each jump is one numpy operation.
The windows travel to the tasks. Their size is bounded: a larger benchmark is searched in blocks of
items, one pass over the documents for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import extended, mixed, pieces, read_table, word_hashes
from bidmetrics.session import cut_lineage

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20  # benchmark text searched in one pass; its windows take about five times that
STRETCH = 512  # word positions that one search pointer covers

_TABLE_BITS = 18


@dataclass
class Windows:
    """All distinct windows of one length, sorted by hash, with the items each comes from.

    The items' words are held once; a window is the place where it starts among them.
    """

    length: int
    words: np.ndarray  # hashes of all words of the items, one item after the other
    starts: np.ndarray  # first word of each window
    keys: np.ndarray  # hash of each window, ascending
    first_item: np.ndarray  # offsets into items
    items: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int) -> Windows:
        keys = _window_hash(words, starts, length)
        order = np.lexsort((items, keys))
        keys, starts, items = keys[order], starts[order], items[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        starts = starts[first]
        block = min(2, length)
        shifts = np.full(1 << _TABLE_BITS, length - block + 1, np.int32)
        for end in range(block - 1, length):
            np.minimum.at(shifts, _block_hash(words[starts + end - block + 1], words[starts + end]), length - 1 - end)
        return cls(length, words, starts.astype(np.int32), keys[first], np.append(first, len(items)).astype(np.int32), items.astype(np.int32), shifts)

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows end in the documents' words, and which windows."""
        none = np.zeros(0, np.int64)
        first_end = offsets[:-1] + self.length - 1
        stretches = np.maximum(0, -(-(offsets[1:] - first_end) // STRETCH))
        if not stretches.sum():
            return none, none
        number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(first_end, stretches) + number * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(offsets[1:], stretches))
        before = min(2, self.length) - 1
        ends, found = [none], [none]
        while len(at):
            jump = self.shifts[_block_hash(words[at - before], words[at])]
            hit = at[jump == 0]
            if len(hit):
                keys = _window_hash(words, hit - self.length + 1, self.length)
                which = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                same = np.ones(len(hit), bool)
                for k in range(self.length):
                    same &= self.words[self.starts[which] + k] == words[hit - self.length + 1 + k]
                ends.append(hit[same])
                found.append(which[same])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(ends), np.concatenate(found)


def _block_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _TABLE_BITS)


def _window_hash(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        total = (total + words[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(total)


def compile_windows(texts: pa.Array, length: int = WINDOW_WORDS) -> list[Windows]:
    """The windows of all texts, grouped by length; items are numbered by row."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, bounds in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        words, offsets = word_hashes(data, bounds)
        parts.append(words)
        counts.append(np.diff(offsets))
    words, counts = np.concatenate(parts), np.concatenate(counts)
    first, size = np.cumsum(counts) - counts, np.minimum(counts, length)
    found = []
    for own in np.unique(size[size > 0]).tolist():
        rows = np.flatnonzero(size == own)
        n = counts[rows] - own + 1
        starts = np.arange(n.sum()) + np.repeat(first[rows] - np.cumsum(n) + n, n)
        kept = words
        if own < length:  # short items are one window each, so only their words are sent
            kept = words[(starts[:, None] + np.arange(own)).ravel()]
            starts = np.arange(len(rows)) * own
        found.append(Windows.of(kept, starts, np.repeat(rows, n), own))
    return found


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document which of its words lie in benchmark windows, and of which items.

    ``documents`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. All columns of documents
    stay, and these are added (replacing columns of the same names): ``n_words``; ``hit_runs``, the
    first word and the word after the last of each run of hit words, one after the other; and
    ``hit_items``, the distinct item ids as strings. Null and wordless texts have no words and no
    hits. Items without an id or without words are never found; an id that occurs in several rows is
    one item. An empty benchmark hits nothing.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    added = ["n_words", "hit_runs", "hit_items"]
    kept = [c for c in documents.columns if c not in added]
    out = documents.select(*[F.col(f"`{c}`") for c in kept]).withColumns(
        {"n_words": F.lit(0).cast("bigint"), "hit_runs": F.array().cast("array<int>"), "hit_items": F.array().cast("array<string>")}
    )
    schema = extended(out, kept, "n_words bigint, hit_runs array<int>, hit_items array<string>")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        found = part.toArrow().combine_chunks()
        names = np.array(found.column("item_id").to_pylist(), dtype=object)
        texts = found.column("text").combine_chunks() if found.num_rows else pa.array([], pa.string())
        out = out.mapInArrow(_searcher(compile_windows(texts), names), schema)
        if block + 1 < blocks:
            out = cut_lineage(out)
    return out


def _searcher(groups: list[Windows], names: np.ndarray):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, bounds in pieces(batches):
            words, offsets = word_hashes(data, bounds)
            change = np.zeros(len(words) + 1, np.int64)
            pairs = [np.zeros((0, 2), np.int64)]
            for group in groups:
                ends, found = group.find(words, offsets)
                if len(ends):
                    np.add.at(change, ends - group.length + 1, 1)
                    np.add.at(change, ends + 1, -1)
                    rows = np.searchsorted(offsets, ends, side="right") - 1
                    counts = group.first_item[found + 1] - group.first_item[found]
                    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - group.first_item[found], counts)
                    pairs.append(np.unique(np.stack([np.repeat(rows, counts), group.items[at]], axis=1), axis=0))
            earlier_runs, earlier_items = piece.column("hit_runs"), piece.column("hit_items")
            runs, items = earlier_runs.to_pylist(), earlier_items.to_pylist()
            both = np.concatenate(pairs)
            hit = np.cumsum(change[:-1]) > 0
            for row in np.unique(both[:, 0]):
                own = hit[offsets[row] : offsets[row + 1]].copy()
                for start, end in zip(runs[row][::2], runs[row][1::2]):
                    own[start:end] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                runs[row] = edges.tolist()
                items[row] = sorted({*items[row], *names[both[both[:, 0] == row, 1]]})
            columns = {name: piece.column(name) for name in piece.schema.names}
            columns["n_words"] = pa.array(np.diff(offsets), pa.int64())
            columns["hit_runs"] = pa.array(runs, pa.list_(pa.int32()))
            columns["hit_items"] = pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict(columns)

    return search


def n_hit_words() -> F.Column:
    """Number of hit words, from ``hit_runs``: run ends minus run starts."""
    signed = F.transform("hit_runs", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("bigint"))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def is_contaminated() -> F.Column:
    """At least one word in twenty lies in a benchmark window."""
    return (n_hit_words() > 0) & (20 * n_hit_words() >= F.col("n_words"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document.

    ``items_sha256`` is the SHA-256 of the hit item ids, sorted as strings and joined with commas.
    """
    hits = benchmark_hits(documents.select("doc_id", "text"), benchmark)
    return hits.select(
        "doc_id",
        "n_words",
        n_hit_words().alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were.

    Null, empty and wordless texts stay, and so does every copy of a clean text.
    """
    kept = [F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(documents.columns)]
    hits = benchmark_hits(documents.select(*kept, F.col("text")), benchmark)
    clean = hits.where(~is_contaminated())
    return clean.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(documents.columns)])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, over all documents and benchmark items."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


CONTAMINATION_SQL = r"""
-- contamination_report for small tables: every window of every item against every document.
WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
b AS (
  SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark WHERE item_id IS NOT NULL AND text IS NOT NULL),
windows AS (
  SELECT DISTINCT item_id, least(13, len(w)) AS size, array_to_string(w[i:i + least(13, len(w)) - 1], ' ') AS words
  FROM (SELECT item_id, w, unnest(range(1, greatest(len(w) - 12, 1) + 1)) AS i FROM b WHERE len(w) > 0)),
sizes AS (SELECT DISTINCT size FROM windows),
places AS (
  SELECT doc_id, size, i, array_to_string(w[i:i + size - 1], ' ') AS words
  FROM (SELECT doc_id, w, size, unnest(range(1, len(w) - size + 2)) AS i FROM d, sizes WHERE len(w) >= size)),
found AS (SELECT DISTINCT doc_id, item_id, p.size, i FROM places p JOIN windows v ON p.size = v.size AND p.words = v.words),
hit AS (SELECT doc_id, count(DISTINCT k) AS n FROM (SELECT doc_id, unnest(range(i, i + size)) AS k FROM found) GROUP BY doc_id),
items AS (SELECT doc_id, count(*) AS n, string_agg(item_id, ',' ORDER BY item_id) AS ids
  FROM (SELECT DISTINCT doc_id, CAST(item_id AS VARCHAR) AS item_id FROM found) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(hit.n, 0) AS n_hit, coalesce(items.n, 0) AS n_items,
  sha256(coalesce(ids, '')) AS items_sha256, coalesce(hit.n, 0) > 0 AND 20 * hit.n >= len(w) AS contaminated
FROM d LEFT JOIN hit USING (doc_id) LEFT JOIN items USING (doc_id)
"""
