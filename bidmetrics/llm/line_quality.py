"""Quality rules: counts inside each text, and lines that too many documents of one host repeat.

Menus, footers and notices stand in many documents of a host. Every line is normalised (case, digits and
white space don't matter) and hashed, and the distinct texts of each host that hold it are counted over all
documents. Lines above the limit are removed; a document that loses most of its words with them is rejected.

The lines of all documents are counted as narrow rows of hashes, spread by line and text, so that neither a
line found everywhere nor a host with most documents burdens one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import Hasher, mixed, per_row, pieces, read_table, shingle_hashes, word_spans
from bidmetrics.session import stored_in_checkpoints

LEAST_WORDS = 50
LARGEST_REPEATED_PERCENT = 50  # words in repeated three-word windows, of all words
LEAST_DOCUMENTS = 6  # a line in fewer texts of its host is never removed
LEAST_SHARE = 0.01  # of a host's texts that hold a line, for it to be removed
LEAST_LEFT = 0.5  # share of a document's words that its removed lines must leave

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[ord("A") : ord("Z") + 1] += 32
_NORMAL[ord("0") : ord("9") + 1] = ord("0")
_NORMAL[_SPACE] = 32

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FACTS = ", ".join(["host string", "text_key bigint", *[f"{c} bigint" for c in _COUNTS], "lines array<bigint>", "line_numbers array<int>", "line_words array<int>"])


def _copies(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs again in its row, and whether it occurred before."""
    own = mixed(keys ^ mixed(rows.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again | before, before


def _summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, data, bounds in pieces(batches):
        rows = np.arange(piece.num_rows)
        starts, ends, offsets = word_spans(data, bounds, ~_SPACE)
        word_row = np.repeat(rows, np.diff(offsets))
        raw = Hasher(data)

        windows, at, window_offsets = shingle_hashes(raw.of(starts, ends), offsets, 3)
        repeated, _ = _copies(windows, np.repeat(rows, np.diff(window_offsets)))
        change = np.zeros(len(starts) + 3, np.int64)
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + 3, -1)

        # Lines with a word: the first word of each, and the whole line around it.
        breaks = np.flatnonzero(data == 10)
        word_line = np.searchsorted(breaks, starts)
        first = np.flatnonzero(np.append(True, (np.diff(word_line) > 0) | (np.diff(word_row) > 0))[: len(starts)])
        row, line = word_row[first], word_line[first]
        begin = np.maximum(np.append(0, breaks + 1)[line], bounds[row])
        stop = np.minimum(np.append(breaks, len(data))[line], bounds[row + 1])
        _, seen = _copies(raw.of(begin, stop), row)
        line_offsets = np.searchsorted(row, np.arange(piece.num_rows + 1))

        # The same lines with one blank between words, so that equal normalised lines are equal bytes.
        normal = _NORMAL[data]
        kept = ~_SPACE[data]
        kept[1:] |= kept[:-1]
        place = np.append(0, np.cumsum(kept))
        last = np.append(first, len(starts))[1:] - 1
        lines = Hasher(normal[kept]).of(place[starts[first]], place[ends[last]])

        leads = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        counts = [
            np.diff(offsets),
            per_row(np.add, leads[ends] - leads[starts], offsets),
            _summed(_SYMBOL[data], bounds),
            _summed(seen, line_offsets),
            _summed(np.cumsum(change[: len(starts)]) > 0, offsets),
        ]
        number = line - np.searchsorted(breaks, bounds[row])
        lists = [(lines.view(np.int64), pa.int64()), (number, pa.int32()), (last - first + 1, pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [
                *[piece.column(c) for c in piece.schema.names if c != "text"],
                *[pa.array(c, pa.int64()) for c in counts],
                *[pa.ListArray.from_arrays(pa.array(line_offsets, pa.int32()), pa.array(v, kind)) for v, kind in lists],
            ],
            [*[c for c in piece.schema.names if c != "text"], *_COUNTS, "lines", "line_numbers", "line_words"],
        )


def _line_key() -> F.Column:
    return F.xxhash64("host", "line")


def frequent_lines(facts: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_share: float = LEAST_SHARE) -> DataFrame:
    """``line_key, n_documents`` of the lines that stand in too many distinct texts of one host."""
    texts = facts.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    held = facts.select("host", "text_key", F.explode("lines").alias("line")).select("host", _line_key().alias("line_key"), "text_key")
    counted = held.distinct().groupBy("host", "line_key").agg(F.count("*").alias("n_documents")).where(F.col("n_documents") >= least_documents)
    above = F.col("n_documents") >= least_share * F.col("host_documents")
    return counted.join(texts, counted["host"].eqNullSafe(texts["host"])).where(above).select("line_key", "n_documents")


def quality_report(
    documents: DataFrame,
    host: str = "source",
    least_words: int = LEAST_WORDS,
    largest_repeated_percent: int = LARGEST_REPEATED_PERCENT,
    least_documents: int = LEAST_DOCUMENTS,
    least_share: float = LEAST_SHARE,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """One row for each document with its counts, the lines to remove from it and the verdict.

    ``documents`` has ``doc_id``, ``text`` and the ``host`` column; others are ignored. Words are separated by
    ASCII white space. The columns are ``doc_id``; ``host``; ``text_key``, a hash of the text; ``n_words``;
    ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines
    with a word that equal an earlier one; ``n_repeat_words``, words in three-word windows found twice or more
    in the text; ``removed_lines``, numbers from 0 of the lines that too many texts of the host hold;
    ``removed_words``, their words; ``base_failed`` (too few words, or too many repeated) and ``kept``, false
    if that holds or the removed lines leave less than ``least_left`` of the words.

    Null and empty texts have no words and fail. Copies of a text count as one document of their host, so they
    don't make their own lines frequent. Documents without a host are together one host. Repeated rows each
    have their row.
    """
    columns = documents.select(
        F.col("doc_id"), F.col(f"`{host}`").cast("string").alias("host"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text"
    )
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_FACTS}"
    facts = stored_in_checkpoints(columns.mapInArrow(_measured, schema).withColumn("row", F.monotonically_increasing_id()), "line-facts")
    frequent = stored_in_checkpoints(frequent_lines(facts, least_documents, least_share), "frequent-lines")
    lines = facts.select("host", "row", F.explode(F.arrays_zip("lines", "line_numbers", "line_words")).alias("l"))
    lines = lines.select("row", "host", F.col("l.lines").alias("line"), F.col("l.line_numbers").alias("number"), F.col("l.line_words").alias("words"))
    removed = (
        lines.withColumn("line_key", _line_key()).join(frequent, "line_key").groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("number")).alias("removed_lines"))
    )
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > largest_repeated_percent * F.col("n_words"))
    return (
        facts.drop("lines", "line_numbers", "line_words").join(removed, "row", "left").drop("row")
        .withColumns({"removed_words": F.coalesce("removed_words", F.lit(0)), "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>"))})
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words")))
    )


def without_frequent_lines(documents: DataFrame, host: str = "source") -> DataFrame:
    """The kept documents with all their columns, the text without the lines that too many texts of the host hold."""
    report = quality_report(documents, host).where("kept").select("host", "text_key", "removed_lines").dropDuplicates(["host", "text_key"])
    report = report.toDF("_host", "_text_key", "_removed_lines")
    same = F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == report["_text_key"]
    joined = documents.join(report, same & documents[host].cast("string").eqNullSafe(report["_host"]))
    left = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_removed_lines", i))
    return joined.withColumn("text", F.array_join(left, "\n")).select(*[F.col(f"`{c}`") for c in documents.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; its source counts as its host."""
    report = quality_report(read_table(spark, folder, "documents"))
    return report.select("doc_id", *_COUNTS, "base_failed", "kept", F.col("removed_words").cast("bigint").alias("removed_words"))
