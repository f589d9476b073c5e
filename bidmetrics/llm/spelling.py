"""Spelling variants: words of a corpus one edit apart, and the common form that each rare one goes back to.

The words are put into blocked Bloom filters, one shard for each word length, and sent to all tasks. Every
word generates its edits, which differ from it by one deleted or one replaced letter, and probes the shards of
their lengths. Only edits that a filter holds leave the task; a join with the vocabulary drops those that are
no words. An inserted letter is a deleted one seen from the longer word, so each pair is found once.

A filter has three bytes for each word. Beyond ``FILTER_BYTES`` the shards are sent in several passes, so what
reaches a task is bounded whatever the vocabulary. No word can have more neighbours than it has edits, so no
join key is crowded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import BYTE_VALUES, mixed, read_table
from bidmetrics.session import stored_in_checkpoints

LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_RATIO = 5  # a word's form is at least so many times as common
TYPO_SHARE = 199  # one occurrence in so many loses a letter
FILTER_BYTES = 16 << 20  # of the filters sent in one pass

RUNS = "([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters that words consist of once A-Z are lowered, as Latin-1 bytes.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)

_BLOCKS_PER_WORD = 3 / 8  # blocks of 64 bits
_MARKS = 5  # bits that a word sets in its block
_LONG = 64  # words of so many letters or more share one shard
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_CELLS = 1 << 18  # letters looked at together


def words_with_typos(documents: DataFrame, typo_share: int = TYPO_SHARE) -> DataFrame:
    """Every run of letters as ``word``, A-Z lowered, with one occurrence in ``typo_share`` losing a letter.

    Which occurrences and which letter follow from a checksum of the document's id and the word.
    """
    runs = documents.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
        F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUNS), F.lit(1))).alias("run"),
    )
    check = F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary"))
    at = F.pmod("check", F.char_length("run")).cast("int")
    shorter = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.char_length("run")))
    return runs.withColumn("check", check).select(F.when(F.col("check") % typo_share == 0, shorter).otherwise(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and common enough."""
    return words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


@dataclass(frozen=True)
class Shards:
    """Where the filter of each word length lies among all blocks; lengths are capped at ``_LONG``."""

    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int]) -> Shards:
        sizes = np.zeros(_LONG + 1, np.int64)
        for length, count in counts.items():
            sizes[length] = math.ceil(count * _BLOCKS_PER_WORD)
        return cls(np.cumsum(sizes) - sizes, sizes)

    @property
    def total(self) -> int:
        return int(self.sizes.sum())

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hashed word of a length, which has a shard, and the bits it sets there."""
        length = min(length, _LONG)
        spread = mixed(hashes)
        blocks = self.first[length] + ((spread >> np.uint64(32)) * np.uint64(self.sizes[length]) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(spread), np.uint64)
        for k in range(_MARKS):
            bits |= np.uint64(1) << (spread >> np.uint64(6 * k) & np.uint64(63))
        return blocks, bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length, as their row numbers and a matrix of letters."""
    letters = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.array([len(w) for w in letters], np.int64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, _CELLS // int(size))
        for some in (rows[i : i + step] for i in range(0, len(rows), step)):
            yield some, np.frombuffer(b"".join(letters[i] for i in some), np.uint8).reshape(len(some), size)


def _weights(size: int) -> np.ndarray:
    out = np.full(size, _FACTOR, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _marker(shards: Shards):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word")):
                hashes = (BYTE_VALUES[letters] * _weights(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                blocks, bits = shards.place(hashes, letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(bits.view(np.int64))], ["block", "bits"])

    return run


def edits_found(letters: np.ndarray, shards: Shards, blocks: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of words of one length that the filter may hold: row numbers, and the edited words' letters.

    ``blocks`` are the filter's blocks from number ``start``. Edits are all words with one letter deleted, or
    replaced by a later one of ``LETTERS``.
    """
    size = letters.shape[1]

    def held(hashes: np.ndarray, length: int) -> np.ndarray:
        at, bits = shards.place(hashes, length)
        here = np.flatnonzero((at >= start) & (at < start + len(blocks)))
        return here[blocks[at[here] - start] & bits[here] == bits[here]]

    weights = _weights(size)
    parts = BYTE_VALUES[letters] * weights
    before = np.cumsum(parts, axis=1, dtype=np.uint64)
    whole = before[:, -1:]
    if size > 1 and shards.sizes[min(size - 1, _LONG)]:
        # Of equal letters in a row only the first is deleted, as the results are the same.
        fresh = np.ones(letters.shape, bool)
        fresh[:, 1:] = letters[:, 1:] != letters[:, :-1]
        row, at = np.nonzero(fresh)
        found = held((before - parts + (whole - before) * _INVERSE)[row, at], size - 1)
        row, at = row[found], at[found]
        if len(row):
            kept = np.arange(size - 1)[None, :]
            yield row, letters[row[:, None], kept + (kept >= at[:, None])]
    if shards.sizes[min(size, _LONG)]:
        for letter in LETTERS:
            row, at = np.nonzero(letters < letter)
            found = held(whole[row, 0] + (BYTE_VALUES[letter] - BYTE_VALUES[letters[row, at]]) * weights[at], size)
            row, at = row[found], at[found]
            if len(row):
                edited = letters[row]
                edited[np.arange(len(row)), at] = letter
                yield row, edited


def _prober(shards: Shards, blocks: np.ndarray, start: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch.column("word")):
                for row, edited in edits_found(letters, shards, blocks, start):
                    edits = pa.array([e.tobytes().decode("latin-1") for e in edited], pa.string())
                    found = batch.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_arrays([found.column("word"), found.column("n"), edits], ["word", "n", "edit"])

    return run


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words one edit apart, once each: ``word, n, near, near_n``.

    ``words`` has distinct ``word`` of the letters of ``LETTERS``, and ``n``; it is read several times.
    """
    lengths = words.groupBy(F.least(F.char_length("word"), F.lit(_LONG)).alias("length")).count().collect()
    shards = Shards.of({r["length"]: r["count"] for r in lengths})
    marks = words.select("word").mapInArrow(_marker(shards), "block bigint, bits bigint").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    passes = max(1, math.ceil(shards.total * 8 / filter_bytes))
    if passes > 1:
        marks = stored_in_checkpoints(marks, "word-filters")
    step = math.ceil(shards.total / passes)
    candidates = []
    for start in range(0, max(1, shards.total), max(1, step)):
        part = marks.where(F.col("block").between(start, start + step - 1)).toArrow()
        blocks = np.zeros(min(step, shards.total - start), np.uint64)
        blocks[part.column("block").to_numpy() - start] = part.column("bits").to_numpy().view(np.uint64)
        candidates.append(words.mapInArrow(_prober(shards, blocks, start), "word string, n bigint, edit string"))
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return reduce(DataFrame.unionByName, candidates).join(near, F.col("edit") == F.col("near")).drop("edit")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The last form that each word leads to, doubling the distance looked ahead each time.

    Each form is ``FORM_RATIO`` times as common as the one before, which bounds how many can follow each other.
    """
    steps = math.log(max(most, 1), FORM_RATIO)
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        found = stored_in_checkpoints(found, "word-roots")
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found


def spelling_groups(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """For each word its more common variant one edit away, and the root these lead to.

    ``words`` has distinct ``word`` (see ``near_words``) and ``n``. Columns: ``word``; ``form``, the most common
    near word (of equally common ones the first in code-point order) if it is at least ``FORM_RATIO`` times as
    common, else null; ``root``, the last word that forms lead to, the word itself if it has none; ``n``;
    ``n_near``, how many words are one edit away; ``form_n``. An empty table gives no rows.
    """
    words = stored_in_checkpoints(words.select("word", "n"), "vocabulary")
    pairs = near_words(words, filter_bytes)
    sides = F.array(
        F.struct(F.col("word"), (-F.col("near_n")).alias("rarity"), F.col("near")),
        F.struct(F.col("near").alias("word"), (-F.col("n")).alias("rarity"), F.col("word").alias("near")),
    )
    best = pairs.select(F.explode(sides).alias("s")).groupBy("s.word").agg(F.count("*").alias("n_near"), F.min(F.struct("s.rarity", "s.near")).alias("best"))
    is_form = -F.col("best.rarity") >= FORM_RATIO * F.col("n")
    known = stored_in_checkpoints(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rarity")).alias("form_n"),
        ),
        "word-forms",
    )
    most = known.agg(F.max("n")).first()[0] or 0
    roots = _roots(known.where(F.col("form").isNotNull()), most)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the documents, some of which get a letter deleted first."""
    return spelling_groups(vocabulary(words_with_typos(read_table(spark, folder, "documents"))))
