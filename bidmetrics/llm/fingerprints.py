"""Document fingerprints: a quartile bucket digest whose distance follows how much two texts differ.

All triplets of a text's bytes (neighbours, and two gapped forms in a window of four) are hashed
into 256 buckets. The digest stores for each bucket the quartile its count falls in, two bits each,
after one byte for the logarithm of the length. Texts that share most of their content have
digests that differ in few buckets; equal texts have equal digests.

``neighbour_fingerprints`` also compares each document with the next one in id order and with a
text made of both. Documents are dealt into ranges of ids with one shuffle; the first document of a
range is also sent to the range before it, so no task needs more than its own range, read in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import PIECE_BYTES, pieces, read_table

BUCKETS = 256
LENGTH_WEIGHT = 12  # difference of one length class, as much as two buckets apart by a lot
MOST_DIFFERENCE = BUCKETS * 6 + LENGTH_WEIGHT * 16

_TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))


def digests(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Digest bytes, one row of 65 per document. Texts under four bytes have empty buckets."""
    rows = len(bounds) - 1
    lengths = np.diff(bounds)
    counts = np.zeros(rows * BUCKETS, np.int64)
    if len(data) > 3:
        row = np.repeat(np.arange(rows, dtype=np.int32), lengths)
        inside = row[:-3] == row[3:]
        base = (row[:-3] * np.int32(BUCKETS))[inside]
        wide = data.astype(np.uint32)
        for salt, (a, b, c) in enumerate(_TRIPLETS):
            size = len(data) - 3
            h = (wide[a : a + size] * np.uint32(0x9E3779B1)) ^ (wide[b : b + size] * np.uint32(0x85EBCA77))
            h = (h ^ (wide[c : c + size] * np.uint32(0xC2B2AE3D)) ^ np.uint32(salt)) * np.uint32(0x27D4EB2F)
            counts += np.bincount(base + (h >> np.uint32(24)).astype(np.int32)[inside], minlength=rows * BUCKETS)
    table = counts.reshape(rows, BUCKETS)
    ordered = np.sort(table, axis=1)
    codes = np.zeros((rows, BUCKETS), np.uint8)
    for quarter in (1, 2, 3):
        codes += table > ordered[:, quarter * BUCKETS // 4 - 1, None]
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    size = np.minimum(255, np.round(np.log2(lengths + 1.0) * 8)).astype(np.uint8)
    return np.concatenate([size[:, None], packed], axis=1)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling to 0 at the largest difference score, row by row."""
    total = np.minimum(16, np.abs(left[:, 0].astype(int) - right[:, 0].astype(int)) / 8) * LENGTH_WEIGHT
    for shift in (0, 2, 4, 6):
        apart = np.abs((left[:, 1:] >> shift & 3).astype(np.int8) - (right[:, 1:] >> shift & 3).astype(np.int8))
        total = total + np.where(apart == 3, 6, apart).sum(axis=1)
    return 1.0 - total / MOST_DIFFERENCE


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer(b"".join(texts), np.uint8), bounds


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint`` (hex) of every document; null texts count as empty. No shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in pieces(batches, "text"):
            found = [row.tobytes().hex() for row in digests(data, bounds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_column)


def _edited(text: str, following: str) -> bytes:
    """The text with its last half replaced by the start of the following text."""
    half = len(text) // 2
    return (text[: len(text) - half] + following[:half]).encode()


_NEIGHBOUR_FIELDS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def neighbour_fingerprints(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of each document and of its text edited with that of the next document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. The next document is the
    one with the next larger id (ties by text), after the last the first; a single document follows
    itself. Null ids come first, null texts are empty. The edited text has its last half (rounded
    down, in code points) replaced by as many of the next document's first code points, or by all of
    them. ``near_edited`` and ``near_next`` are likenesses between 0 and 1.
    """
    spark = documents.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    shares = [i / ranges for i in range(ranges)]
    # As many ids as there are ranges: percentiles of a column are values that occur in it.
    cuts, lowest, nulls = rows.agg(
        F.percentile_approx("doc_id", shares, 100 * ranges),
        F.min("doc_id"),
        F.count_if(F.col("doc_id").isNull()),
    ).first()
    bounds = np.array(sorted({*(cuts or []), lowest} - {None, lowest}), dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each row its range; rows that open a range also close the one before, as ``ahead``."""
        for batch in batches:
            ids = batch.column(0)
            missing = ids.is_null().to_numpy(zero_copy_only=False)
            values = ids.fill_null(0).to_numpy()
            part = np.where(missing, 0, np.searchsorted(bounds, values, side="right"))
            opens = ~missing & np.isin(values, bounds)
            first = missing if nulls else ~missing & (values == lowest)
            rows_at = np.arange(batch.num_rows)
            take = np.concatenate([rows_at, rows_at[opens], rows_at[first]])
            home = np.concatenate([part, part[opens] - 1, np.full(first.sum(), len(bounds))])
            ahead = np.repeat([0, 1, 2], [batch.num_rows, opens.sum(), first.sum()])
            if len(take) == batch.num_rows:
                columns = [ids, batch.column(1)]
            else:
                columns = batch.take(pa.array(take)).columns
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(home, pa.int32()), pa.array(ahead, pa.int32())], ["doc_id", "text", "part", "ahead"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(run: list[tuple]) -> pa.RecordBatch:
            # run: (id, text, following text); the digests of all three texts are made together.
            own = digests(*_joined([t.encode() for _, t, _ in run]))
            after = digests(*_joined([f.encode() for _, _, f in run]))
            texts = [_edited(t, f) for _, t, f in run]
            edited = digests(*_joined(texts))
            return pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([i for i, _, _ in run], pa.int64()),
                    "n_chars": pa.array([len(t) for _, t, _ in run], pa.int64()),
                    "edited_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
                    "fingerprint": [x.tobytes().hex() for x in own],
                    "edited_fingerprint": [x.tobytes().hex() for x in edited],
                    "near_edited": likeness(own, edited),
                    "near_next": likeness(own, after),
                }
            )

        waiting: tuple | None = None  # the last row read: its range, whether it is only looked at, id, text
        run: list[tuple] = []
        size = 0
        for batch in batches:
            for piece, _, _ in pieces(iter([batch]), "text"):
                texts = piece.column("text").to_pylist()
                for part, ahead, doc, text in zip(
                    piece.column("part").to_pylist(), piece.column("ahead").to_pylist(), piece.column("doc_id").to_pylist(), texts
                ):
                    text = text or ""
                    if waiting and waiting[0] == part and not waiting[1]:
                        run.append((waiting[2], waiting[3], text))
                        size += len(waiting[3])
                    waiting = (part, ahead, doc, text)
                    if size > PIECE_BYTES // 2:
                        yield result(run)
                        run, size = [], 0
        if run:
            yield result(run)

    dealt = rows.mapInArrow(deal, "doc_id bigint, text string, part int, ahead int")
    ordered = dealt.repartitionById(ranges, "part").sortWithinPartitions("part", "ahead", "doc_id", "text")
    return ordered.mapInArrow(compare, _NEIGHBOUR_FIELDS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to its edited text and to the next one."""
    return neighbour_fingerprints(read_table(spark, folder, "documents"))
