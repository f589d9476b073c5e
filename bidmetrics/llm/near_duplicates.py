"""Near-duplicate documents: all pairs of texts whose five-word shingles have a Jaccard similarity of 0.8.

Candidates come from a MinHash LSH forest. A text's signature gives one label per tree, a sequence of
minhashes, and each tree sorts the labels like the leaves of a prefix trie. Texts that share the
beginning of a label are neighbours there. How long a shared beginning must be follows from the wanted
recall: it starts at the full label and is shortened until a pair at the threshold is met in some
tree with that probability.

Neighbours whose signatures agree in half of their places are joined into families, and every family is
compared in full: shingle sets are built from the texts and all pairs counted, so a pair missed by the
trees is still found when both texts belong to the family. Big families are cut into blocks, and each
pair of blocks is a task's work; tasks give the number of links of each text and a few links that hold
groups together, never all pairs.

Texts from one template can form a very large family without any link in it. Families of many blocks are
therefore parted first. Of two linked texts, each has one of its rarest shingles in common with the other:
at a similarity of 0.8, all but the rarest fifth of a set, and one more, can't hold four fifths of it. Only
texts that such shingles connect are compared. This loses no link.

Texts with the same words are one node with a count, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import (
    column_bytes,
    mixed,
    packed,
    per_row,
    pieces,
    read_table,
    shingle_hashes,
    unpacked,
    whole_groups,
    word_hashes,
)
from bidmetrics.operators.components import component_labels
from bidmetrics.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999

HASHES = 64
TREES = 24
LABEL = 10  # minhashes in a full label
FAMILY_LIKENESS = 0.5  # share of equal minhashes that joins neighbours into a family
BLOCK_WORDS = 600_000  # words of a family that one side of a comparison holds
BLOCK_TEXTS = 2_000  # texts of a family that one side holds, as two sides make a table of all with all
WHOLE_BLOCKS = 2  # families of more blocks are parted by their rare shingles before texts are compared
COUNTERS = 1 << 20  # counters that tell rare shingles from common ones; shingles can share one

_FACTORS = mixed(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)
_TREE_HASHES = np.stack([np.random.default_rng(tree).permutation(HASHES)[:LABEL] for tree in range(TREES)])


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest shared beginning of labels that finds a pair of this similarity with this recall."""
    for length in range(LABEL, 0, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    return 1


def _signed(length: int):
    """Tasks' work: word count, a hash of the word sequence, minhashes and tree labels of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, bounds in pieces(batches):
            words, offsets = word_hashes(data, bounds)
            counts = np.diff(offsets)
            place = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
            marks = mixed(per_row(np.add, mixed(words + mixed(place.astype(np.uint64))), offsets) + counts.astype(np.uint64))
            shingles, _, starts = shingle_hashes(words, offsets, SHINGLE_WORDS)
            least = np.stack([per_row(np.minimum, (shingles * f) >> np.uint64(32), starts) for f in _FACTORS], axis=1)
            labels = np.zeros((piece.num_rows, TREES), np.uint64)
            for tree, chosen in enumerate(_TREE_HASHES):
                shared = np.full(piece.num_rows, tree, np.uint64)
                for k in chosen[:length]:
                    shared = mixed(shared * np.uint64(31) + least[:, k])
                # The shared beginning above, then some bits of the minhashes that follow it.
                label = shared >> np.uint64(24)
                for k in chosen[length : length + 3]:
                    label = label << np.uint64(8) | mixed(least[:, k]) & np.uint64(255)
                labels[:, tree] = label << np.uint64(8 * max(0, 3 - (LABEL - length)))
            has_words = counts > 0
            listed = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(has_words * TREES)), pa.int32()), pa.array(labels[has_words].ravel().view(np.int64))
            )
            signature = [row.tobytes() for row in mixed(least).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    piece.column("key"),
                    pa.array(marks.view(np.int64)),
                    pa.array(counts),
                    pa.array(signature, pa.binary()),
                    listed,
                ],
                ["doc_id", "key", "mark", "n_words", "signature", "labels"],
            )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts next to each other, or next but one, in a sorted tree with a shared beginning.

    The first two leaves and the last two have neighbours outside the range that a task reads. They are given
    as rows of their own, with a label and without a partner.
    """
    names = ["a", "b", "label"]
    last = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
    first = last
    for batch in batches:
        if len(first[0]) < 2:
            first = [np.append(old, batch.column(i).to_numpy()[:2])[:2] for i, old in enumerate(first)]
        label, mark = (np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate(last))
        shared = label.view(np.uint64) >> np.uint64(24)
        pairs = [np.zeros((0, 2), np.int64)]
        for apart in (1, 2):
            same = (shared[apart:] == shared[:-apart]) & (mark[apart:] != mark[:-apart])
            pairs.append(np.stack([mark[:-apart][same], mark[apart:][same]], axis=1))
        both = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.nulls(len(both), pa.int64())], names)
        last = [label[-2:], mark[-2:]]
    label, mark = (np.concatenate(ends) for ends in zip(first, last))
    yield pa.RecordBatch.from_arrays([pa.array(mark), pa.nulls(len(mark), pa.int64()), pa.array(label)], names)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree in enough places."""
    for batch in batches:
        left, right = (column_bytes(batch.column(c))[0].reshape(-1, HASHES) for c in ("left", "right"))
        near = (left == right).mean(axis=1) >= FAMILY_LIKENESS
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Packed texts in pieces, with the row and the hash of every distinct shingle."""

    def opened() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                few = batch.slice(start, 64)
                texts = pa.array([text for _, text in unpacked(iter([few]))], pa.binary())
                yield pa.RecordBatch.from_arrays([few.column("mark"), few.column("family"), texts], ["mark", "family", "text"])

    for piece, data, bounds in pieces(opened()):
        shingles, _, starts = shingle_hashes(*word_hashes(data, bounds), SHINGLE_WORDS)
        row = np.repeat(np.arange(piece.num_rows), np.diff(starts))
        order = np.lexsort((shingles, row))
        shingles, row = shingles[order], row[order]
        once = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        yield piece, row[once], shingles[once]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task have the shingles of each counter."""
    total = np.zeros(COUNTERS, np.int64)
    for _, _, shingles in _shingle_sets(batches):
        total += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "texts"])


def _rarest(texts: np.ndarray, similarity: float):
    """The rarest shingles of each text, one of which any linked text has among its own; ``texts`` has the counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, row, shingles in _shingle_sets(batches):
            common = texts[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((shingles, common, row))
            row, shingles, common = row[order], shingles[order], common[order]
            sizes = np.bincount(row, minlength=piece.num_rows)
            place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
            needed = sizes - np.ceil(similarity * sizes - 1e-6) + 1
            kept = (place < needed[row]) & (common > 1)  # a shingle of one text connects nothing
            taken = piece.select(["mark", "family"]).take(pa.array(row[kept]))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(shingles[kept].view(np.int64))], ["mark", "family", "shingle"])

    return run


def _overlaps(shingles: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many distinct shingles each two rows share; the diagonal has the rows' sizes."""
    order = np.lexsort((row, shingles))
    shingles, row = shingles[order], row[order]
    once = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    shingles, row = shingles[once], row[once]
    sizes = np.bincount(row, minlength=rows)
    number = np.cumsum(np.append(True, shingles[1:] != shingles[:-1])[: len(row)]) - 1
    shared = np.bincount(number)[number] > 1
    row, number = row[shared], np.unique(number[shared], return_inverse=True)[1]
    total = np.zeros((rows, rows), np.float32)
    for start in range(0, int(number.max(initial=-1)) + 1, 4096):
        own = slice(*np.searchsorted(number, [start, start + 4096]))
        table = np.zeros((rows, 4096), np.float32)
        table[row[own], number[own] - start] = 1
        total += table @ table.T
    total[np.arange(rows), np.arange(rows)] = sizes
    return total


def _linked(similarity: float):
    """Compare the texts of each block, or of two blocks with each other."""

    def compare(table: pa.Table, shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = table.num_rows
        mark, copies, block = (table.column(c).to_numpy() for c in ("mark", "copies", "block"))
        common = _overlaps(shingles, np.repeat(np.arange(rows), np.diff(starts)), rows)
        sizes = np.diagonal(common)
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        if table.column("left")[0] != table.column("right")[0]:
            linked &= block[:, None] != block[None, :]
        links = linked @ copies
        root = np.arange(rows)
        while True:  # the smallest row that links reach
            nearest = np.minimum(root, np.where(linked, root[None, :], rows).min(axis=1, initial=rows))
            nearest = nearest[nearest]
            if (nearest == root).all():
                break
            root = nearest
        return mark, links, mark[root]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, ["family", "left", "right"]):
            texts = pa.array([text for _, text in unpacked(iter(table.to_batches()))], pa.binary())
            hashes, offsets = word_hashes(*column_bytes(texts))
            shingles, _, starts = shingle_hashes(hashes, offsets, SHINGLE_WORDS)
            out = [
                compare(table.slice(a, b - a), shingles[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                for a, b in zip(groups[:-1], groups[1:])
            ]
            mark, links, root = (np.concatenate(parts) for parts in zip(*out))
            found = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(mark[found]), pa.array(links[found].astype(np.int64)), pa.array(root[found])], ["mark", "links", "root"]
            )

    return run


def _blocks(members: DataFrame) -> DataFrame:
    """``family, blocks``: into how many blocks each family is cut; a text alone is no family."""
    sides = F.greatest(F.sum("n_words") / BLOCK_WORDS, F.count(F.lit(1)) / BLOCK_TEXTS)
    sized = members.groupBy("family").agg(F.ceil(sides).cast("int").alias("blocks"), F.count(F.lit(1)).alias("texts"))
    return cut_lineage(sized.where("texts > 1").select("family", "blocks"))


def _parted(members: DataFrame, crowded: DataFrame, travelling: DataFrame, similarity: float) -> DataFrame:
    """The members with the ``crowded`` families replaced by smaller ones that hold all of their links."""
    inside = members.join(crowded, "family", "left_semi")
    texts = cut_lineage(travelling.join(inside.select("key", "mark", "family"), "key").select("mark", "family", "size", "packed"))
    counted = texts.mapInArrow(_counted, "counter bigint, texts bigint").groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    counters = np.zeros(COUNTERS, np.int64)
    counters[counted.column("counter").to_numpy()] = counted.column("texts").to_numpy()
    rarest = texts.mapInArrow(_rarest(counters, similarity), "mark bigint, family bigint, shingle bigint")
    # Texts and shingles are the nodes of one graph, so a frequent shingle makes no pairs.
    parts = component_labels(rarest.select("mark", F.xxhash64("family", "shingle").alias("shared"))).toDF("mark", "part")
    smaller = inside.join(parts, "mark").withColumn("family", F.col("part")).drop("part")
    return cut_lineage(members.join(crowded, "family", "left_anti").unionByName(smaller))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies`` for every document.

    ``documents`` has ``doc_id`` and ``text``. Two documents are linked if the Jaccard similarity of their
    sets of five-word shingles is at least ``similarity`` (a text of fewer words has one shingle).
    ``n_links`` counts the documents linked to this one, ``n_copies`` those of them with the same words;
    ``class_id`` is the smallest id among all that links connect, itself included. Texts without words, null
    ones included, are copies of each other. Repeated rows are documents of their own.
    """
    return _grouped(documents, similarity, recall).select("doc_id", "class_id", "n_links", "n_copies")


def _grouped(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The columns of ``near_duplicates``, with ``key``, a hash of id and text, and ``class``, which no other group has."""
    shuffled = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )
    fields = "doc_id bigint, key bigint, mark bigint, n_words bigint, signature binary, labels array<bigint>"
    signed = cut_lineage(keyed.mapInArrow(_signed(prefix_length(similarity, recall)), fields))
    nodes = cut_lineage(
        signed.groupBy("mark").agg(
            F.min("key").alias("key"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.max("n_words").alias("n_words")
        )
    )
    # One row of each text, with its signature.
    distinct = cut_lineage(signed.join(nodes.select("mark", "key"), ["mark", "key"]).select("mark", "signature", "labels"))

    leaves = distinct.select(F.explode("labels").alias("label"), "mark")
    neighbours = cut_lineage(
        leaves.repartitionByRange(shuffled, "label", "mark").sortWithinPartitions("label", "mark")
        .mapInArrow(_neighbours, "a bigint, b bigint, label bigint").distinct()
    )
    # Where two ranges meet: four leaves of each range, so one task takes them all.
    edges = neighbours.where("b IS NULL").select("label", F.col("a").alias("mark"))
    across = edges.repartition(1).sortWithinPartitions("label", "mark").mapInArrow(_neighbours, "a bigint, b bigint, label bigint")
    pairs = neighbours.unionByName(across).where("b IS NOT NULL").select("a", "b").distinct()
    signatures = distinct.select("mark", "signature")
    close = (
        pairs.join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
        .mapInArrow(_alike, "a bigint, b bigint")
    )
    families = cut_lineage(component_labels(close).toDF("mark", "family"))

    travelling = keyed.select("key", "text").mapInArrow(packed, "key bigint, size bigint, packed binary")
    members = families.join(nodes, "mark")
    blocks = _blocks(members)
    crowded = blocks.where(F.col("blocks") > WHOLE_BLOCKS).select("family")
    if crowded.head(1):
        members = _parted(members, crowded, travelling, similarity)
        blocks = _blocks(members)
    block = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    dealt = (
        members.join(blocks, "family")
        .withColumn("block", block)
        .select("key", "mark", "copies", "family", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", "mark", "copies", "family", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
        .groupBy("key", "mark", "copies")
        .agg(F.collect_set(F.struct("family", "left", "right", "block")).alias("work"))
    )
    work = (
        travelling.join(dealt, "key").select("mark", "copies", "size", "packed", F.inline("work"))
        .dropDuplicates(["mark", "family", "left", "right"])
        .repartition(shuffled, "family", "left", "right").sortWithinPartitions("family", "left", "right", "mark")
    )
    linked = cut_lineage(work.mapInArrow(_linked(similarity), "mark bigint, links bigint, root bigint"))

    links = linked.groupBy("mark").agg(F.sum("links").alias("links"))
    classes = component_labels(linked.select("mark", "root")).toDF("mark", "class")
    known = cut_lineage(
        nodes.join(links, "mark", "left").join(classes, "mark", "left").select(
            "mark", "first_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class", "mark").alias("class")
        )
    )
    first = known.groupBy("class").agg(F.min("first_id").alias("class_id"))
    return signed.select("doc_id", "key", "mark").join(known.join(first, "class"), "mark").select(
        "doc_id", "key", "class", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies")
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of those that links connect, the one with the smallest id stays.

    A document without an id stays only if its group has none with one. Unrelated documents with one id, or
    without any, all stay; of rows with the same id and text one does. Null, empty and wordless texts are
    copies of each other. Columns stay as they are.
    """
    found = _grouped(documents.select("doc_id", "text"))
    rows = found.groupBy("class", "key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key", "rows")).alias("first")
    chosen = cut_lineage(rows.groupBy("class").agg(first).select(F.col("first.key").alias("kept_key"), F.col("first.rows").alias("rows")))
    kept = documents.join(chosen, F.xxhash64(documents["doc_id"], documents["text"]) == chosen["kept_key"], "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]) if chosen.where("rows > 1").head(1) else kept


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and how many documents it is linked to."""
    return near_duplicates(read_table(spark, folder, "documents"))
