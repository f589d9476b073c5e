"""Ranked lexical search: the best documents for each query, found by MaxScore with bounds for pairs of terms.

Documents are indexed in segments of a few thousand. A segment lists, for each query term, its documents with
the term's impact on their scores. It also stores, for pairs of frequent terms of one query, the largest joint
impact over the documents that hold both, which is often far below the sum of the two terms' own maxima.

A search orders a query's terms by their largest impact. The weakest ones whose bounds, combined over pairs,
stay below the score that is needed can't bring in a document by themselves; only documents of the other terms
are scored, and dropped once what is left can't lift them enough. Scores needed come from a search of some
segments first, so that every later task returns only documents that may be among the best. No document with
a sufficient score is ever skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidmetrics.llm.text import pieces, read_table, word_hashes
from bidmetrics.session import stored_in_checkpoints

MOST_RESULTS = 50
LENGTH_PERCENT = 50  # how much a document's length counts
SEGMENT_DOCUMENTS = 4096
SEGMENT_POSTINGS = 1 << 20
PAIRED_TERMS = 8  # the most frequent terms of a query that have joint bounds
FIRST_SEGMENTS = 16  # one segment in so many is searched first, for the scores needed
BLOCK_BYTES = 4 << 20  # query text searched in one pass over the documents

_POSTINGS = "n_docs bigint, n_terms bigint, docs array<bigint>, lengths array<bigint>, terms array<int>, sizes array<int>, places array<int>, counts array<int>"
_INDEX = "docs array<bigint>, terms array<int>, sizes array<int>, places array<int>, impacts array<bigint>, joint array<bigint>"


@dataclass
class Queries:
    """The queries of one pass: ids, all their terms as ascending hashes, and the term numbers of each."""

    ids: pa.Array
    terms: np.ndarray
    own: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table) -> Queries:
        """``items`` has ``item_id`` and ``text``; rows with the same id are one query."""
        by_id: dict = {}
        for piece, data, bounds in pieces(iter(items.select(["item_id", "text"]).to_batches())):
            words, offsets = word_hashes(data, bounds)
            for row, item in enumerate(piece.column("item_id").to_pylist()):
                by_id.setdefault(item, []).append(words[offsets[row] : offsets[row + 1]])
        own = [np.unique(np.concatenate(parts)) for parts in by_id.values()]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
        return cls(pa.array(list(by_id), items.schema.field("item_id").type), terms, [np.searchsorted(terms, o) for o in own])


def _posted(terms: np.ndarray):
    """Segments of documents: which hold a query term how often, sorted by term, and how long they are."""

    def segment(parts: list[tuple], n_docs: int, n_terms: int) -> pa.RecordBatch:
        docs, lengths, place, term, count = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(term, kind="stable")
        found, sizes = np.unique(term, return_counts=True)
        lists = [(docs, pa.int64()), (lengths, pa.int64()), *[(c, pa.int32()) for c in (found, sizes, place[order], count[order])]]
        columns = [pa.array([n_docs], pa.int64()), pa.array([n_terms], pa.int64())]
        columns += [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, kind)) for v, kind in lists]
        return pa.RecordBatch.from_arrays(columns, ["n_docs", "n_terms", "docs", "lengths", "terms", "sizes", "places", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, postings, n_docs, n_terms = [], 0, 0, 0, 0
        for piece, data, bounds in pieces(batches):
            words, offsets = word_hashes(data, bounds)
            lengths = np.diff(offsets)
            n_docs, n_terms = n_docs + int((lengths > 0).sum()), n_terms + len(words)
            if len(terms):
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                hit = terms[at] == words
                row = np.repeat(np.arange(len(lengths)), lengths)[hit]
                both, count = np.unique(row * len(terms) + at[hit], return_counts=True)
                row, term = both // len(terms), both % len(terms)
                held, place = np.unique(row, return_inverse=True)
                parts.append((piece.column("doc_id").to_numpy(zero_copy_only=False)[held], lengths[held], place + size, term, count))
                size, postings = size + len(held), postings + len(both)
            if size >= SEGMENT_DOCUMENTS or postings >= SEGMENT_POSTINGS:
                yield segment(parts, n_docs, n_terms)
                parts, size, postings, n_docs, n_terms = [], 0, 0, 0, 0
        if n_docs:
            empty = np.zeros(0, np.int64)
            yield segment(parts or [(empty,) * 5], n_docs, n_terms)

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in batch.schema.names}


def joint_maxima(pairs: np.ndarray, docs: int, terms: np.ndarray, starts: np.ndarray, places: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """For each pair of terms the largest sum of their impacts over the documents that hold both, else 0."""
    found, row_of = np.zeros(len(pairs), np.int64), {t: i for i, t in enumerate(terms.tolist())}
    dense, last = np.zeros(docs, np.int64), None
    for k, (left, right) in enumerate(pairs.tolist()):
        if left not in row_of or right not in row_of:
            continue
        if left != last:
            a, b = starts[row_of[left] : row_of[left] + 2]
            dense[:], last = -1, left
            dense[places[a:b]] = impacts[a:b]
        a, b = starts[row_of[right] : row_of[right] + 2]
        other = dense[places[a:b]]
        found[k] = (other + impacts[a:b])[other >= 0].max(initial=0)
    return found


def _impacts(weights: np.ndarray, n_docs: int, n_terms: int, pairs: np.ndarray):
    """Segments with impacts in place of counts, and the joint maxima of ``pairs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _rows(batches):
            norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * s["lengths"] * n_docs // n_terms
            often = s["counts"].astype(np.int64)
            impacts = np.repeat(weights[s["terms"]], s["sizes"]) * (1_000_000_000 * often // (1000 * often + 20 * norm[s["places"]]))
            joint = joint_maxima(pairs, len(s["docs"]), s["terms"], np.append(0, np.cumsum(s["sizes"])), s["places"], impacts)
            lists = [s["docs"], s["terms"], s["sizes"], s["places"], impacts, joint]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in lists],
                ["docs", "terms", "sizes", "places", "impacts", "joint"],
            )

    return run


def prefix_bounds(terms: list[int], largest: list[int], joint: dict[tuple[int, int], int]) -> list[int]:
    """Bounds on what the first terms of the list can add to a score together: of none, one, two and so on.

    ``largest`` holds each term's own maximum. A term may be paired with an earlier free one, which then counts
    with it by their joint maximum, or by the larger of their own where no document with both scores more.
    """
    bounds, free = [0], {}
    for term, own in zip(terms, largest):
        added, partner = own, None
        for other, before in free.items():
            pair = joint.get((min(term, other), max(term, other)))
            if pair is not None and max(pair, own, before) - before < added:
                added, partner = max(pair, own, before) - before, other
        if partner is None:
            free[term] = own
        else:
            del free[partner]
        bounds.append(bounds[-1] + added)
    return bounds


def search_segment(terms: list[int], lists: dict[int, tuple[np.ndarray, np.ndarray, int]], joint: dict, docs: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that score ``needed`` or more, which is above 0, and their scores.

    ``lists`` has the documents, impacts and largest impact of each term.
    """
    ordered = sorted((t for t in terms if t in lists), key=lambda t: lists[t][2])
    bounds = prefix_bounds(ordered, [lists[t][2] for t in ordered], joint)
    weak = int(np.searchsorted(bounds, needed)) - 1  # so many terms can't reach the score without others
    scores = np.zeros(docs, np.int64)
    for term in ordered[weak:]:
        scores[lists[term][0]] += lists[term][1]
    found = np.flatnonzero(scores)
    scores = scores[found]
    for k in range(min(weak, len(ordered)) - 1, -1, -1):
        able = scores + bounds[k + 1] >= needed
        found, scores = found[able], scores[able]
        if not len(found):
            break
        places, impacts, _ = lists[ordered[k]]
        at = np.minimum(np.searchsorted(places, found), len(places) - 1)
        scores = scores + np.where(places[at] == found, impacts[at], 0)
    enough = scores >= needed
    return found[enough], scores[enough]


def _searcher(queries: Queries, pairs: np.ndarray, needed: np.ndarray, most: int):
    """The best documents of each query among the segments of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = needed.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.own]
        own = [terms.tolist() for terms in queries.own]
        for s in _rows(batches):
            ends = np.cumsum(s["sizes"])
            lists = {}
            for term, a, b in zip(s["terms"].tolist(), (ends - s["sizes"]).tolist(), ends.tolist()):
                lists[term] = s["places"][a:b], s["impacts"][a:b], int(s["impacts"][a:b].max())
            joint = dict(zip(map(tuple, pairs.tolist()), s["joint"].tolist()))
            for q, terms in enumerate(own):
                places, scores = search_segment(terms, lists, joint, len(s["docs"]), int(least[q]))
                if len(places):
                    docs, scores = np.append(best[q][0], s["docs"][places]), np.append(best[q][1], scores)
                    order = np.lexsort((docs, -scores))[:most]
                    best[q] = docs[order], scores[order]
                    if len(order) == most:
                        least[q] = max(least[q], scores[order[-1]])
        numbers = np.repeat(np.arange(len(best)), [len(docs) for docs, _ in best])
        if len(numbers):
            columns = [queries.ids.take(pa.array(numbers)), *[pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1)]]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def _search(documents: DataFrame, queries: Queries, item_type: str, most: int) -> DataFrame:
    postings = stored_in_checkpoints(documents.mapInArrow(_posted(queries.terms), _POSTINGS), "search-postings")
    n_docs, n_terms = (x or 0 for x in postings.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    held = postings.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("n")).collect()
    weights = np.zeros(len(queries.terms), np.int64)
    often = np.zeros(len(queries.terms), np.int64)
    for term, n in held:
        weights[term], often[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))), n
    pairs = set()
    for terms in queries.own:
        frequent = sorted(terms[np.argsort(-often[terms], kind="stable")][:PAIRED_TERMS].tolist())
        pairs |= {(a, b) for i, a in enumerate(frequent) for b in frequent[i + 1 :]}
    pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    index = stored_in_checkpoints(postings.drop("n_docs", "n_terms").mapInArrow(_impacts(weights, n_docs, n_terms, pairs), _INDEX), "search-index")

    schema = f"item_id {item_type}, doc_id bigint, score bigint"
    some = index.where(F.pmod(F.xxhash64("docs"), F.lit(FIRST_SEGMENTS)) == 0)
    first = _ranked(some.mapInArrow(_searcher(queries, pairs, np.ones(len(queries.own), np.int64), most), schema), most)
    reached = {r.item_id: r.score for r in first.where(F.col("rank") == most).collect()}
    needed = np.array([reached.get(i, 1) for i in queries.ids.to_pylist()], np.int64)
    return _ranked(index.mapInArrow(_searcher(queries, pairs, needed, most), schema), most)


def ranked_documents(documents: DataFrame, items: DataFrame, most: int = MOST_RESULTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` (an integer) and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. A score sums over the item's distinct terms, each weighed by its rarity and by how often the
    document holds it for its length; documents with a score of 0 are left out. Equal scores are ranked by
    ``doc_id``. Null and wordless texts find nothing and are not found. Rows without an id are left out; item
    rows with the same id are one item with the terms of all. Each document row is a document of its own.

    Items travel to the tasks; more than ``block_bytes`` of their text is searched in several passes.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else items
        found.append(_search(documents, Queries.of(part.toArrow()), items.schema["item_id"].dataType.simpleString(), most))
    return reduce(DataFrame.unionByName, found)


def ranked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best of all documents for each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
