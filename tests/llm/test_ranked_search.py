"""Ranked search against scoring every document in plain Python, in few and many segments and passes."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from bidmetrics.llm import ranked_search
from tests.conftest import data_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(documents, items, most):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    counted = [(doc, own) for doc, own in counted if own]
    n, total = len(counted), sum(sum(own.values()) for _, own in counted)
    df = Counter(t for _, own in counted for t in own)
    queries = defaultdict(set)
    for item, text in items:
        if item is not None and text is not None:
            queries[item] |= set(terms(text))
    for item, wanted in queries.items():
        scores = []
        for doc, own in counted:
            m = 50 + 50 * sum(own.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * own[t] // (1000 * own[t] + 20 * m))
                for t in wanted & own.keys()
            )
            if score > 0:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1))


def pairs_of(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.mark.parametrize(("folder", "segment"), [("sf0.01", 4096), ("sf0.01", 20), ("odd", 20)])
def test_ranking_matches_scoring_everything(spark, monkeypatch, folder, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(ranked_search, "FIRST_SEGMENTS", 3)
    path = data_folder(folder)
    docs, items = (pairs_of(spark.read.parquet(f"{path}/{t}.parquet").select(c, "text")) for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = ranked_search.ranked_benchmark_documents(spark, path).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(docs, items, 50))


def test_pair_bounds_are_tighter_and_safe():
    assert ranked_search.prefix_bounds([3, 1, 2], [4, 5, 7], {}) == [0, 4, 9, 16]
    assert ranked_search.prefix_bounds([3, 1, 2], [4, 5, 7], {(1, 3): 6, (2, 3): 0}) == [0, 4, 6, 13]
    assert ranked_search.prefix_bounds([3, 1, 2], [4, 5, 7], {(1, 2): 8}) == [0, 4, 9, 12]


def test_passes_ties_and_odd_rows(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randint(1, 9)))) for i in range(300)]
    docs += [(1000 + i, "a copy, many times") for i in range(70)] + [(2000, None), (2001, ""), (2002, "--- !")]
    items = [("x", "A b"), ("x", "c"), ("y", "copy h g"), ("y", "copy h g"), ("z", None), ("w", "unknown"), (None, "a"), ("v", "")]
    frames = spark.createDataFrame(docs, "doc_id INT, text STRING"), spark.createDataFrame(items, "item_id STRING, text STRING")
    for block_bytes in (ranked_search.BLOCK_BYTES, 8):
        found = ranked_search.ranked_documents(*frames, most=20, block_bytes=block_bytes).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(docs, items, 20))
    for nothing in ((frames[0].limit(0), frames[1]), (frames[0], frames[1].limit(0))):
        assert ranked_search.ranked_documents(*nothing).count() == 0
