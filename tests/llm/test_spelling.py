"""Spelling variants against a plain Python version, in one filter pass and in several."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

from bidmetrics.llm import spelling
from tests.conftest import data_folder

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWERED = {c: c + 32 for c in range(65, 91)}


def counted(rows):
    found = Counter()
    for doc, text in rows:
        for run in RUN.findall(text or ""):
            run = run.translate(LOWERED)
            check = zlib.crc32(f"{doc}:{run}".encode())
            at = check % len(run)
            found[run[:at] + run[at + 1 :] if check % 199 == 0 else run] += 1
    return {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}


def edits(word, letters):
    for i in range(len(word) + 1):
        for c in letters:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1 :]
        yield word[:i] + word[i + 1 :]


def grouped(words):
    letters, forms, near = set("".join(words)), {}, {}
    for word, n in words.items():
        near[word] = {e for e in edits(word, letters) if e in words and e != word}
        best = min(near[word], key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 5 * n:
            forms[word] = best
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, n, len(near[word]), words.get(forms.get(word))


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: r[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variants_match_plain_python(spark, folder):
    path = data_folder(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(path + "/documents.parquet").collect()]
    want = in_order(grouped(counted(rows)))
    assert want and in_order(spelling.spelling_variants(spark, path).collect()) == want


# Made-up words: a chain of ever more common forms, ties, repeated letters, letters beyond ASCII, a very long word.
WORDS = {
    "colours": 4000, "colour": 700, "collour": 130, "coollour": 20, "coolllour": 3, "colxur": 130, "colyur": 130,
    "aaaaaaa": 9, "aaaaaa": 50, "straßen": 60, "strasen": 5, "élèves": 10, "éléves": 3, "single": 1,
    "ab" * 500: 30, "ab" * 500 + "a": 2, "z" * 63: 50, "z" * 64: 7, "z" * 65: 1,
}


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 24])
def test_chains_ties_and_long_words(spark, filter_bytes):
    words = spark.createDataFrame(list(WORDS.items()), "word STRING, n BIGINT")
    found = spelling.spelling_groups(words, filter_bytes).collect()
    assert in_order(found) == in_order(grouped(WORDS))
    assert {r.word: r.root for r in found}["coolllour"] == "colours"


def test_documents_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "1234 -- ...")], "doc_id BIGINT, text STRING")
    assert spelling.spelling_groups(spelling.vocabulary(spelling.words_with_typos(docs))).count() == 0
