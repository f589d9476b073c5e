"""Quality rules against a plain Python version, and on a small made-up host."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from bidmetrics.llm import line_quality
from tests.conftest import data_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def normal(line):
    return re.sub("[0-9]", "0", " ".join(WORD.findall(line)).translate({c: c + 32 for c in range(65, 91)}))


def verdicts(rows):
    """``rows`` are (doc_id, text, host)."""
    held, texts = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        texts[host].add(text)
        for line in text.split("\n"):
            if WORD.search(line):
                held[host, normal(line)].add(text)
    for doc, text, host in rows:
        n, chars, symbols, dup, repeated = counts(text)
        failed = n < 50 or 100 * repeated > 50 * n
        gone = 0
        for line in text.split("\n"):
            often = len(held.get((host, normal(line)), ()))
            if often >= 6 and often >= 0.01 * len(texts[host]):
                gone += len(WORD.findall(line))
        yield doc, n, chars, symbols, dup, repeated, failed, not failed and n - gone >= 0.5 * n, gone


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_and_verdicts_match_plain_python(spark, folder):
    path = data_folder(folder)
    rows = [(r.doc_id, r.text or "", r.source) for r in spark.read.parquet(path + "/documents.parquet").collect()]
    found = line_quality.document_quality(spark, path).collect()
    assert sorted(map(tuple, found)) == sorted(verdicts(rows))


# Made-up pages of one host: a menu with a changing number, and bodies of different words.
MENU = "Home  | News {} | About us and how to reach us at any time of the day"


def body(i, words):
    return " ".join(f"b{i}x{k}".translate({48 + d: 97 + d for d in range(10)}) for k in range(words))


def pages():
    full = [(i, MENU.format(i) + "\n" + body(i, 60) + "\n", "h") for i in range(8)]
    thin = [(8, "\n".join([MENU.format(5).upper()] * 4 + ["some other words"]), "h")]
    elsewhere = [(9, MENU.format(1) + "\n" + body(9, 60), "g"), (10, None, None), (11, " \n\t", None), (11, " \n\t", None)]
    return full + thin + elsewhere


def test_menus_go_and_depleted_pages_are_rejected(spark):
    docs = spark.createDataFrame(pages(), "doc_id BIGINT, text STRING, source STRING").selectExpr("*", "'mine' AS host", "1 AS row")
    found = {r.doc_id: r for r in line_quality.quality_report(docs, largest_repeated_percent=100).collect()}
    assert all(found[i].kept and found[i].removed_lines == [0] for i in range(8))
    assert not found[8].kept and found[8].removed_lines == [0, 1, 2, 3]
    assert found[9].kept and found[9].removed_lines == []
    assert not found[10].kept and found[10].n_words == 0
    cleaned = line_quality.without_frequent_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: body(i, 60) + "\n" for i in range(8)} | {9: pages()[9][1]}


def test_copies_do_not_make_their_lines_frequent(spark):
    docs = spark.createDataFrame([(i, body(0, 60), "h") for i in range(50)], "doc_id BIGINT, text STRING, source STRING")
    assert line_quality.quality_report(docs).where("kept").count() == 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING, source STRING")
    assert line_quality.quality_report(docs).count() == 0 and line_quality.without_frequent_lines(docs).count() == 0
