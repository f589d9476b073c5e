"""Every corpus operator takes nulls, empty texts, repeated rows, extra columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidmetrics.llm import (
    decontamination,
    fingerprints,
    language,
    line_quality,
    mixing,
    near_duplicates,
    personal_data,
    ranked_search,
    secrets,
    spelling,
    suffixes,
    toxicity,
)

# Made-up documents: null id, null and empty texts, no letters, a repeated row, and one very long text.
ROWS = [
    (1, "A short note about nothing in particular.", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, "12345 --- 67890", None, "b"),
    (5, "the same words again and again " * 8, "en", "b"),
    (5, "the same words again and again " * 8, "en", "b"),
    (6, "Sätze mit Umlauten, 数字 und Emoji 🙂.", "de", "b"),
    (7, " ".join(f"word{i}" for i in range(30_000)), "en", "c"),
    (None, "A text whose id is missing.", "en", "c"),
]
# Names that operators add to their results themselves.
CLASHING = ["key", "seed", "score", "secrets", "hit_items", "lang_pred", "toxic_score", "position", "mark"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(ROWS, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    return rows.withColumn("n_chars", F.length("text").cast("bigint")).withColumns({c: F.lit("mine") for c in CLASHING})


def benchmark(spark):
    return spark.createDataFrame([(1, "again and again the same words"), (None, "a"), (2, None), (3, "")], "item_id BIGINT, text STRING")


OPERATORS = {
    "fingerprints": lambda d: fingerprints.neighbour_fingerprints(d),
    "toxicity": lambda d: toxicity.score_toxicity(d, None),
    "contamination": lambda d: decontamination.contamination_report(d, benchmark(d.sparkSession)),
    "language": lambda d: language.identify(d, None),
    "repeated strings": lambda d: suffixes.remove_repeated_strings(d),
    "secrets": lambda d: secrets.find_secrets(d),
    "near duplicates": lambda d: near_duplicates.near_duplicates(d),
    "personal data": lambda d: personal_data.find_personal_data(d),
    "quality rules": lambda d: line_quality.quality_report(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(documents, name):
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in OPERATORS[name](documents).select("doc_id").collect())
    assert ids == sorted((r[0] is None, r[0] or 0) for r in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(documents, name):
    assert OPERATORS[name](documents.limit(0)).count() == 0


def test_search_and_spelling_of_odd_rows(spark, documents):
    found = {r.doc_id for r in ranked_search.ranked_documents(documents, benchmark(spark)).collect()}
    assert found == {5}
    words = {r.word: r.n for r in spelling.vocabulary(spelling.words_with_typos(documents, typo_share=1 << 40), least_letters=5).collect()}
    assert words == {"again": 32, "words": 16}


def test_filters_keep_columns(spark, documents):
    for kept in (
        language.accepted_documents(documents),
        near_duplicates.one_of_each_group(documents),
        decontamination.without_contaminated(documents, benchmark(spark)),
        secrets.without_secrets(documents),
    ):
        assert kept.columns == documents.columns
        assert {r.key for r in kept.select("key").distinct().collect()} <= {"mine"}


def test_one_of_repeated_rows_stays(documents):
    kept = [r.doc_id for r in near_duplicates.one_of_each_group(documents).select("doc_id").collect()]
    assert kept.count(5) == 1 and {1, 6, 7} <= set(kept)


def test_unrelated_documents_with_one_id_or_none_stay(spark):
    # Made-up texts: two without an id, two with the same id, and a copy of one of these.
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = near_duplicates.one_of_each_group(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((r[0] or 0, r[1]) for r in rows[:4])


def test_mix_of_odd_rows(documents):
    mix = mixing.mix_sources(documents, mixing.Mixture(repetition=2.0)).collect()
    assert {r.doc_id for r in mix}.isdisjoint({2, 3})
    assert mixing.mix_sources(documents.limit(0), mixing.Mixture(entropy=0.9)).count() == 0
