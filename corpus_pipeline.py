"""The corpus pipeline: from raw documents to the mix that a language model is trained on.

Documents in no known language go, one document of each group of near duplicates stays, documents with
benchmark passages go, secrets are masked, and the sources are mixed. Every stage is written to the shared
checkpoint folder and read again by the next, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidmetrics.llm import decontamination, language, mixing, near_duplicates, secrets
from bidmetrics.llm.text import read_table
from bidmetrics.session import stored_in_checkpoints


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified with confidence; null, empty and letterless texts go."""
    return language.accepted_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that have the same id and text."""
    return near_duplicates.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text; null and empty texts stay."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts; every document stays."""
    return secrets.without_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources as evenly as limited repetition allows; documents without words have no part in it."""
    return mixing.mix_sources(docs, mixing.CORPUS_MIXTURE)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_in_checkpoints(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
