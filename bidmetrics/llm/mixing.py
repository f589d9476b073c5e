"""Mixing sources to target weights by temperature, realised as budgeted block permutations.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps the
shares, 0 makes all sources equal. The exponent is narrowed down, section by section, until the
weights have the wanted entropy, or are as even as a limit on repetition allows.

Each source then has a budget of tokens. Its documents are dealt into blocks by hash. Whole passes
over the source fill most of the budget; the rest comes from the first blocks in a shuffled order and,
from the block where the budget ends, the documents up to a cut in hash order. All this is settled on
narrow rows; texts move once, dealt evenly by hash, whatever a source holds.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidmetrics.llm.text import read_table
from bidmetrics.session import cut_lineage

BLOCK_DOCUMENTS = 16_384  # mean number of documents in a block
SECTIONS = 16  # exponents tried in one pass over the sources
SALTS = 64  # tasks, at most, that a source's documents are dealt to at once
ROUNDS = 5  # 16 ** 5 steps between 0 and 1


@dataclass(frozen=True)
class Mixture:
    """What the mix should be like; give an entropy or a repetition limit.

    ``entropy`` is a share of the largest possible entropy (that of equal weights).
    ``repetition`` is the most often that a source may be gone through; sources are mixed as evenly as
    it allows. ``tokens`` is the size of the mix, by default that of the corpus.
    """

    entropy: float | None = None
    repetition: float | None = None
    tokens: int | None = None


def count_tokens(text: F.Column) -> F.Column:
    """Words between whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def temperature(shares: DataFrame, mixture: Mixture, repeats: float) -> float:
    """The exponent for the mixture, from one row ``share`` per source.

    ``repeats`` is how often the mix goes through the corpus as a whole. Entropy falls and the most
    repeated source is repeated less as the exponent grows, so each pass keeps one section of the
    exponents. A target out of reach gives the nearest end, 0 or 1.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        sums = []
        for i, a in enumerate(tried):
            power = F.pow("share", F.lit(a))
            sums += [
                F.sum(power).alias(f"total_{i}"),
                F.sum(power * F.log("share")).alias(f"logs_{i}"),
                F.max(F.pow("share", F.lit(a - 1))).alias(f"most_{i}"),
            ]
        row = shares.agg(F.count(F.lit(1)).alias("n"), *sums).first()

        def even_enough(i: int) -> bool:
            """Whether the wanted exponent is this one or a larger one."""
            if mixture.repetition is not None:
                return repeats * row[f"most_{i}"] / row[f"total_{i}"] > mixture.repetition
            size = max(row["n"], 2)
            entropy = log(row[f"total_{i}"]) - tried[i] * row[f"logs_{i}"] / row[f"total_{i}"]
            return entropy > (mixture.entropy if mixture.entropy is not None else 1.0) * log(size)

        section = next((i for i in range(SECTIONS + 1) if not even_enough(i)), None)
        if section is None:
            return high
        if section == 0:
            return low
        low, high = tried[section - 1], tried[section]
    return high


def source_weights(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """``source, documents, tokens, weight, budget`` from ``source, documents, tokens``.

    Sources without tokens are left out, as no budget could be filled from them.
    """
    sizes = sizes.where(F.col("tokens") > 0)
    corpus = sizes.agg(F.sum("tokens")).first()[0] or 0
    if not corpus:
        return sizes.withColumns({"weight": F.lit(0.0), "budget": F.lit(0).cast("bigint")})
    wanted = mixture.tokens if mixture.tokens is not None else corpus
    shares = sizes.withColumn("share", F.col("tokens") / F.lit(float(corpus)))
    exponent = temperature(shares, mixture, wanted / corpus)
    power = F.pow("share", F.lit(exponent))
    total = shares.agg(F.sum(power)).first()[0]
    return shares.withColumn("weight", power / F.lit(total)).withColumn(
        "budget", F.round(F.col("weight") * F.lit(float(wanted))).cast("bigint")
    ).drop("share")


def mix_sources(documents: DataFrame, mixture: Mixture, seed: int = 11) -> DataFrame:
    """The documents of the mix: one row per use of a document, with all of its columns.

    ``documents`` has ``doc_id, source, text``. Added are ``n_tokens``, ``pass`` (from 1, which use it
    is) and ``position``: reading the mix by pass and position goes through each source's blocks in
    shuffled order with the sources interleaved. Columns of these names are replaced. A null source is
    a source of its own; documents without tokens are never used; equal rows are used alike, so a
    budget can be missed by the copies of one document at most. An empty table gives an empty mix.
    """
    added = ("n_tokens", "pass", "position", "_order", "_block", "_source")
    kept = [c for c in documents.columns if c not in added]
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    source = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    marked = documents.select(*[F.col(f"`{c}`") for c in kept], order.alias("_order"), source.alias("_source"))
    sized = cut_lineage(marked.select("_source", "_order", count_tokens(F.col("text")).alias("n_tokens")))

    sizes = sized.groupBy("_source").agg(F.count(F.lit(1)).alias("documents"), F.sum("n_tokens").alias("tokens"))
    sources = cut_lineage(source_weights(cut_lineage(sizes), mixture))

    # A source's documents meet its number of blocks in many tasks, so a large source burdens none.
    salt = F.pmod("_order", F.lit(SALTS))
    block_counts = sources.select(
        "_source", F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))).alias("_salt")
    )
    block = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_order")), F.col("blocks"))
    dealt = cut_lineage(
        sized.where("n_tokens > 0").withColumn("_salt", salt).join(block_counts, ["_source", "_salt"])
        .select("_source", "_order", "n_tokens", block.alias("_block"))
    )

    # The budget as whole passes and a rest, which ends in one block of each source.
    shuffled = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 2), "_source", "_block"), "_block")
    placed = cut_lineage(
        dealt.groupBy("_source", "_block").agg(F.sum("n_tokens").alias("block_tokens")).join(sources, "_source")
        .withColumn("passes", F.floor(F.col("budget") / F.col("tokens")))
        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens"))
        .withColumn("place", F.row_number().over(shuffled))
        .withColumn("until", F.sum("block_tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("left", F.col("rest") - F.col("until") + F.col("block_tokens"))
        .select("_source", "_block", "block_tokens", "passes", "place", "left")
    )
    last = placed.where("left > 0 AND left < block_tokens").select("_source", "_block", "left")
    inside = Window.partitionBy("_source", "_block").orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        dealt.join(last, ["_source", "_block"])
        .withColumn("so_far", F.sum("n_tokens").over(inside))
        .where("so_far <= left")
        .groupBy("_source", "_block")
        .agg(F.max("_order").alias("cut"))
    )
    plan = placed.join(cut, ["_source", "_block"], "left")
    once_more = (F.col("left") >= F.col("block_tokens")) | (F.col("_order") <= F.col("cut"))
    within = F.pmod(F.xxhash64(F.lit(seed + 3), F.col("_order")), F.lit(1 << 32))
    uses = (
        dealt.join(plan, ["_source", "_block"])
        .withColumn("uses", (F.col("passes") + F.when(once_more, 1).otherwise(0)).cast("int"))
        .where("uses > 0")
        .groupBy("_order")  # equal rows have one plan
        .agg(F.max("n_tokens").alias("n_tokens"), F.max("uses").alias("uses"), F.max(F.col("place") * F.lit(1 << 32) + within).alias("position"))
    )
    return marked.join(uses, "_order").select(
        *[F.col(f"`{c}`") for c in kept],
        "n_tokens",
        F.explode(F.sequence(F.lit(1), F.col("uses"))).alias("pass"),
        F.col("position").cast("bigint").alias("position"),
    )


#: The mix that the corpus jobs make: as even as it gets with no source repeated more than 1.25 times.
CORPUS_MIXTURE = Mixture(repetition=1.25)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: which are used, in which pass, and where in it."""
    mix = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"), CORPUS_MIXTURE)
    return mix.drop("text")
