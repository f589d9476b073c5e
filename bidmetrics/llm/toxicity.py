"""Toxic passages: maximum-scoring segments of token log-odds, weighed by extreme-value statistics.

Learning compares token counts of toxic and clean labelled documents. Tokens are words and the
beginnings of longer words, so that compounds and inflected forms of a slur are known by their stem.
Each token's log-odds are shrunk towards the pooled counts (a Dirichlet prior), and tokens whose
log-odds stand out from their standard error give their words a positive score; all other words get
one small negative score. In a document,
the segments of words whose score sum cannot be raised by growing or shrinking them are found in one
linear scan. The sum of the best segment of harmless text follows an extreme-value distribution, so
every segment gets an expected number of equal or better ones by chance in a text of that length;
rare ones are toxic passages. A rising curve fitted on the labelled documents turns the rarity of the
best segment into a probability.

The labelled documents read for learning are a sample with a fixed bound. Scoring reads every whole
text once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import LOWERED, Hasher, extended, pieces, read_table, word_spans
from bidmetrics.session import cut_lineage

SAMPLE_PER_LABEL = 8000  # labelled documents read for learning, of each label
PRIOR_WORDS = 20_000.0  # weight of the pooled token counts, in tokens
LEAST_Z = 4.0  # standard errors by which the log-odds of a token must stand out
LEAST_ODDS = 3.0  # log-odds of a token that tells something
LEAST_DOCUMENTS = 5  # toxic documents a scoring word occurs in
MOST_WORDS = 50_000  # scoring words kept, the most significant first
LARGEST_CHANCE = 0.01  # expected number of equal segments by chance, for a significant one
OTHER_SCORE = -0.1  # of words that tell nothing
PREDICTED_FROM = 0.7
STEM_BYTES = range(4, 12)  # lengths of the beginnings that count as tokens

_SEGMENTS = "toxic_passages array<struct<start:int,end:int,score:double,expected:double>>"


def word_tokens(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of tokens and the word each belongs to: first all words, then beginnings by length."""
    lowered = LOWERED[data]
    starts, ends, _ = word_spans(data, bounds)
    hasher = Hasher(lowered)
    yield hasher.of(starts, ends), np.arange(len(starts))
    for size in STEM_BYTES:
        longer = np.flatnonzero(ends - starts > size)
        # Only whole characters: the next byte does not continue one.
        longer = longer[(lowered[starts[longer] + size] & 0xC0) != 0x80]
        yield hasher.of(starts[longer], starts[longer] + size) ^ np.uint64(size), longer


@dataclass
class ToxicityModel:
    """Scores of the telling tokens, the score of all others, and the calibration."""

    words: np.ndarray  # hashes, ascending
    scores: np.ndarray
    other: float = OTHER_SCORE
    decay: float = 1.0  # of the extreme-value distribution
    evidence: tuple[float, ...] = (0.0, 10.0)  # the calibration curve, straight between its points
    chances: tuple[float, ...] = (0.0, 1.0)

    def word_scores(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of scoring words and the score of their best token."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0)
        places, scores = [], []
        for tokens, word in word_tokens(data, bounds):
            which = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
            at = np.flatnonzero(self.words[which] == tokens)
            places.append(word[at])
            scores.append(self.scores[which[at]])
        words, where = np.unique(np.concatenate(places), return_inverse=True)
        best = np.zeros(len(words))
        np.maximum.at(best, where, np.concatenate(scores))
        return words, best

    def log_expected(self, score: float, length: int) -> float:
        """Log of the number of segments of this score or more expected by chance in harmless text of so many words."""
        return float(np.log(max(length, 1)) - self.decay * score)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return np.interp(evidence, self.evidence, self.chances)


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last + 1, score)`` of a sequence in linear time.

    ``places`` are the positions with a positive score, ascending; every other position scores
    ``other``, which is negative. Each segment kept on the list stands for a run that no neighbour
    improves; a new one is merged with earlier ones while that raises its sum.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum at the end, link
    total, place = 0.0, 0
    for at, score in zip(places, scores):
        before = total + other * (at - place)
        total, place = before + score, at + 1
        first, end, left, right = at, at + 1, before, total
        earlier = len(found) - 1
        while True:
            # The nearest earlier segment with a smaller sum before it; links pass over the others.
            while earlier >= 0 and found[earlier][2] >= left:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][3] >= right:
                break
            first, _, left, _, link = found[earlier]
            del found[earlier:]
            earlier = link
        found.append((first, end, left, right, earlier))
    return [(first, end, right - left) for first, end, left, right, _ in found]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (a token's hash), documents and occurrences by ``toxic`` label, for documents with ``text, toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, bounds in pieces(batches):
            tokens, places = zip(*word_tokens(data, bounds))
            words = np.concatenate(tokens)
            offsets = word_spans(data, bounds)[2]
            row = np.repeat(np.arange(piece.num_rows), np.diff(offsets))[np.concatenate(places)]
            toxic = piece.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[row]
            order = np.lexsort((row, words))
            words, row, toxic = words[order], row[order], toxic[order]
            new_word = np.append(True, words[1:] != words[:-1])[: len(words)]
            first = new_word | np.append(True, row[1:] != row[:-1])[: len(words)]
            starts = np.flatnonzero(new_word)
            if len(starts):
                sums = [np.add.reduceat(x.astype(np.int64), starts) for x in (first & toxic, toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[starts].view(np.int64)), *map(pa.array, sums)], ["word", "toxic_texts", "in_toxic", "in_clean"]
                )

    rows = documents.select("text", "toxic")
    counted = rows.mapInArrow(count, "word bigint, toxic_texts bigint, in_toxic bigint, in_clean bigint")
    return counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("toxic_texts", "in_toxic", "in_clean")])


def learn(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel | None:
    """A model from documents (``doc_id, text``) and labels (``doc_id, toxic`` 0 or 1).

    At most about ``per_label`` documents of each label are read, chosen by a hash of their id. None
    if either label is missing.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    there = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(there) < 2:
        return None
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, per_label / there[1]).otherwise(per_label / there[0])
    # Bounded by the sample size, so small enough to send to every task.
    sample = labels.where(chance < share).limit(3 * per_label)
    texts = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").distinct())
    counts = cut_lineage(word_counts(texts))
    totals = counts.agg(F.sum("in_toxic").alias("t"), F.sum("in_clean").alias("c")).first()
    if not totals["t"] or not totals["c"]:
        return None
    prior = (F.col("in_toxic") + F.col("in_clean")) / F.lit(float(totals["t"] + totals["c"])) * F.lit(PRIOR_WORDS)
    toxic, clean = F.col("in_toxic") + prior, F.col("in_clean") + prior
    odds = F.log(toxic / (totals["t"] + PRIOR_WORDS - toxic)) - F.log(clean / (totals["c"] + PRIOR_WORDS - clean))
    telling = (
        counts.withColumn("odds", odds)
        .withColumn("z", F.col("odds") / F.sqrt(1 / toxic + 1 / clean))
        .where((F.col("z") >= LEAST_Z) & (F.col("odds") >= LEAST_ODDS) & (F.col("toxic_texts") >= LEAST_DOCUMENTS))
        .orderBy(F.desc("z"), "word")
        .limit(MOST_WORDS)
        .select("word", "odds", "in_toxic", "in_clean")
        .toPandas()
    )
    words = telling["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    scores = telling["odds"].to_numpy(float)
    model = ToxicityModel(words[order], scores[order])
    model.decay = _decay(model, texts.where("toxic = 0"))
    _calibrate(model, texts, there)
    return model


def _decay(model: ToxicityModel, harmless: DataFrame) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of harmless texts, by bisection."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in pieces(batches):
            scores = np.round(model.word_scores(data, bounds)[1] * 10)
            total = word_spans(data, bounds)[2][-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(scores, -1.0)), pa.array(np.append(np.ones(len(scores), int), total))], ["tenths", "n"]
            )

    seen = harmless.select("text").mapInArrow(count, "tenths double, n bigint").groupBy("tenths").agg(F.sum("n").alias("n"))
    counts = {row["tenths"]: row["n"] for row in seen.collect()}
    words = max(counts.pop(-1.0, 0), 1)
    # One more word at the highest score stands for those not seen yet.
    scores = np.array([*counts, model.scores.max(initial=1.0) * 10]) / 10
    shares = np.array([*counts.values(), 1]) / (words + 1)
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        grown = (shares * np.exp(np.minimum(middle * scores, 700))).sum() + (1 - shares.sum()) * np.exp(middle * model.other)
        low, high = (low, middle) if grown > 1 else (middle, high)
    return max(low, 1e-3)


def _calibrate(model: ToxicityModel, texts: DataFrame, there: dict[int, int]) -> None:
    """Fit the rising curve on the sample; labels count as often as they occur among all labels.

    Texts in order of evidence are pooled with their neighbours until the share of toxic ones rises
    from pool to pool (isotonic regression). The curve joins the pools' means.
    """
    scored = score_toxicity(texts, model).select("toxic", "toxic_evidence").toPandas().sort_values("toxic_evidence")
    toxic = scored["toxic"].to_numpy(float)
    weight = np.where(toxic == 1, there[1] / max(toxic.sum(), 1), there[0] / max((1 - toxic).sum(), 1))
    pools: list[list[float]] = []  # weight, toxic weight, evidence times weight
    for x, y, w in zip(scored["toxic_evidence"], toxic, weight):
        pools.append([w, w * y, w * x])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if pools:
        chances = [min(max(t / w, 0.001), 0.999) for w, t, _ in pools]
        means = [x / w for w, _, x in pools]
        # Beyond the pools the curve goes on a little, so that more evidence always scores higher.
        model.evidence = (means[0] - 20.0, *means, means[-1] + 100.0)
        model.chances = (chances[0] / 2, *chances, (1 + chances[-1]) / 2)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``toxic_score`` (0 to 1), ``toxic_evidence`` and ``toxic_passages`` to documents with ``text``.

    A passage has its first code point, the one after its last, its score and the number of equal
    ones expected by chance; only significant ones are listed. Null, empty and wordless texts have no
    passages and the lowest score. Without a model all scores are 0. Columns with the added names are
    replaced, all others stay.
    """
    added = ["toxic_score", "toxic_evidence", "toxic_passages"]
    kept = [c for c in documents.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, bounds in pieces(batches):
            evidence = -np.log(np.maximum(np.diff(word_spans(data, bounds)[2]), 1.0))
            passages: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            if model is not None:
                starts, ends, offsets = word_spans(data, bounds)
                at, scores = model.word_scores(data, bounds)
                rows = np.searchsorted(offsets, at, side="right") - 1
                for row in np.unique(rows):
                    own, first = rows == row, offsets[row]
                    length = int(offsets[row + 1] - first)
                    for a, b, score in maximal_segments((at[own] - first).tolist(), scores[own].tolist(), model.other):
                        rarity = -model.log_expected(score, length)
                        evidence[row] = max(evidence[row], rarity)
                        if rarity < -np.log(LARGEST_CHANCE):
                            continue
                        text = data[bounds[row] : ends[first + b - 1]].tobytes()
                        start = len(text[: starts[first + a] - bounds[row]].decode())
                        passages[row].append({"start": start, "end": len(text.decode()), "score": score, "expected": float(np.exp(-rarity))})
            score = model.probability(evidence) if model else np.zeros(piece.num_rows)
            columns = [piece.column(piece.schema.get_field_index(c)) for c in kept]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(score), pa.array(evidence), pa.array(passages, kind)], [*kept, *added])

    schema = extended(documents, kept, f"toxic_score double, toxic_evidence double, {_SEGMENTS}")
    return documents.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; labels of a third of the documents are never learned from."""
    documents = read_table(spark, folder, "documents")
    model = learn(documents, read_table(spark, folder, "labels").where(~_held_out()))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= PREDICTED_FROM).cast("int").alias("predicted"),
        F.col("toxic_passages").alias("passages"),
    )
