"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text's features are its letter n-grams of 3 and 4 bytes, word edges included, hashed into a fixed
number of buckets. The model averages the buckets' embeddings and applies a linear layer. It is
trained by stochastic gradient descent in numpy on a bounded sample of labelled documents, as many
from each language, cut into short stretches so that short texts are learned too. A softmax
temperature and a rejection threshold are then set on documents kept out of training.

The trained model is a few megabytes whatever the corpus holds, so it travels to the tasks, and
prediction reads every whole text once without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import column_bytes, extended, per_row, pieces, read_table

BUCKETS = 1 << 15
DIMENSIONS = 8
SAMPLE_DOCUMENTS = 6000  # labelled documents that training reads, over all languages
WRONG_SHARE = 0.02  # share of wrong predictions allowed among accepted documents
UNKNOWN = "und"

_STRETCH = 160  # features of one training example
_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams, in text order, and offsets by document."""
    letters = _LETTERS[data]
    inner = letters != ord(" ")
    size = len(data)
    found, places = [], []
    for length in (3, 4):
        if size < length:
            continue
        span = size - length + 1
        valid = inner[1 : 1 + span].copy()
        if length == 4:
            valid &= inner[2 : 2 + span]
        for back in range(1, length):  # n-grams stay within one document
            cut = bounds[1:-1] - back
            valid[cut[(cut >= 0) & (cut < span)]] = False
        at = np.flatnonzero(valid)
        code = np.zeros(span, np.uint32)
        for k in range(length):
            code = code << np.uint32(8) | letters[k : k + span]
        found.append(((code[at] ^ np.uint32(length)) * np.uint32(0x9E3779B1)) >> np.uint32(17))
        places.append(at)
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    if len(found) == 1:
        return found[0], np.searchsorted(places[0], bounds)
    # Per document first the 3-grams, then the 4-grams.
    first, second = (np.searchsorted(p, bounds) for p in places)
    offsets = first + second
    out = np.empty(offsets[-1], np.uint32)
    for values, own, other in ((found[0], first, second[:-1]), (found[1], second, first[1:])):
        out[np.arange(len(values)) + np.repeat(other, np.diff(own))] = values
    return out, offsets


@dataclass
class LanguageModel:
    """Embeddings, linear layer, softmax scale and the lowest score that is accepted."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    threshold: float = 0.0

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = per_row(np.add, self.embeddings[features], offsets)
        mean = total / np.maximum(np.diff(offsets), 1)[:, None]
        return mean @ self.weights + self.bias

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _softmax(self.logits(features, offsets) * self.scale)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: pa.Array, labels: list[str], epochs: int = 3, seed: int = 7) -> LanguageModel:
    """Fit the model; every fifth text is kept out to set the scale and the threshold."""
    languages = sorted(set(labels))
    y = np.searchsorted(np.array(languages), np.array(labels))
    features, offsets = [], [0]
    for _, data, bounds in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        found, own = subwords(data, bounds)
        features.append(found)
        offsets.extend(own[1:] + offsets[-1])
    features, offsets = np.concatenate(features), np.array(offsets)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    counts = np.diff(offsets)
    kept_out = np.arange(len(y)) % 5 == 4
    usable = np.flatnonzero(~kept_out & (counts > 0))
    batch = 64
    steps = epochs * max(120, len(usable) // batch)
    if not len(usable):
        return model
    for step in range(steps):
        rate = np.float32(4.0 * (1 - step / steps))
        rows = rng.choice(usable, batch)
        length = np.minimum(_STRETCH, counts[rows])
        begin = offsets[rows] + (rng.random(batch) * (counts[rows] - length + 1)).astype(int)
        at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - begin, length)
        own = features[at]
        cuts = np.append(0, np.cumsum(length))
        mean = per_row(np.add, model.embeddings[own], cuts) / length[:, None].astype(np.float32)
        wrong = _softmax(mean @ model.weights + model.bias).astype(np.float32)
        wrong[np.arange(batch), y[rows]] -= 1
        back = (wrong @ model.weights.T) / length[:, None].astype(np.float32)
        model.weights -= rate / batch * (mean.T @ wrong)
        model.bias -= rate / batch * wrong.sum(axis=0)
        # A bucket's embedding moves by its share in each text's mean; the larger rate makes up for the division.
        np.subtract.at(model.embeddings, own, np.repeat(back * (rate * 4), length, axis=0))
    _calibrate(model, features, offsets, y, np.flatnonzero(kept_out & (counts > 0)))
    return model


def _calibrate(model: LanguageModel, features: np.ndarray, offsets: np.ndarray, y: np.ndarray, rows: np.ndarray) -> None:
    """Choose the scale of the likeliest probabilities, and the threshold that leaves few errors."""
    if not len(rows):
        return
    logits = np.concatenate([model.logits(features[offsets[r] : offsets[r + 1]], np.array([0, counts])) for r in rows if (counts := offsets[r + 1] - offsets[r])])
    truth = y[rows]
    losses = {
        scale: -np.log(np.maximum(_softmax(logits * scale)[np.arange(len(rows)), truth], 1e-9)).mean()
        for scale in np.geomspace(0.1, 10, 41)
    }
    model.scale = float(min(losses, key=losses.get))
    p = _softmax(logits * model.scale)
    score, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(-score)
    wrong_share = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    accepted = np.flatnonzero(wrong_share <= WRONG_SHARE)
    # With few errors overall every score seen is accepted, and somewhat lower ones.
    lowest = score[order][accepted[-1]] if len(accepted) else 1.0
    model.threshold = float(lowest if len(accepted) < len(order) else lowest * 0.5)


def labelled_sample(documents: DataFrame, most: int = SAMPLE_DOCUMENTS) -> tuple[pa.Array, list[str]]:
    """Distinct texts and languages of at most about ``most`` labelled documents, as many from each language.

    Which documents is settled by a hash of their text, so equal tables give equal samples.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()
    if not counts:
        return pa.array([], pa.string()), []
    each = max(1, most // len(counts))
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, each / row["count"]))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = labelled.where(chance < shares[F.col("lang")]).distinct().limit(2 * most).toArrow()
    # Row order depends on the tasks; training takes them in a fixed order.
    rows = rows.sort_by([("text", "ascending"), ("lang", "ascending")])
    order = np.random.default_rng(1).permutation(rows.num_rows)
    rows = rows.take(pa.array(order)).combine_chunks()
    texts = rows.column("text")
    return (texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())), rows.column("lang").to_pylist()


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` to documents with ``text``.

    All columns stay; columns with the added names are replaced. Texts that are null or have no
    letter get ``und``, score 0, and are not accepted; so do all texts if there is no model.
    """
    added = ["lang_pred", "lang_score", "lang_accepted"]
    kept = [c for c in documents.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, bounds in pieces(batches):
            letters = _LETTERS[data]
            ascii_letter = (letters != ord(" ")) & (letters < 128)
            known = per_row(np.logical_or, ascii_letter, bounds, False)
            for row in np.flatnonzero(~known & (np.diff(bounds) > 0)):
                known[row] = any(map(str.isalpha, piece.column("text")[int(row)].as_py()))
            best, score = np.zeros(piece.num_rows, int), np.zeros(piece.num_rows)
            if model is not None:
                p = model.probabilities(*subwords(data, bounds))
                best, score = p.argmax(axis=1), p.max(axis=1).astype(float)
                names = np.array([*model.languages, UNKNOWN], dtype=object)
            else:
                known[:] = False
                names = np.array([UNKNOWN], dtype=object)
            best = np.where(known, best, len(names) - 1)
            score = np.where(known, score, 0.0)
            accepted = known & (score >= (model.threshold if model else 0))
            columns = [piece.column(piece.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], [*kept, *added]
            )

    schema = extended(documents, kept, "lang_pred string, lang_score double, lang_accepted boolean")
    return documents.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)


def fit(documents: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """A model learned from the documents' ``text`` and non-null ``lang``; None if there are none."""
    texts, labels = labelled_sample(documents, most)
    return train(texts, labels) if labels else None


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def accepted_documents(documents: DataFrame) -> DataFrame:
    """The documents whose language the model accepts, learned from those that are not held out.

    Null, empty and letterless texts go, as do all documents if none is labelled; copies fare alike.
    """
    model = fit(documents.where(~_held_out()))
    own = {f"own_{i}": c for i, c in enumerate(documents.columns)}
    rows = documents.select(*[F.col(f"`{c}`").alias(o) for o, c in own.items()], F.col("text"))
    return identify(rows, model).where("lang_accepted").select(*[F.col(o).alias(c) for o, c in own.items()])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is never learned from."""
    documents = read_table(spark, folder, "documents")
    model = fit(documents.where(~_held_out()))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )
