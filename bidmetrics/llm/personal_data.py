"""Personal data: known formats, and unseen identifiers found by the contexts that known ones appear in.

Four formats are searched everywhere: e-mail addresses, IP addresses, payment card numbers that pass
the Luhn test, and international phone numbers. These are the seeds of a bootstrap:

* every seed, and every other token with a digit or an ``@``, is an instance; the two words before it are its pattern;
* patterns and instances form a graph. In each iteration a pattern is as trustworthy as its instances
  are on average, and an instance as its patterns together make it; seeds always count fully;
* identifiers that are nearly certain become seeds, and patterns are scored again until no more are trusted;
* identifiers in patterns trusted in the end are personal data too, whatever their format.

Texts are read once. What the iterations join are instances and patterns, and a pattern's instances
are summed before they travel, so a pattern used everywhere is no burden.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import pieces, read_table
from bidmetrics.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "context")

# Formats of personal data. An address is matched from its @, so that long words cost no more than short ones.
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

ITERATIONS = 3
LEAST_SEEDS = 5  # different seeds that a trusted pattern has been seen with
LEAST_TRUST = 0.6
LEAST_BELIEF = 0.9  # of a found identifier that counts as a seed for other patterns

_INSTANCE = re.compile(r"(?<!\S)\S*[0-9@]\S*")
_EDGES = ".,;:!?()[]{}<>\"'|"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and EMAIL_NAME.match(text[start - 1]):
            start -= 1
        domain = EMAIL_DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = sign + 1
        sign = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def format_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the four formats, by start and then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub(r"[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def instances(text: str, known: list[tuple[int, int, str]]) -> list[dict]:
    """Identifiers with the two words before them: known spans, which are seeds, and other identifier-like tokens."""
    seeds: list[list[int]] = []  # known spans that overlap are one seed
    for start, end, _ in known:
        if seeds and start < seeds[-1][1]:
            seeds[-1][1] = max(seeds[-1][1], end)
        else:
            seeds.append([start, end])
    spans, at = [(start, end, True) for start, end in seeds], 0
    for m in _INSTANCE.finditer(text):
        token = m[0].strip(_EDGES)
        if len(token) < 5:
            continue
        start = m.start() + m[0].index(token)
        end = start + len(token)
        while at < len(seeds) and seeds[at][1] <= start:
            at += 1
        if at == len(seeds) or seeds[at][0] >= end:
            spans.append((start, end, False))
    found = []
    for start, end, seed in sorted(spans):
        before = text[max(0, start - 80) : start].lower().split()[-2:]
        words = [w.strip(_EDGES) for w in before]
        if len(words) == 2 and all(w and not any(map(str.isdigit, w)) for w in words):
            found.append({"pattern": " ".join(words), "value": text[start:end], "start": start, "end": end, "seed": seed})
    return found


_SPAN = "array<struct<kind:string,start:int,end:int>>"
_SEEN = "array<struct<pattern:string,value:string,start:int,end:int,seed:boolean>>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    seen = pa.list_(
        pa.struct([("pattern", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_())])
    )
    for piece, data, bounds in pieces(batches):
        # All formats and all instances have a digit or an @.
        signs = np.flatnonzero(((data >= ord("0")) & (data <= ord("9"))) | (data == ord("@")))
        found: list[list[dict]] = [[] for _ in range(piece.num_rows)]
        others: list[list[dict]] = [[] for _ in range(piece.num_rows)]
        for row in np.unique(np.searchsorted(bounds, signs, side="right") - 1).tolist():
            text = piece.column("text")[row].as_py()
            known = format_spans(text)
            found[row] = [{"kind": k, "start": a, "end": b} for a, b, k in known]
            others[row] = instances(text, known)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("key"), pa.array(found, spans), pa.array(others, seen)], ["doc_id", "key", "known", "seen"]
        )


def _doubted() -> F.Column:
    """The chance that all patterns of a value err."""
    return F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))


def trusted_patterns(uses: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """``pattern, trust`` of the patterns that mark personal data, from ``pattern, value, seed``.

    Each iteration scores patterns by the mean score of their different values, then values that are no
    seeds by the chance that not all their patterns err. Patterns seen with fewer than ``LEAST_SEEDS``
    different seeds are not trusted. Values that trusted patterns make nearly certain then are seeds too,
    and all patterns are scored again, until no more become trusted.
    """
    graph = cut_lineage(uses.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    before = 0
    while True:
        supported = graph.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS).select("pattern")
        part = cut_lineage(graph.join(supported, "pattern"))
        scored = part.withColumn("score", F.col("seed").cast("double"))
        for step in range(iterations):
            patterns = cut_lineage(scored.groupBy("pattern").agg(F.avg("score").alias("trust")))
            if step + 1 < iterations:
                values = part.join(patterns, "pattern").groupBy("value").agg((1 - _doubted()).alias("believed"))
                scored = part.join(values, "value").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("believed")))
        trusted = patterns.where(F.col("trust") >= LEAST_TRUST)
        count = trusted.count()
        if count == before:
            return trusted
        before = count
        certain = part.join(trusted, "pattern").groupBy("value").agg((1 - _doubted()).alias("believed")).where(F.col("believed") >= LEAST_BELIEF)
        graph = cut_lineage(
            graph.join(certain, "value", "left").select("pattern", "value", (F.col("seed") | F.col("believed").isNotNull()).alias("seed"))
        )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every document, with ``doc_id`` and ``text``.

    ``spans`` is an array of ``kind, start, end`` in code points (end exclusive), by start, then kind; the kind
    ``context`` is of identifiers found by their context alone. Null and empty texts have none. Repeated rows
    each get the spans of their text.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    read = cut_lineage(keyed.mapInArrow(_read, f"doc_id {kind}, key bigint, known {_SPAN}, seen {_SEEN}"))
    seen = read.where(F.size("seen") > 0).select("key", F.explode("seen").alias("use")).select("key", "use.*")
    trusted = trusted_patterns(seen.select("pattern", "value", "seed"))
    new = (
        seen.where("NOT seed").join(trusted, "pattern")
        .groupBy("key")
        .agg(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end")).alias("new"))
    )
    order = F.transform(
        F.concat("known", F.coalesce("new", F.array().cast(_SPAN))),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.array_sort(order), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return read.select("doc_id", "key", "known").join(new, "key", "left").select("doc_id", spans.alias("spans"))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by format, a digest of these spans, and all spans listed."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "context")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
