"""Secrets in text: known formats, and literals assigned to sensitive names in source or configuration.

Three formats are searched everywhere: an assignment to a password-like name, access key ids, and
long hexadecimal runs. Beyond them, assignments of code and configuration files (``name = "x"``,
``"name": "x"``, ``name: x``, ``NAME := x``, ``<name>x</name>``) are read into pairs of a name and a
literal: a string of any quotes, strings joined by operators, one on the next line, or an unquoted value.
Unquoted names, calls and indexes are code and no literals. Names assigned from other names pass their sensitivity on to the literal these stand for
(``key = "x"`` and later ``db_password = key``). A literal is scored by the parts of its target names
and by how much it looks like a generated value.

Only documents that hold the needed characters are searched closely, so prose costs little. No
shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidmetrics.llm.text import extended, pieces, read_table

KINDS = ("assign", "access", "hex", "literal")

# Formats of secrets: an assignment to a password-like name, an access key id, a long hexadecimal run.
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

# How telling a part of a name is, and how much other parts take away.
NAME_PARTS = {
    "password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "credential": 2.5, "credentials": 2.5,
    "token": 2.5, "apikey": 3.0, "bearer": 2.5, "auth": 1.5, "private": 1.5, "access": 1.0, "api": 1.0, "key": 1.5,
    "salt": 1.5, "signature": 1.0, "session": 0.5, "public": -2.0, "name": -2.0, "id": -1.0, "url": -2.0, "path": -2.0,
    "file": -2.0, "length": -3.0, "count": -3.0, "type": -2.0, "primary": -1.5, "foreign": -1.5,
}
LEAST_SCORE = 4.0
PLACEHOLDERS = re.compile(r"(?i)^(changeme|example|placeholder|redacted|secret|password|none|null|true|false|undefined|your[_-].*|x+|\*+|\.+)$")

_NAME = r"[A-Za-z_$][A-Za-z0-9_.$-]*+"
#: What is assigned to: a name or quoted key, perhaps with a type, and the sign; or an element of markup.
_TARGET = re.compile(
    rf"(?<![A-Za-z0-9_.$-])(?P<name>{_NAME})[\"']?[ \t]*+(?::[ \t]*+[A-Za-z_][\w.\[\]]*+[ \t]*+(?==[^=])|)(?::=|=>|=(?!=)|:(?!:|//))[ \t]*+"
    rf"|<(?P<tag>{_NAME})>(?P<inner>[^<>\n]++)</(?P=tag)>",
    re.ASCII,
)
_NEXT_LINE = re.compile(r"[\\(]?[ \t]*+\r?\n[ \t]*+(?=[rbuf]?[\"'`])", re.IGNORECASE)
_STRING = re.compile(
    r"""[rbuf]?(?:\"{3}(?P<a>.*?)\"{3}|'{3}(?P<b>.*?)'{3}|"(?P<c>(?:[^"\\\n]|\\.)*+)"|'(?P<d>(?:[^'\\\n]|\\.)*+)'|`(?P<e>[^`\n]*+)`)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_JOINED = re.compile(r"[ \t]*+(?:[+.&]|\|\|)?[ \t]*+(?:\\?\r?\n[ \t]*+)?(?:[+.&][ \t]*+)?(?=[rbuf]?[\"'`])", re.IGNORECASE)
_IS_KEY = re.compile(r"[ \t]*+[:=]")
_BARE = re.compile(rf"\$\{{{_NAME}\}}|[^\s\"'`,;(){{}}<>]++", re.ASCII)
_REFERENCE = re.compile(rf"^\$?\{{?({_NAME})\}}?$", re.ASCII)
_IDENTIFIER = re.compile(r"^[A-Za-z_$][\w$]*(?:(?:\.|::|->)[A-Za-z_$][\w$]*)*$", re.ASCII)
_LETTERS_OR_DIGITS = re.compile(r"[A-Za-z]+|[0-9]+")
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def format_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Spans of the three formats: start, end, kind, and where the secret itself starts."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= LEAST_HEX]
    return found


def name_score(name: str) -> float:
    """How sensitive a name sounds, from its parts (``dbPassword``, ``API_KEY``)."""
    return sum(NAME_PARTS.get(part.lower(), 0.0) for part in _PART.findall(name))


def literal_score(literal: str) -> float:
    """How much a literal looks like a generated value: its length, alphabets and entropy."""
    if len(literal) < LEAST_VALUE or " " in literal.strip() or PLACEHOLDERS.match(literal):
        return -10.0
    size = len(literal)
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(literal).values())
    alphabets = sum(any(map(test, literal)) for test in (str.islower, str.isupper, str.isdigit))
    return min(entropy, 4.5) / 2 + 0.5 * (alphabets - 1) + (0.5 if size >= 16 else 0.0)


@dataclass
class Literal:
    """A value written in the text: where it starts and ends, what it says, and the names that hold it."""

    start: int
    end: int
    value: str
    names: set[str]


def _quoted(text: str, at: int) -> tuple[int, int, str, int] | None:
    """The string at a place or on the next line, joined with those added to it: start, end, value, where to go on."""
    if line := _NEXT_LINE.match(text, at):
        at = line.end()
    parts, start, end, after = [], -1, -1, at
    while m := _STRING.match(text, at):
        if _IS_KEY.match(text, m.end()):
            break  # the next key of a mapping
        group = m.lastgroup
        start, end, after = m.start(group) if start < 0 else start, m.end(group), m.end()
        parts.append(m[group])
        if not (joined := _JOINED.match(text, after)):
            break
        at = joined.end()
    return (start, end, "".join(parts), after) if parts else None


def _is_code(text: str, m: re.Match) -> bool:
    """Whether an unquoted value is a call, an index or a name; generated values mix letters and digits more."""
    if text[m.end() : m.end() + 1] == "(" or "[" in m[0]:
        return True
    return bool(_IDENTIFIER.match(m[0])) and len(_LETTERS_OR_DIGITS.findall(re.sub(r"[^A-Za-z0-9]", "", m[0]))) < 4


def assigned_literals(text: str) -> list[Literal]:
    """Literals of the text with all names that they reach, directly or through other names.

    A name passes on the value that it has where it is used. One used before the line that sets it, as settings
    may be, stands for the first value that it gets.
    """
    literals: list[Literal] = []
    holds: dict[str, int | None] = {}  # the literal that a name has at this line, None for code
    first: dict[str, int] = {}
    early: dict[str, list[str]] = {}  # names given a name that is not set yet

    def give(name: str, literal: int | None) -> None:
        holds[name] = literal
        if literal is not None:
            literals[literal].names.add(name)
            first.setdefault(name, literal)

    at = 0
    while m := _TARGET.search(text, at):
        at, name, bare = m.end(), m["name"] or m["tag"], None
        if m["tag"]:
            found = m.start("inner"), m.end("inner"), m["inner"], m.end()
        elif not (found := _quoted(text, at)):
            if not (bare := _BARE.match(text, at)):
                continue
            found = bare.start(), bare.end(), bare[0], bare.end()
        start, end, value, after = found
        reference = _REFERENCE.match(value) if bare or value.startswith("${") else None
        if reference and reference[1] in holds:
            give(name, holds[reference[1]])
        elif reference and value.startswith("$"):
            early.setdefault(reference[1], []).append(name)
        elif bare and _is_code(text, bare):
            give(name, None)
            continue  # the code may hold assignments itself
        else:
            literals.append(Literal(start, end, value, set()))
            give(name, len(literals) - 1)
        at = after
    waiting = list(first)
    while waiting:
        source = waiting.pop()
        for name in early.pop(source, []):
            literals[first[source]].names.add(name)
            if name not in first:
                first[name] = first[source]
                waiting.append(name)
    return literals


def secret_spans(text: str) -> list[tuple[int, int, str, int]]:
    """All secrets of a text by start, then kind: those of known formats and sensitive literals."""
    found = format_spans(text)
    if "=" in text or ":" in text or "</" in text:
        covered = [(a, b) for a, b, _, _ in found]
        for one in assigned_literals(text):
            best = max(map(name_score, one.names))
            if best > 0 and best + literal_score(one.value) >= LEAST_SCORE:
                if not any(a <= one.start and one.end <= b for a, b in covered):
                    found.append((one.start, one.end, "literal", one.start))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


_HEX_BYTE = np.zeros(256, bool)
_HEX_BYTE[[*b"0123456789abcdef"]] = True


def _worth_reading(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows that can hold a secret: those with ``=``, ``:``, ``</``, ``AKIA`` or a long hexadecimal run."""
    signs = np.flatnonzero((data == ord("=")) | (data == ord(":")) | (data == ord("<")))
    rows = [np.searchsorted(bounds, signs, side="right") - 1]
    breaks = np.concatenate([[-1], np.flatnonzero(~_HEX_BYTE[data]), [len(data)]])
    runs = breaks[:-1][np.diff(breaks) > LEAST_HEX] + 1
    for start in runs:  # a run may go on over the end of a row
        end = breaks[np.searchsorted(breaks, start)]
        rows.append(np.arange(np.searchsorted(bounds, start, side="right") - 1, np.searchsorted(bounds, end, side="left")))
    letters = data == ord("K")
    if len(data) >= 4:
        akia = np.flatnonzero((data[:-3] == ord("A")) & letters[1:-2] & (data[2:-1] == ord("I")) & (data[3:] == ord("A")))
        rows.append(np.searchsorted(bounds, akia, side="right") - 1)
    return np.unique(np.concatenate(rows))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int32())]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of spans, to documents with ``text``.

    A span has its ``kind``, ``start`` and ``end`` in code points (end exclusive), and where the
    secret itself starts. Null and empty texts have none. All columns stay; one named ``secrets`` is
    replaced.
    """
    kept = [c for c in documents.columns if c != "secrets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, data, bounds in pieces(batches):
            found: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            texts = piece.column("text")
            for row in _worth_reading(data, bounds).tolist():
                for start, end, kind, secret in secret_spans(texts[row].as_py() or ""):
                    found[row].append({"kind": kind, "start": start, "end": end, "secret": secret})
            columns = [piece.column(piece.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _SPANS)], [*kept, "secrets"])

    schema = extended(documents, kept, "secrets array<struct<kind:string,start:int,end:int,secret:int>>")
    return documents.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)


def mask(text: F.Column, spans: F.Column, sign: str = "[secret]") -> F.Column:
    """The text with every secret replaced by a sign; overlapping secrets are replaced once."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: F.Column, span: F.Column) -> F.Column:
        ahead = span["secret"] >= state["at"]
        clear = F.substring(text, state["at"] + 1, span["secret"] - state["at"])
        return F.struct(
            F.when(ahead, F.concat(state["done"], clear, F.lit(sign))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    by_secret = F.array_sort(F.transform(spans, lambda s: F.struct(s["secret"].alias("secret"), s["end"].alias("end"))))
    masked = F.aggregate(
        by_secret, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) == 0, text).otherwise(masked)


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with their secrets masked; ``n_chars`` follows the new text.

    Null and empty texts stay as they are, repeated rows each have their row.
    """
    own = {f"own_{i}": c for i, c in enumerate(documents.columns)}
    found = find_secrets(documents.select(*[F.col(f"`{c}`").alias(o) for o, c in own.items()], F.col("text")))
    masked = mask(F.col("text"), F.col("secrets"))
    changed = {"text": masked, "n_chars": F.length(masked).cast("bigint")}
    touched = F.size("secrets") > 0
    return found.select(*[(F.when(touched, changed[c]).otherwise(F.col(o)) if c in changed else F.col(o)).alias(c) for o, c in own.items()])


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of these spans, and all spans listed."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
