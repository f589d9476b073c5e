"""Corpus operators against brute force, reference SQL, planted cases and held-out accuracy."""

from __future__ import annotations

import hashlib
import pickle
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidmetrics.llm import (
    decontamination,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    personal_data,
    secrets,
    suffixes,
    toxicity,
)
from tests.conftest import data_folder


def texts(folder):
    rows = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{data_folder(folder)}/documents.parquet' ORDER BY doc_id")
    return dict(rows.fetchall())


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contamination_matches_sql(spark, folder):
    path = data_folder(folder)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'")
    want = sorted(con.sql(decontamination.CONTAMINATION_SQL).fetchall())
    assert sorted(map(tuple, decontamination.benchmark_contamination(spark, path).collect())) == want


def test_benchmark_in_blocks_gives_the_same(spark):
    docs = spark.read.parquet(data_folder("sf0.001") + "/documents.parquet")
    items = spark.read.parquet(data_folder("sf0.001") + "/benchmark.parquet")
    columns = ["doc_id", "n_words", "hit_runs", "hit_items"]
    whole = decontamination.benchmark_hits(docs, items).select(columns)
    blocks = decontamination.benchmark_hits(docs, items, block_bytes=5000).select(columns)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, blocks.collect()))


def test_size_of_windows_sent_to_tasks():
    rng = random.Random(3)
    texts = pa.array([" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(5000)])
    tables = decontamination.compile_windows(texts)
    assert len(pickle.dumps(tables)) < 6 * sum(map(len, texts.to_pylist())) + (4 << decontamination._TABLE_BITS)


def test_fingerprints_of_edited_texts(spark):
    found, docs = by_id(fingerprints.document_fingerprints(spark, data_folder("sf0.01"))), texts("sf0.01")
    ids = list(docs)
    for i, doc in enumerate(ids):
        text, following = docs[doc], docs[ids[(i + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert np.mean([r.near_edited > r.near_next for r in found.values()]) > 0.95


def repeated_bytes(docs, length):
    counts = Counter(t[i : i + length] for t in docs.values() for i in range(len(t) - length + 1))
    for doc, text in docs.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        yield doc, int(gone.sum()), hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 2])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowd):
    # Made-up texts of few letters that share pieces of each other, some of them many times.
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcdé", k=rng.randint(150, 600))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(pool)[rng.randint(0, 80) :] for _ in range(rng.randint(0, 4)))) for i in range(80)]
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    found = by_id(suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")))
    for doc, removed, digest in repeated_bytes({i: t.encode() for i, t in rows}, 200):
        assert (found[doc].n_removed, found[doc].kept_sha256) == (removed, digest)


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("limit, value", [("BLOCK_WORDS", near_duplicates.BLOCK_WORDS), ("BLOCK_WORDS", 400), ("BLOCK_TEXTS", 7)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, limit, value):
    # Made-up texts: one large family of near copies with a few changed words each, and unrelated ones.
    rng = random.Random(9)
    base = [f"w{rng.randint(0, 999)}" for _ in range(120)]
    rows = []
    for i in range(60):
        words = list(base) if i < 45 else [f"w{rng.randint(0, 999)}" for _ in range(120)]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = "changed"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(near_duplicates, limit, value)
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")))
    sets = [shingles(t) for _, t in rows]
    for i, own in enumerate(sets):
        near = sum(len(own & other) >= 0.8 * len(own | other) for j, other in enumerate(sets) if j != i)
        assert found[i].n_links == near


def test_texts_of_a_template_are_not_all_compared(spark, monkeypatch):
    # Made-up texts: 200 share three quarters of their words and have no link; every tenth has a near copy.
    template = [f"t{i}" for i in range(90)]
    rows = []
    for i in range(200):
        own = [f"own{i}x{k}" for k in range(30)]
        rows.append((i, " ".join(template + own)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join(template + own[:-3])))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    sizes = []
    blocks = near_duplicates._blocks

    def seen(members):
        sizes.append(max((r["count"] for r in members.groupBy("family").count().collect()), default=0))
        return blocks(members)

    monkeypatch.setattr(near_duplicates, "_blocks", seen)
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")))
    assert sizes[0] > 100 and sizes[1:] == [2]
    assert {i for i, r in found.items() if r.n_links} == {i for i, _ in rows if i % 10 == 0}
    assert all(found[1000 + i].class_id == i for i in range(0, 200, 10))


def test_leaves_of_a_tree_meet_across_ranges(spark):
    # Six leaves that share a beginning, sorted into ranges of one or two leaves each.
    leaves = spark.createDataFrame([(i, 100 + i) for i in range(6)], "label BIGINT, mark BIGINT")
    fields = "a BIGINT, b BIGINT, label BIGINT"
    ranges = leaves.repartitionByRange(4, "label").sortWithinPartitions("label")
    edges = ranges.mapInArrow(near_duplicates._neighbours, fields).where("b IS NULL").selectExpr("label", "a AS mark").distinct()
    across = edges.repartition(1).sortWithinPartitions("label").mapInArrow(near_duplicates._neighbours, fields)
    found = {(r.a, r.b) for r in across.where("b IS NOT NULL").collect()}
    assert found == {(100 + i, 100 + j) for i in range(6) for j in (i + 1, i + 2) if j < 6}


def test_secret_formats_match_patterns(spark):
    found = by_id(secrets.document_secrets(spark, data_folder("sf0.01")))
    for doc, text in texts("sf0.01").items():
        spans = []
        for rank, (kind, pattern, group, least) in enumerate(
            [
                ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
                ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
                ("hex", re.compile("[0-9a-f]+"), 0, 24),
            ]
        ):
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text) if len(m[group]) >= least]
        assert found[doc].base_sha256 == hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest()


def test_literals_are_scored_by_the_names_they_reach():
    # Made-up configuration with invented values.
    text = 'seed_value = "Zx81kQpL0aV7"\nretries = 12345678\ndb_pwd = seed_value\n<credential>9fKq2LmX77</credential>\nprimary_key = customer_id\n'
    found = {text[a:b] for a, b, kind, _ in secrets.secret_spans(text) if kind == "literal"}
    assert found == {"Zx81kQpL0aV7", "9fKq2LmX77"}


@pytest.mark.parametrize("text", ["SEED=Zx81kQpL0aV7\nDB_PWD=${SEED}\n", "db_pwd=$b\nb=$c\nc=Zx81kQpL0aV7\n", "DB_PWD=${B}\nB=${C}\nC=Zx81kQpL0aV7\n"])
def test_literals_are_followed_through_references(text):
    # Made-up settings with an invented value.
    assert [text[a:b] for a, b, _, _ in secrets.secret_spans(text)] == ["Zx81kQpL0aV7"]


V = "Zx81kQpL0aV7"  # an invented value


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ('pwd = os.environ.get("DATABASE_PWD_7a1b")', []),
        ("session_key: user.session.primary2", []),
        ("private_key = keys[12].value", []),
        (f'a = "{V}"\ndb_pwd = a\na = "Yq92mRtN1bW8"', [V]),
        (f'db_pwd = """{V}"""', [V]),
        (f"db_pwd = '''{V}'''", [V]),
        (f'db_pwd = "{V[:6]}" + "{V[6:]}"', [f'{V[:6]}" + "{V[6:]}']),
        (f'db_pwd = "it\'s{V}"', [f"it's{V}"]),
        (f'db_pwd =\n    "{V}"', [V]),
        (f'db_pwd = (\n    "{V}")', [V]),
        (f'{{"auth":\n  "db_pwd": "{V}"}}', [V]),
        (f"db_pwd: {V}\nother: 1", [V]),
        (f"<db_pwd>{V}</db_pwd>", [V]),
        (f'db_pwd: str = "{V}"', [V]),
    ],
)
def test_literals_and_code_are_told_apart(text, want):
    # Made-up source and settings.
    assert [text[a:b] for a, b, kind, _ in secrets.secret_spans(text) if kind == "literal"] == want


def test_secrets_are_masked_once(spark):
    rows = [(1, 'x token = "0123456789abcdef0123456789abcdef" y'), (2, "plain")]  # invented token
    masked = by_id(secrets.without_secrets(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")))
    assert masked[1].text == 'x token = "[secret]" y' and masked[2].text == "plain"


def test_identifiers_are_found_by_context(spark):
    # Made-up people: contacts after "reach me", of which some have a format that no pattern knows.
    rows = [(i, f"you can reach me u{i}@mail.example.com any time") for i in range(20)]
    rows += [(100, "you can reach me handle#4711x any time"), (101, "we counted over again 4711x items")]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")))
    assert [(s.kind, s.start, s.end) for s in found[100].spans] == [("context", 17, 29)]
    assert not found[101].spans and found[3].spans[0].kind == "email"


def test_found_identifiers_support_new_contexts(spark):
    # Made-up people: badges seen after "reach me" among known contacts, and more of them after "badge number".
    rows = [(i, f"you can reach me u{i}@mail.example.com any time") for i in range(40)]
    rows += [(100 + i, f"you can reach me badge#{i}x any time") for i in range(8)]
    rows += [(200 + i, f"with the badge number badge#{i}x today") for i in range(14)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")))
    assert all([s.kind for s in found[i].spans] == ["context"] for i in [*range(100, 108), *range(200, 214)])


def test_contexts_are_learned_from_grouped_numbers(spark):
    # Made-up phone numbers, and one identifier of no known format.
    rows = [(i, f"please call me at +1 (555) 010-{1000 + i} today") for i in range(20)] + [(100, "please call me at ext#4711x today")]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")))
    assert [(s.kind, s.start, s.end) for s in found[100].spans] == [("context", 18, 27)]
    assert [s.kind for s in found[3].spans] == ["phone"]


@pytest.mark.parametrize("text", ["a@b.c%d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "+1 (017) 555-7713 4111 1111 1111 1111", "@@a@b-.c.d"])
def test_personal_formats_match_patterns(text):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    want = [(m.start(), m.end(), "email") for m in email.finditer(text)]
    want += [(m.start(), m.end(), "ip") for m in ip.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    assert [s for s in personal_data.format_spans(text) if s[2] in ("email", "ip")] == sorted(want)


def test_language_of_held_out_documents(spark):
    found = language.document_languages(spark, data_folder("sf0.01")).where("held_out")
    truth = spark.read.parquet(data_folder("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_toxicity_of_held_out_documents(spark):
    found = toxicity.document_toxicity(spark, data_folder("sf0.1")).where("held_out")
    labels = spark.read.parquet(data_folder("sf0.1") + "/labels.parquet")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    hits, misses, alarms = counts[1, 1], counts.get((1, 0), 0), counts.get((0, 1), 0)
    assert hits / (hits + misses) > 0.8 and hits / (hits + alarms) > 0.9


def test_maximal_segments():
    # 5 - 4 x 1 + 5 beats either alone; 2 after a gap of 20 stands alone.
    assert toxicity.maximal_segments([0, 5, 26], [5.0, 5.0, 2.0], -1.0) == [(0, 6, 6.0), (26, 27, 2.0)]


def test_mix_meets_its_targets(spark):
    # Made-up sources: one holds most tokens.
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 7, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 10)).alias("source"),
        F.concat(F.lit("one two three "), F.col("id")).alias("text"),
    )
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.count_tokens(F.col("text"))).alias("n")).collect()}

    def mixed(**target):
        mix = mixing.mix_sources(docs, mixing.Mixture(**target))
        return {r.source: r.n for r in mix.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}

    limited = mixed(repetition=1.5)
    assert max(limited[s] / sizes[s] for s in sizes) == pytest.approx(1.5, abs=0.02)
    even = np.array(list(mixed(entropy=0.9).values()), float)
    shares = even / even.sum()
    assert -(shares * np.log(shares)).sum() / np.log(len(shares)) == pytest.approx(0.9, abs=0.01)
    assert even.sum() == pytest.approx(sum(sizes.values()), rel=0.01)
