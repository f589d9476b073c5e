"""Held-out accuracy of the category model and exactness of its scoring shortcut."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from bidmetrics.operators import categories
from bidmetrics.operators.categories import app_labels, app_words, predict, train
from bidmetrics.plans import views
from bidmetrics.sources.feeds import AMAX, TANX, read_log
from tests.conftest import data_folder


def test_held_out_accuracy_beats_majority_class(spark):
    # Made-up apps: each category has its own package words, and every app also carries noise words
    # and a shared stop word, so the words predict the category imperfectly.
    import random

    rng = random.Random(7)
    categories = [f"cat{i}" for i in range(12)]
    vocab = {c: [f"{c}word{j}" for j in range(6)] for c in categories}
    noise = [f"noise{j}" for j in range(40)]
    labels, words = [], []
    for a in range(600):
        category = categories[min(int(rng.expovariate(0.4)), 11)]
        app = f"app{a:04d}"
        labels.append((app, category))
        for w in rng.sample(vocab[category], 2) + rng.sample(noise, 2) + ["common"]:
            words.append((app, w))
    label_df = spark.createDataFrame(labels, "app_id STRING, category STRING")
    word_df = spark.createDataFrame(words, "app_id STRING, word STRING")
    held_out = F.abs(F.xxhash64("app_id")) % 5 == 0
    train_labels = label_df.where(~held_out)
    model = train(train_labels, word_df.join(train_labels, "app_id", "left_semi"))
    test_apps = label_df.where(held_out)
    predicted = predict(model, word_df.join(test_apps, "app_id", "left_semi"))
    joined = predicted.alias("p").join(test_apps.alias("t"), "app_id")
    accuracy = joined.where(F.col("p.category") == F.col("t.category")).count() / test_apps.count()
    majority = train_labels.groupBy("category").count().orderBy(F.desc("count"), "category").first()["category"]
    baseline = test_apps.where(F.col("category") == majority).count() / test_apps.count()
    assert accuracy > max(0.8, baseline + 0.3)


@pytest.mark.parametrize("feed", [TANX, AMAX])
def test_observed_labels_are_most_frequent_items(spark, feed):
    log = read_log(spark, f"{data_folder('sf0.01')}/{feed.name}_log.parquet", feed)
    got = {r.app_id: r.category for r in app_labels(log, feed).collect()}
    counts = {}
    for r in log.select(feed.app, feed.categories).collect():
        app, cats = r[0], r[1]
        if not app or cats is None:
            continue
        for item in cats.split("\x01"):
            if item.strip("".join(chr(i) for i in range(33))):
                counts.setdefault(app, {}).setdefault(item, 0)
                counts[app][item] += 1
    expected = {a: max(c.items(), key=lambda kv: (kv[1], kv[0].encode("utf-8")))[0] for a, c in counts.items()}
    assert got == expected


def brute_force(labels, words, max_df):
    """Naive Bayes scored against every category, in plain Python."""
    label = dict(labels)
    by_app = {}
    for app, word in words:
        by_app.setdefault(app, set()).add(word)
    train_apps = [a for a in by_app if a in label]
    df = {}
    for a in train_apps:
        for w in by_app[a]:
            df[w] = df.get(w, 0) + 1
    kept = {w for w, n in df.items() if n <= max_df * len(label)}
    n = {}
    for a in train_apps:
        for w in by_app[a] & kept:
            n[(w, label[a])] = n.get((w, label[a]), 0) + 1
    classes = sorted(set(label.values()))
    apps = {c: sum(1 for v in label.values() if v == c) for c in classes}
    total = {c: sum(v for (w, cc), v in n.items() if cc == c) for c in classes}
    out = {}
    for a, ws in by_app.items():
        ws = ws & kept
        scores = {
            c: math.log(apps[c] + 1) - len(ws) * math.log(total[c] + len(kept) + 1)
            + sum(math.log(n.get((w, c), 0) + 1) for w in ws)
            for c in classes
        }
        best = max(classes, key=lambda c: (scores[c], c))
        z = sum(math.exp(s - scores[best]) for s in scores.values())
        out[a] = (best, 1.0 / z)
    return out


def test_scoring_matches_brute_force(spark):
    # Made-up apps: two categories of games and one of news, with shared and unique words.
    labels = [("a1", "games"), ("a2", "games"), ("a3", "news"), ("a4", "shop"), ("a5", "news")]
    words = [
        ("a1", "puzzle"), ("a1", "fun"), ("a2", "puzzle"), ("a2", "kids"), ("a3", "daily"),
        ("a3", "fun"), ("a4", "deal"), ("a5", "daily"), ("a5", "world"),
        ("q1", "puzzle"), ("q2", "daily"), ("q2", "fun"), ("q3", "unknown"), ("q4", "deal"), ("q4", "kids"),
    ]
    label_df = spark.createDataFrame(labels, "app_id STRING, category STRING")
    word_df = spark.createDataFrame(words, "app_id STRING, word STRING")
    model = train(label_df, word_df.join(label_df, "app_id", "left_semi"), max_df=0.5)
    got = {r.app_id: (r.category, r.confidence) for r in predict(model, word_df).collect()}
    expected = brute_force(labels, words, 0.5)
    assert set(got) == set(expected)
    for app, (category, confidence) in expected.items():
        assert got[app][0] == category, app
        assert got[app][1] == pytest.approx(confidence, rel=1e-9), app


@pytest.mark.parametrize("share", [0.0, 0.2, 1.0])
def test_scores_per_category_stay_with_their_app(spark, monkeypatch, share):
    # Made-up apps that share words to different degrees, so that all, some or none of the words are common.
    monkeypatch.setattr(categories, "COMMON_SHARE", share)
    labels = [(f"a{i}", f"c{i % 7}") for i in range(40)]
    words = [(f"a{i}", w) for i in range(50) for w in ("all", f"half{i % 2}", f"few{i % 9}", f"own{i}")]
    label_df = spark.createDataFrame(labels, "app_id STRING, category STRING")
    word_df = spark.createDataFrame(words, "app_id STRING, word STRING")
    predicted = predict(train(label_df, word_df), word_df)
    plan = predicted._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(app_id#\d+, [^)]*category#", plan)
    expected = brute_force(labels, words, 1.0)
    found = {r.app_id: r.confidence for r in predicted.collect()}
    assert found == pytest.approx({app: confidence for app, (_, confidence) in expected.items()}, rel=1e-9)


def test_apps_without_categories_get_a_prediction(spark):
    from bidmetrics.operators.categories import category_predictions

    log = read_log(spark, f"{data_folder('sf0.01')}/tanx_log.parquet", TANX)
    # Made-up gap: the categories of every fourth app (by hash) are removed before prediction.
    hidden = F.abs(F.xxhash64("pid")) % 4 == 0
    blanked = log.withColumn("cg", F.when(hidden, F.lit(None)).otherwise(F.col("cg")))
    out = category_predictions(blanked, TANX).cache()
    hidden_apps = {r.pid for r in log.where(hidden & F.col("pid").isNotNull() & (F.col("pid") != "")).select("pid").distinct().collect()}
    predicted = {r.app_id: r for r in out.where(F.col("source") == "predicted").collect()}
    assert set(predicted) == hidden_apps
    known = {r.category for r in out.where(F.col("source") == "observed").select("category").collect()}
    assert all(r.category in known for r in predicted.values())
    assert all(0.0 < r.confidence <= 1.0 for r in predicted.values())
    assert out.groupBy("app_id").count().where(F.col("count") > 1).count() == 0


def test_predictions_from_listings(spark):
    checked = views.category_prediction_check(spark, data_folder("sf0.1")).toPandas()
    assert not checked.duplicated(["feed", "app_id"]).any()
    for _, feed in checked.groupby("feed"):
        assert feed["predicted"].notna().all() and set(feed["predicted"]) <= set(feed["actual"])
        assert (feed["actual"] == feed["predicted"]).mean() >= 0.4


def test_predictions_of_very_few_apps(spark):
    words = spark.createDataFrame([("a", "puzzle")], "app_id STRING, word STRING")
    two = spark.createDataFrame([("a", "games"), ("b", "news")], "app_id STRING, category STRING")
    found = {r.app_id: r.predicted for r in categories.cross_predictions(two, words).collect()}
    assert found == {"a": "news", "b": "games"}
    assert [r.predicted for r in categories.cross_predictions(two.where("app_id = 'a'"), words).collect()] == [None]
