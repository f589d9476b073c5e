"""App category prediction: learn categories from apps whose requests carry them and predict one
for apps whose requests never do.

Labels: an app's category is its most frequent kept category item (ties to the greatest code
point). Features: the distinct parts of the app's package names, lower-case, in any script and
with digits. The model is a multinomial naive Bayes over word presence with add-one smoothing, fitted and
applied with joins and grouped aggregates:

* common words (``com``, ``android``) are weighed by the model like all others; a caller can drop words
  found in more than a share ``max_df`` of the labelled apps;
* an app is scored only against categories that share a word with it; every other category's score
  depends on the app's word count ``k`` alone, so the best of them and their total probability mass
  are precomputed per ``k``. The arg max and the posterior are therefore exact over all categories
  without pairing every app with every category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidmetrics.functions.keys import strip_control
from bidmetrics.operators.reports import CATEGORY_SEPARATOR
from bidmetrics.session import cut_lineage
from bidmetrics.sources.feeds import Feed

DEFAULT_MAX_DF = 1.0
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
COMMON_SHARE = 0.001  # of the labelled apps; no more words can be common than a thousand times those of one app
FOLDS = 5  # parts of the apps that are predicted in turn from the others
LISTING_SMOOTHING = 0.03  # listings have few apps per category and many words, so unseen words count for little


def app_labels(log: DataFrame, feed: Feed) -> DataFrame:
    """``app_id, category, label_share``: each app's most frequent kept category item."""
    items = log.where(F.col(feed.app).isNotNull() & (F.col(feed.app) != F.lit(""))).select(
        F.col(feed.app).alias("app_id"),
        F.explode(F.split(F.col(feed.categories), CATEGORY_SEPARATOR, -1)).alias("category"),
    )
    counts = (
        items.where(strip_control("category") != F.lit(""))
        .groupBy("app_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("app_id").agg(
        F.max(F.struct("n", "category")).alias("best"), F.sum("n").alias("total")
    )
    return best.select(
        "app_id",
        F.col("best.category").alias("category"),
        (F.col("best.n") / F.col("total")).alias("label_share"),
    )


def app_words(log: DataFrame, feed: Feed) -> DataFrame:
    """``app_id, word``: distinct words of each app's package names (packages deduplicated first)."""
    packages = (
        log.where(F.col(feed.app).isNotNull() & (F.col(feed.app) != F.lit("")) & F.col(feed.package).isNotNull())
        .select(F.col(feed.app).alias("app_id"), F.lower(F.col(feed.package)).alias("package"))
        .distinct()
    )
    words = packages.select(
        "app_id", F.explode(F.regexp_extract_all("package", F.lit(WORD_PATTERN), 0)).alias("word")
    )
    return words.distinct()


def word_counts(labels: DataFrame, words: DataFrame, *parts: str) -> DataFrame:
    """``word, category, apps``: labelled apps of each category whose names hold a word, also per column of ``parts``."""
    labelled = words.join(labels.select("app_id", "category", *parts), "app_id")
    return labelled.groupBy(*parts, "word", "category").agg(F.count(F.lit(1)).alias("apps"))


def train(
    labels: DataFrame, words: DataFrame, max_df: float = DEFAULT_MAX_DF, smoothing: float = 1.0
) -> dict[str, DataFrame]:
    """A model of the categories in ``labels`` (``app_id, category``) from ``words`` (``app_id, word``)."""
    return train_from_counts(labels, word_counts(labels, words), max_df, smoothing)


def train_from_counts(
    labels: DataFrame, counts: DataFrame, max_df: float = DEFAULT_MAX_DF, smoothing: float = 1.0
) -> dict[str, DataFrame]:
    """Model tables: ``words (word, common, found)``, ``classes (category, log_prior, log_norm)``.

    ``found`` lists the categories that a word was seen in with its count ``n``. Each word counts ``smoothing``
    times more in every category than it was seen; ``n`` is in units of that.
    """
    n_apps = labels.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    found = F.collect_list(F.struct("category", (F.col("apps") / F.lit(smoothing)).alias("n"))).alias("found")
    known = counts.groupBy("word").agg(F.sum("apps").alias("df"), found).where(F.col("df") <= F.lit(max_df * n_apps))
    known = cut_lineage(known.select("word", (F.col("df") > F.lit(COMMON_SHARE * n_apps)).alias("common"), "found"))
    vocabulary = known.count()
    priors = labels.groupBy("category").agg(F.count(F.lit(1)).alias("apps"))
    totals = known.select(F.inline("found")).groupBy("category").agg(F.sum("n").alias("t"))
    classes = priors.join(totals, "category", "left").select(
        "category",
        F.log(F.col("apps") + F.lit(1.0)).alias("log_prior"),
        F.log(F.coalesce(F.col("t"), F.lit(0.0)) + F.lit(float(vocabulary) + 1.0)).alias("log_norm"),
    )
    return {"words": known, "classes": cut_lineage(classes)}


def predict(model: dict[str, DataFrame], words: DataFrame) -> DataFrame:
    """``app_id, category, confidence`` for every app of ``words`` (apps without kept words too).

    The words of an app are brought together first, rare ones with their counts. Those of common words are sent to
    every task, so an app is scored where its words are, and its scores per category are never shuffled.
    """
    known, classes = model["words"], model["classes"]
    rare = known.select("word", F.lit(True).alias("known"), F.when(~F.col("common"), F.col("found")).alias("own"))
    word = F.when(F.col("known"), F.struct("word", "own"))
    apps = words.join(rare, "word", "left").groupBy("app_id").agg(F.collect_list(word).alias("words"))
    apps = cut_lineage(apps.withColumn("k", F.size("words")))
    # Word counts that occur; there are no more than words in the longest texts.
    counts = sorted(row["k"] for row in apps.select("k").distinct().collect())
    # Score of each category for an app sharing no word with it, per word count k.
    base = classes.select(
        "category", "log_prior", "log_norm", F.explode(F.array(*map(F.lit, counts or [0]))).alias("k")
    ).withColumn("base", F.col("log_prior") - F.col("k") * F.col("log_norm"))
    per_k = base.groupBy("k").agg(
        F.max(F.struct("base", "category")).alias("best_default"),
        F.max("base").alias("shift"),
    )
    mass = base.join(per_k.select("k", "shift"), "k").groupBy("k").agg(
        F.sum(F.exp(F.col("base") - F.col("shift"))).alias("default_mass")
    )
    defaults = per_k.join(mass, "k")
    # Categories sharing at least one word with the app get their full score; an app without words keeps one empty row.
    common = known.where("common").select("word", F.col("found").alias("shared"))
    shared = (
        apps.repartition("app_id")
        .select("app_id", "k", F.explode_outer("words").alias("w"))
        .select("app_id", "k", F.col("w.word").alias("word"), F.col("w.own").alias("own"))
        .join(F.broadcast(common), "word", "left")
        .select("app_id", "k", F.inline_outer(F.coalesce("own", "shared")))
        .groupBy("app_id", "k", "category")
        .agg(F.sum(F.log(F.col("n") + F.lit(1.0))).alias("evidence"))
        .join(F.broadcast(classes), "category", "left")
        .join(F.broadcast(defaults), "k")
        .withColumn("base", F.col("log_prior") - F.col("k") * F.col("log_norm"))
        .withColumn("score", F.col("base") + F.col("evidence"))
    )
    # Posterior mass relative to exp(shift): every category at its default score, plus, for the
    # categories sharing a word, the gain of their full score over the default.
    scored = shared.groupBy("app_id").agg(
        F.max(F.when(F.col("score").isNotNull(), F.struct("score", "category"))).alias("best_shared"),
        F.sum(F.exp(F.col("score") - F.col("shift")) - F.exp(F.col("base") - F.col("shift"))).alias("gain"),
        *[F.first(c).alias(c) for c in ("best_default", "shift", "default_mass")],
    )
    best = F.when(
        F.col("best_shared").isNotNull() & (F.col("best_shared.score") >= F.col("best_default.base")),
        F.struct(F.col("best_shared.score").alias("score"), F.col("best_shared.category").alias("category")),
    ).otherwise(
        F.struct(F.col("best_default.base").alias("score"), F.col("best_default.category").alias("category"))
    )
    total = F.col("default_mass") + F.coalesce(F.col("gain"), F.lit(0.0))
    return scored.select(
        "app_id",
        best["category"].alias("category"),
        (F.exp(best["score"] - F.col("shift")) / total).alias("confidence"),
    )


def category_predictions(log: DataFrame, feed: Feed, max_df: float = DEFAULT_MAX_DF) -> DataFrame:
    """``app_id, category, source, confidence`` for every app of a feed's log.

    Apps whose requests carry categories keep their most frequent one (``source = 'observed'``,
    confidence its share of the app's items); the others get the model's prediction
    (``source = 'predicted'``, confidence its posterior probability).
    """
    labels = cut_lineage(app_labels(log, feed))
    words = cut_lineage(app_words(log, feed))
    # Labels and words are checkpointed: the model and the scoring read each of them several times.
    apps = log.where(F.col(feed.app).isNotNull() & (F.col(feed.app) != F.lit(""))).select(
        F.col(feed.app).alias("app_id")
    ).distinct()
    unlabelled = apps.join(labels, "app_id", "left_anti")
    unlabelled_words = words.join(unlabelled, "app_id", "left_semi")
    no_words = unlabelled.join(words, "app_id", "left_anti").select("app_id", F.lit(None).cast("string").alias("word"))
    model = train(labels, words, max_df)
    predicted = predict(model, unlabelled_words.unionByName(no_words))
    observed = labels.select(
        "app_id", "category", F.lit("observed").alias("source"), F.col("label_share").alias("confidence")
    )
    return observed.unionByName(predicted.select("app_id", "category", F.lit("predicted").alias("source"), "confidence"))


def main_categories(log: DataFrame, feed: Feed) -> DataFrame:
    """``app_id, category``: the item that occurs most often in an app's requests, the smallest of equals."""
    items = log.select(
        F.col(feed.app).alias("app_id"), F.explode(F.split(F.col(feed.categories), CATEGORY_SEPARATOR, -1)).alias("category")
    ).where(F.col("app_id").isNotNull() & (strip_control("category") != F.lit("")))
    counts = items.groupBy("app_id", "category").agg((-F.count(F.lit(1))).alias("fewest"))
    first = counts.groupBy("app_id").agg(F.min(F.struct("fewest", "category")).alias("first"))
    return first.select("app_id", "first.category")


def listing_words(listings: DataFrame) -> DataFrame:
    """``app_id, word``: distinct words of each app's title, publisher and description, without HTML tags."""
    text = F.regexp_replace(F.lower(F.concat_ws(" ", "title", "publisher", "description")), "<[^>]*>", " ")
    return listings.select("app_id", F.explode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)).alias("word")).distinct()


def cross_predictions(labels: DataFrame, words: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``app_id, actual, predicted`` for every app of ``labels`` (``app_id, category``).

    Apps are dealt into folds by their id, and each fold is predicted by a model of the other folds. Where these
    are empty, as with a handful of apps, the most common category of all other apps is taken; a single
    app has none.
    """
    dealt = labels.withColumn("fold", F.pmod(F.xxhash64("app_id"), F.lit(folds)))
    fold = F.col("fold")
    counts = cut_lineage(word_counts(dealt, words, "fold"))
    predicted = None
    for k in range(folds):
        others = counts.where(fold != k).groupBy("word", "category").agg(F.sum("apps").alias("apps"))
        model = train_from_counts(dealt.where(fold != k), others, smoothing=LISTING_SMOOTHING)
        asked = dealt.where(fold == k).select("app_id").join(words, "app_id", "left")
        part = cut_lineage(predict(model, asked).select("app_id", F.col("category").alias("learned")))
        predicted = part if predicted is None else predicted.unionByName(part)
    common = labels.groupBy("category").count().orderBy(F.desc("count"), "category").limit(2).collect()
    first = F.lit(common[0]["category"] if common else None)
    second = F.lit(common[1]["category"] if len(common) > 1 else None)
    alone = bool(common) and common[0]["count"] == 1
    other = F.when((F.col("category") == first) & F.lit(alone), second).otherwise(first)
    return labels.join(predicted, "app_id", "left").select(
        "app_id", F.col("category").alias("actual"), F.coalesce("learned", other).alias("predicted")
    )
