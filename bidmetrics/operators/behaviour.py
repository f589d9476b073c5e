"""What devices do across apps: shared audiences, joint reach, interests, sessions, and which app follows which.

All functions take requests as ``requests_of_devices`` gives them. One device may send a third of all
requests, or use thousands of apps. Requests are therefore reduced to half-hours before a device's history is
put in order, and the pairs of a device's apps are dealt out in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidmetrics.functions.calendar import DEFAULT_TZ, local_day
from bidmetrics.functions.keys import strip_control
from bidmetrics.operators.reports import CATEGORY_SEPARATOR
from bidmetrics.session import cut_lineage, keep_sketches_hashed
from bidmetrics.sources.feeds import Feed

#: Values that stand for no single device.
PLACEHOLDER_DEVICES = ["", "02:00:00:00:00:00", "00000000-0000-0000-0000-000000000000"]
IDLE_MS = 1_800_000
BLOCK_APPS = 256  # apps of one device on either side of a block of pairs


def requests_of_devices(log: DataFrame, feed: Feed) -> DataFrame:
    """``feed, app_id, categories, device_id, row_key`` of the requests whose device names a single one.

    ``app_id`` and ``categories`` may be NULL.
    """
    device = F.coalesce(*[F.col(d) for d in feed.devices])
    own = [F.col(feed.app).alias("app_id"), F.col(feed.categories).alias("categories"), device.alias("device_id")]
    rows = log.select(F.lit(feed.name).alias("feed"), *own, "row_key")
    return rows.where(F.col("device_id").isNotNull() & ~F.col("device_id").isin(PLACEHOLDER_DEVICES))


def sets_of_apps(used: DataFrame) -> DataFrame:
    """``feed, apps, devices``: how many devices use exactly these apps, from ``feed, app_id, device_id``; rows may repeat."""
    keep_sketches_hashed(used.sparkSession)
    own = used.groupBy("feed", "device_id").agg(F.sort_array(F.collect_set("app_id")).alias("apps"))
    return own.groupBy("feed", "apps").agg(F.count(F.lit(1)).alias("devices"))


def numbered_audiences(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``app, other, shared, either`` for every two apps with a device in common, in both orders, and the
    ``feed, app_id, size, app`` that the numbers stand for.

    ``shared`` is the number of devices that use both apps, ``either`` of those that use one at least. Devices
    with the same set of apps are counted together, so most work is done once for each set. There are far more
    pairs than apps, so pairs hold numbers, which follow the code point order of ``app_id``.
    """
    sets = cut_lineage(sets_of_apps(requests.where("app_id != ''").select("feed", "app_id", "device_id")).withColumn("set", F.monotonically_increasing_id()))
    members = sets.select("feed", "set", "devices", F.explode("apps").alias("app_id"))
    sizes = members.groupBy("feed", "app_id").agg(F.sum("devices").alias("size"))
    apps = cut_lineage(sizes.orderBy("app_id", "feed").withColumn("app", F.monotonically_increasing_id()))
    several = sets.where(F.size("apps") > 1).select("feed", "set", "devices", F.explode("apps").alias("app_id"))
    numbered = several.join(apps.drop("size"), ["feed", "app_id"]).groupBy("set", "devices").agg(F.sort_array(F.collect_list("app")).alias("apps"))
    last = F.floor((F.size("apps") - 1) / BLOCK_APPS).cast("int")
    blocks = numbered.withColumn("i", F.explode(F.sequence(F.lit(0), last))).withColumn("j", F.explode(F.sequence("i", last)))

    def block(number: str) -> F.Column:
        return F.slice("apps", F.col(number) * BLOCK_APPS + 1, F.lit(BLOCK_APPS))

    dealt = blocks.select("devices", block("i").alias("left"), block("j").alias("right")).repartition("left", "right")
    pairs = dealt.select("devices", F.explode("left").alias("a"), "right").select("devices", "a", F.explode("right").alias("b"))
    shared = pairs.where("a < b").groupBy("a", "b").agg(F.sum("devices").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(apps.select(F.col("app").alias(side), F.col("size").alias(f"size_{side}")), side)
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    order = F.inline(F.array(F.struct(F.col("a").alias("app"), F.col("b").alias("other")), F.struct(F.col("b").alias("app"), F.col("a").alias("other"))))
    return shared.select(order, "shared", either.alias("either")), apps


def shared_audiences(requests: DataFrame) -> DataFrame:
    """``feed, app_id, other_id, shared, either`` for every two apps with a device in common, in both orders."""
    pairs, apps = numbered_audiences(requests)
    others = apps.select(F.col("app").alias("other"), F.col("app_id").alias("other_id"))
    return pairs.join(apps, "app").join(others, "other").select("feed", "app_id", "other_id", "shared", "either")


def similar_apps(requests: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` apps whose audiences are most like each app's own, by shared devices of all that use either."""
    pairs, apps = numbered_audiences(requests)
    order = Window.partitionBy("app").orderBy(F.desc("similarity"), "other")
    found = pairs.withColumn("similarity", F.col("shared") / F.col("either")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    others = apps.select(F.col("app").alias("other"), F.col("app_id").alias("similar_app_id"))
    return found.join(apps, "app").join(others, "other").select(
        "feed", "app_id", "rank", "similar_app_id", F.col("shared").alias("shared_devices"), "similarity"
    )


def widest_reach(requests: DataFrame, most: int = 20) -> DataFrame:
    """``feed, step, app_id, new_devices, total_devices, reach`` of up to ``most`` apps that reach many devices together.

    Each step takes the app with the most devices that no app before it has, the smallest id of equal ones. Steps
    read the stored sets of apps that devices use, never the requests, and only the chosen app returns to the driver.
    """
    sets = cut_lineage(sets_of_apps(requests.where("app_id != ''").select("feed", "app_id", "device_id").distinct()))
    everyone = {r.feed: r.n for r in sets.groupBy("feed").agg(F.sum("devices").alias("n")).collect()}
    reached, steps, left = dict.fromkeys(everyone, 0), [], sets
    for step in range(1, most + 1):
        gains = left.select("feed", "devices", F.explode("apps").alias("app_id")).groupBy("feed", "app_id").agg(F.sum("devices").alias("n"))
        for feed, (lost, app) in gains.groupBy("feed").agg(F.min(F.struct(-F.col("n"), "app_id"))).collect():
            reached[feed] -= lost
            steps.append((feed, step, app, -lost, reached[feed], reached[feed] / everyone[feed]))
            left = left.where(~((F.col("feed") == feed) & F.array_contains("apps", app)))
    columns = "feed STRING, step INT, app_id STRING, new_devices BIGINT, total_devices BIGINT, reach DOUBLE"
    return requests.sparkSession.createDataFrame(steps, columns)


def interest_profiles(requests: DataFrame) -> DataFrame:
    """``feed, device_id, category, requests, share, lift`` from requests with ``feed, device_id, categories``.

    ``share`` is the part of a device's requests that have the category, ``lift`` how many times the whole feed's
    share that is. Only requests with a category count.
    """
    items = F.filter(F.array_distinct(F.split("categories", CATEGORY_SEPARATOR, -1)), lambda item: strip_control(item) != "")
    known = requests.select("feed", "device_id", items.alias("items")).where(F.size("items") > 0)
    # The NULL beside a request's categories counts the request itself.
    rows = known.select("feed", "device_id", F.explode(F.concat("items", F.array(F.lit(None).cast("string")))).alias("category"))
    counts = cut_lineage(rows.groupBy("feed", "device_id", "category").agg(F.count(F.lit(1)).alias("requests")))
    usual = counts.groupBy("feed", "category").agg(F.sum("requests").alias("usual"))
    totals = usual.where("category IS NULL").select("feed", F.col("usual").alias("total"))
    usual = usual.join(F.broadcast(totals), "feed").select("feed", "category", (F.col("usual") / F.col("total")).alias("usual"))
    all_requests = F.max(F.when(F.col("category").isNull(), F.col("requests"))).over(Window.partitionBy("feed", "device_id"))
    shares = counts.withColumn("share", F.col("requests") / all_requests)
    return shares.join(usual, ["feed", "category"]).select("feed", "device_id", "category", "requests", "share", (F.col("share") / F.col("usual")).alias("lift"))


def device_stretches(timed: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Requests of a device in one stretch of ``idle_ms`` on the clock, which are never in different sessions.

    ``timed`` has ``event_ms`` too. The columns are ``feed, device_id, stretch``, and of its requests
    ``start_ms, end_ms, requests, entry`` (time, key and app of the first) and ``apps``.
    """
    app = F.coalesce("app_id", F.lit(""))
    return timed.groupBy("feed", "device_id", F.floor(F.col("event_ms") / idle_ms).alias("stretch")).agg(
        F.min("event_ms").alias("start_ms"),
        F.max("event_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("requests"),
        F.min(F.struct("event_ms", "row_key", app.alias("app"))).alias("entry"),
        F.collect_set(app).alias("apps"),
    )


def device_sessions(stretches: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """``feed, device_id, start_ms, end_ms, requests, entry_app, apps``, one row per session.

    A request ``idle_ms`` or more after the device's last one starts a session. Only a device's stretches (see
    ``device_stretches``) are put in order, not its requests. The entry app is that of the first request, of those
    at the same time the one with the smallest key.
    """
    in_time = Window.partitionBy("feed", "device_id").orderBy("stretch")
    starts = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(in_time) >= idle_ms, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_time))
    return numbered.groupBy("feed", "device_id", "session").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("requests").alias("requests"),
        F.min("entry")["app"].alias("entry_app"),
        F.array_distinct(F.flatten(F.collect_list("apps"))).alias("apps"),
    ).drop("session")


def session_report(sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``feed, day, app_id, sessions, entries, mean_seconds`` of sessions by the local day that they start on."""
    touched = sessions.select("feed", local_day("start_ms", tz).alias("day"), (F.col("end_ms") - F.col("start_ms")).alias("ms"), "entry_app", F.explode("apps").alias("app_id"))
    return touched.groupBy("feed", "day", "app_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("app_id") == F.col("entry_app")).alias("entries"),
        (F.sum("ms") / (1000 * F.count(F.lit(1)))).alias("mean_seconds"),
    )


def app_transitions(timed: DataFrame) -> DataFrame:
    """``feed, app_id, next_app_id, transitions, devices, share`` for apps that devices open one after the other.

    ``timed`` has ``event_ms`` too; requests without an app are skipped. Requests are ordered within half-hours
    first. The last request of one and the first of the next then meet among these alone.
    """
    rows = timed.where("app_id != ''").select("feed", "device_id", "app_id", "event_ms", "row_key", F.floor(F.col("event_ms") / IDLE_MS).alias("stretch"))
    near = Window.partitionBy("feed", "device_id", "stretch").orderBy("event_ms", "row_key")
    ordered = rows.withColumns({"next_app_id": F.lead("app_id").over(near), "first": F.lag("app_id").over(near).isNull()})
    far = Window.partitionBy("feed", "device_id").orderBy("event_ms", "row_key")
    ends = ordered.where(F.col("first") | F.col("next_app_id").isNull()).withColumn("following", F.lead("app_id").over(far))
    across = ends.where("next_app_id IS NULL").withColumn("next_app_id", F.col("following"))
    columns = ["feed", "device_id", "app_id", "next_app_id"]
    moves = ordered.select(*columns).unionByName(across.select(*columns)).where("app_id != next_app_id")
    counted = moves.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).groupBy("feed", "app_id", "next_app_id").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("devices")
    )
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("feed", "app_id")))
