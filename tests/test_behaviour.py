"""Audiences, sessions and transitions beyond what the reference SQL states: later loads, crowded devices, errors."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidmetrics.operators import behaviour as B
from bidmetrics.plans import audience
from bidmetrics.sources.feeds import AMAX, TANX
from tests.conftest import data_folder
from tests.frames import bytes_shuffled, duckdb_result

MONDAY = 1764000000000


def write_logs(spark, folder, requests):
    """Made-up logs: ``(device, app, ms after a Monday)`` in the Tanx log, and an empty Amax log."""
    rows = [(f"{i:032d}{MONDAY + ms}", app, None, None, device) for i, (device, app, ms) in enumerate(requests)]
    spark.createDataFrame(rows, TANX.schema).write.mode("overwrite").parquet(f"{folder}/tanx_log.parquet")
    spark.createDataFrame([], AMAX.schema).write.mode("overwrite").parquet(f"{folder}/amax_log.parquet")


def test_a_later_load_adds_to_stored_devices(spark, tmp_path):
    folder = str(tmp_path)

    def weekly():
        return {r["count"] for r in audience.approx_period_from_stored_sketches(spark, folder).where("grain = 'week'").collect()}

    def active():
        return sorted((r.active, r.kept, r.gained, r.lost) for r in audience.monthly_audience_change(spark, folder).collect())

    write_logs(spark, folder, [(d, "app", 0) for d in "abc"])
    assert weekly() == {3} and active() == [(0, 0, 0, 3), (3, 0, 3, 0)]
    write_logs(spark, folder, [(d, "app", 5) for d in "de"])
    for _ in range(2):  # loading the same rows again changes nothing
        assert weekly() == {5} and active() == [(0, 0, 0, 5), (5, 0, 5, 0)]


EXACT_CHANGE = """
WITH rows AS (
    SELECT 'tanx' AS feed, coalesce(pid, '') AS app_id, coalesce(mdid, '') AS device, row_key FROM tanx_log WHERE pid IS NOT NULL OR mdid IS NOT NULL
    UNION ALL
    SELECT 'amax', coalesce(aid, ''), coalesce(mac, did, ''), row_key FROM amax_log WHERE aid IS NOT NULL OR mac IS NOT NULL OR did IS NOT NULL
),
seen AS (
    SELECT DISTINCT feed, app_id, device,
        CAST(date_trunc('month', (make_timestamp(try_cast(substr(row_key, 33) AS BIGINT) * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai') AS DATE) AS month
    FROM rows WHERE regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000
),
before AS (SELECT feed, app_id, device, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, true AS was FROM seen WHERE month < DATE '9999-12-01')
SELECT feed, app_id, month, count(*) FILTER (s.device IS NOT NULL) AS active, count(*) FILTER (s.device IS NOT NULL AND was) AS kept,
    count(*) FILTER (was IS NULL) AS gained, count(*) FILTER (s.device IS NULL) AS lost
FROM (SELECT *, device AS own FROM seen) s FULL JOIN before b USING (feed, app_id, device, month)
GROUP BY ALL
""".replace("s.device IS", "own IS")


def test_monthly_change_is_close_to_exact_counts(spark):
    path, keys = data_folder("sf0.01"), ["feed", "app_id", "month"]
    counts = ["active", "kept", "gained", "lost"]
    found = audience.monthly_audience_change(spark, path).toPandas().set_index(keys)[counts].sort_index()
    exact = duckdb_result(EXACT_CHANGE, path)
    exact["month"] = exact["month"].map(lambda m: m.date() if hasattr(m, "date") else m)
    exact = exact.set_index(keys)[counts].sort_index()
    assert list(found.index) == list(exact.index)
    either = exact["active"] + exact["lost"]
    assert (found.sub(exact).abs().max(axis=1) <= (0.1 * either).clip(lower=1)).all()


def test_a_device_with_many_apps_is_dealt_in_blocks(spark, monkeypatch):
    # Made-up requests: one device uses 40 apps, others two each.
    monkeypatch.setattr(B, "BLOCK_APPS", 7)
    used = {"many": [f"a{i:02d}" for i in range(40)]} | {f"d{i}": [f"a{i:02d}", f"a{i + 1:02d}"] for i in range(39)}
    rows = [("tanx", app, device, "k") for device, apps in used.items() for app in apps]
    requests = spark.createDataFrame(rows, "feed STRING, app_id STRING, device_id STRING, row_key STRING")
    found = {(r.app_id, r.other_id): (r.shared, r["either"]) for r in B.shared_audiences(requests.unionByName(requests)).collect()}
    users = {app: {d for d, apps in used.items() if app in apps} for app in used["many"]}
    assert found == {(a, b): (len(users[a] & users[b]), len(users[a] | users[b])) for a in users for b in users if a != b}


def test_pairs_of_apps_are_compared_without_their_names(spark):
    # Made-up apps with very long ids, all used by the same devices.
    apps = [f"{i:03d}" + "x" * 2000 for i in range(60)]
    requests = spark.createDataFrame([("tanx", a, f"d{d}", "k") for a in apps for d in range(2)], "feed STRING, app_id STRING, device_id STRING, row_key STRING")
    similar = B.similar_apps(requests)
    found = {(r.app_id, r["rank"]): (r.similar_app_id, r.shared_devices, r.similarity) for r in similar.collect()}
    assert found == {(a, i + 1): (b, 2, 1.0) for a in apps for i, b in enumerate([b for b in apps if b != a][:10])}
    assert bytes_shuffled(similar) < 2000 * 60 * 59 / 2


def test_sessions_over_half_hours(spark):
    # Made-up requests of one device: gaps just under and exactly at the idle time, and two requests at one time.
    times = [(1_799_999, "x"), (3_599_998, "y"), (5_399_998, "z"), (5_399_998, None), (5_400_000, "x")]
    rows = [("tanx", app, "d", f"k{i}", ms) for i, (ms, app) in enumerate(times)]
    timed = spark.createDataFrame(rows, "feed STRING, app_id STRING, device_id STRING, row_key STRING, event_ms BIGINT")
    found = sorted((r.start_ms, r.end_ms, r.requests, r.entry_app, *sorted(r.apps)) for r in B.device_sessions(B.device_stretches(timed)).collect())
    assert found == [(1_799_999, 3_599_998, 2, "x", "x", "y"), (5_399_998, 5_400_000, 3, "z", "", "x", "z")]
    moves = B.app_transitions(timed).select("app_id", "next_app_id", F.col("share")).collect()
    assert sorted(map(tuple, moves)) == [("x", "y", 1.0), ("y", "z", 1.0), ("z", "x", 1.0)]
