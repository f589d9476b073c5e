"""Levels, frequent packages, joint reach and bursts against exhaustive or exact versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from bidmetrics.operators import behaviour as B
from bidmetrics.operators import bursts as BU
from bidmetrics.operators import history as H
from bidmetrics.plans import behaviour, tables, traffic
from bidmetrics.plans import reports as RP
from bidmetrics.sources.feeds import TANX
from bidmetrics.streaming import jobs
from tests.conftest import data_folder
from tests.frames import duckdb_result
from tests.test_behaviour import write_logs


def best_cuts(counts):
    """All ways to cut the series, compared one by one."""
    level, days = 2 * np.sqrt(np.array(counts) + 0.375), len(counts)

    def cost(cuts):
        parts = np.split(level, cuts)
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * math.log(days) * len(cuts), 7)

    ways = (list(c) for n in range(days) for c in itertools.combinations(range(1, days), n))
    return min(ways, key=lambda cuts: (cost(cuts), len(cuts), cuts))


def test_stretches_equal_the_best_of_all_ways():
    chance = random.Random(3)
    series = [[0], [7, 7], [0, 0, 90, 0, 0], [40, 0, 40, 0], [0, 60, 0, 60, 0, 60, 0]]
    series += [[chance.choice([0, 1, 5, 40, 90]) for _ in range(chance.randint(2, 10))] for _ in range(60)]
    for counts in series:
        assert H.stretch_starts(np.array(counts, float))[1:] == best_cuts(counts), counts


def test_a_new_level_is_found_and_steady_apps_are_left_alone(spark):
    # Made-up counts: one app drops to a fifth on day 20, another stays; one stray day lies years before the log.
    daily = [("tanx", f"2015-01-{d:02d}", "drops", 100 + d % 3 if d < 20 else 20 + d % 2) for d in range(1, 31)]
    daily += [("tanx", f"2015-01-{d:02d}", "steady", 50 + d % 5) for d in range(1, 31)] + [("tanx", "1999-01-01", "steady", 3)]
    frame = spark.createDataFrame(daily, "feed STRING, day STRING, app_id STRING, count BIGINT").selectExpr("feed", "date(day) day", "app_id", "count")
    (found,) = H.traffic_changes(frame).collect()
    assert (found.app_id, str(found.change_day)) == ("drops", "2015-01-20")
    assert (round(found.mean_before, 6), round(found.mean_after, 6)) == (101.0, round(225 / 11, 6))


def requests_of(folder):
    return duckdb_result(
        """SELECT 'tanx' AS feed, pid AS app_id, mdid AS device_id FROM tanx_log UNION ALL SELECT 'amax', aid, coalesce(mac, did) FROM amax_log""",
        folder,
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_widest_reach_equals_choosing_one_by_one(spark, name):
    users = defaultdict(lambda: defaultdict(set))
    for feed, app, device in requests_of(data_folder(name)).itertuples(index=False):
        if isinstance(app, str) and app and isinstance(device, str) and device not in B.PLACEHOLDER_DEVICES:
            users[feed][app].add(device)
    expected = []
    for feed, apps in users.items():
        everyone, reached = set().union(*apps.values()), set()
        for step in range(1, 21):
            app = min(apps, key=lambda a: (-len(apps[a] - reached), a))
            new = len(apps[app] - reached)
            if not new:
                break
            reached |= apps[app]
            expected.append((feed, step, app, new, len(reached), len(reached) / len(everyone)))
    found = behaviour.widest_reach_apps(spark, data_folder(name)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


EXACT_PACKAGES = """
WITH rows AS (SELECT 'tanx' AS feed, mpn AS package, row_key FROM tanx_log UNION ALL SELECT 'amax', abundle, row_key FROM amax_log),
days AS (
    SELECT feed, package, (make_timestamp(try_cast(substr(row_key, 33) AS BIGINT) * 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS day FROM rows
    WHERE package <> '' AND regexp_full_match(substr(row_key, 33), '[0-9]+') AND try_cast(substr(row_key, 33) AS BIGINT) < 253402214400000
)
SELECT feed, grain, CAST(date_trunc(grain, day) AS DATE)::VARCHAR AS start, package, count(*) AS n
FROM days, (VALUES ('week'), ('month')) g(grain) GROUP BY ALL
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_frequent_packages_are_all_listed(spark, name):
    exact, totals = {}, Counter()
    for feed, grain, start, package, n in duckdb_result(EXACT_PACKAGES, data_folder(name)).itertuples(index=False):
        exact[feed, grain, start, package] = n
        totals[feed, grain, start] += n
    found = {(r.feed, r.grain, str(r.period_start), r.package): r for r in traffic.frequent_packages(spark, data_folder(name)).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * totals[k[:3]]} <= set(found)
    for key, row in found.items():
        total = totals[key[:3]]
        assert row.total == total and exact[key] >= 0.005 * total and abs(row.requests - exact[key]) <= 0.005 * total


@pytest.mark.parametrize("least", [2, 3, 5])
def test_thinned_points_have_the_same_bursts(spark, least):
    chance = random.Random(least)
    span = 20
    times = {f"d{i}": [chance.randrange(30 * (i + 1)) for _ in range(25)] for i in range(30)}  # made-up requests, crowded to sparse
    rows = [("tanx", device, ms, 1) for device, own in times.items() for ms in own]
    expected = []
    for device, own in times.items():
        own.sort()
        held = [set(range(i, i + least)) for i in range(len(own) - least + 1) if own[i + least - 1] - own[i] < span]
        joined = []
        for crowd in held:
            if joined and joined[-1] & crowd:
                joined[-1] |= crowd
            else:
                joined.append(crowd)
        expected += [("tanx", device, own[min(b)], own[max(b)], len(b)) for b in joined]
    points = spark.createDataFrame(rows, "feed STRING, device_id STRING, event_ms BIGINT, requests BIGINT")
    halves = [BU.thinned(points.where(f"event_ms % 2 = {half}"), least, span) for half in (0, 1)]
    for given in (points, halves[0].unionByName(halves[1]), BU.thinned(halves[0].unionByName(halves[1]), least, span)):
        assert sorted(map(tuple, BU.bursts(given, least, span).collect())) == sorted(expected)


def test_late_requests_join_bursts_after_a_restart(spark, tmp_path):
    # Made-up requests in minutes: two bursts at first, then late ones between them.
    minute, folder = 60_000, str(tmp_path)

    def found():
        return [(r.device_id, r.requests) for r in jobs.stream_suspicious_devices(spark, folder).orderBy("start_ms").collect()]

    write_logs(spark, folder, [("d", "app", m * minute) for m in (0, 1, 2, 100, 101, 102)])
    assert found() == [("d", 3), ("d", 3)]
    assert found() == [("d", 3), ("d", 3)]  # nothing new, nothing counted twice
    late = spark.createDataFrame([(f"{9:031d}{i}{1764000000000 + m * minute}", "app", None, None, "d") for i, m in enumerate((40, 41, 70))], "row_key STRING, pid STRING, cg STRING, mpn STRING, mdid STRING")
    late.write.mode("append").parquet(f"{folder}/tanx_log.parquet")
    assert found() == [("d", 9)]


def test_corrected_reports_stay_as_they_are(spark, tmp_path):
    source, folder = data_folder("sf0.001"), str(tmp_path)
    assert tables.tanx_reports_after_corrections(spark, source).count() > 0
    merged = tables.M.merge_cells(tables.read_table(spark, source, "tanx_log"), tables.read_table(spark, source, "log_cells"), tables.LOG_COLUMNS)
    picks = tables.read_table(spark, source, "row_picks")
    kept = tables.M.delete_by_prefix(tables.M.delete_by_keys(merged, picks.where("action = 'delete'")), "\x02")
    kept.write.parquet(f"{folder}/tanx_log.parquet")
    for name in ("log_cells", "row_picks"):
        tables.read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    assert tables.tanx_reports_after_corrections(spark, folder).count() == 0


def test_device_months_give_all_device_counts(spark):
    # Made-up requests: two devices over 70 days, so that weeks lie inside months and across them.
    day = 86_400_000
    times = [("d", 1764000000000 + i * day) for i in range(70)] + [("e", 1764000000000 + i * 5 * day) for i in range(14)]
    rows = [(f"{i:032d}{ms}", "app", None, None, device) for i, (device, ms) in enumerate(times * 2)]
    log = spark.createDataFrame(rows, "row_key STRING, pid STRING, cg STRING, mpn STRING, mdid STRING")
    counts = RP.request_counts(log, TANX).cache()
    days = RP.R.device_rows(log, TANX).distinct().cache()
    months = days.selectExpr("trunc(day, 'month')", "device_id").distinct().count()
    assert counts.where("part = 'device'").count() == months < days.count()
    reports = RP.reports_from_counts(counts)
    for spec in (RP.DAILY_ACTIVE_DEVICES, RP.PERIOD_ACTIVE_DEVICES, RP.PERIOD_DEVICE_DAYS):
        found, expected = (sorted(map(tuple, df.select(*spec.columns).collect())) for df in (reports[spec.name], spec.compute(log, TANX, "Asia/Shanghai")))
        assert found == expected and len(found) > 3
