"""Properties of the reports over the regular tables: additivity, bounds, duplicate insensitivity,
approximation error, identity clusters against a brute-force union-find, ingestion completeness."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidmetrics.operators import reports as R
from bidmetrics.plans import identity, tables, views
from bidmetrics.sources.feeds import AMAX, TANX, read_log
from tests.conftest import data_folder

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tanx(spark):
    return read_log(spark, data_folder(FOLDER) + "/tanx_log.parquet", TANX)


def test_device_days_are_sums_of_daily_actives(tanx):
    daily = R.expand_grains(R.daily_active_devices(tanx, TANX))
    summed = daily.groupBy(*R.PERIOD_KEY).agg(F.sum("count").alias("count"))
    device_days = R.period_device_days(tanx, TANX)
    assert summed.exceptAll(device_days).count() == 0
    assert device_days.exceptAll(summed).count() == 0


def test_period_actives_between_daily_max_and_device_days(tanx):
    daily = R.expand_grains(R.daily_active_devices(tanx, TANX))
    peak = daily.groupBy(*R.PERIOD_KEY).agg(F.max("count").alias("peak"))
    active = R.period_active_devices(tanx, TANX).withColumnRenamed("count", "active")
    days = R.period_device_days(tanx, TANX).withColumnRenamed("count", "days")
    joined = peak.join(active, list(R.PERIOD_KEY)).join(days, list(R.PERIOD_KEY))
    assert joined.count() == active.count()
    assert joined.where((F.col("active") < F.col("peak")) | (F.col("active") > F.col("days"))).count() == 0


def test_repeated_rows_change_no_device_report(tanx):
    doubled = tanx.unionByName(tanx)
    for report in (R.daily_active_devices, R.period_active_devices, R.period_device_days):
        assert report(doubled, TANX).exceptAll(report(tanx, TANX)).count() == 0


@pytest.mark.parametrize(
    "approx, exact, feed",
    [
        (R.approx_daily_active_devices, R.daily_active_devices, TANX),
        (R.approx_daily_active_devices, R.daily_active_devices, AMAX),
        (R.approx_period_active_devices, R.period_active_devices, TANX),
        (R.approx_period_active_devices, R.period_active_devices, AMAX),
        (R.approx_period_device_days, R.period_device_days, TANX),
        (R.approx_period_device_days, R.period_device_days, AMAX),
    ],
)
def test_approximations_stay_within_bounds(spark, approx, exact, feed):
    log = read_log(spark, f"{data_folder('sf0.1')}/{feed.name}_log.parquet", feed)
    est = approx(log, feed).withColumnRenamed("count", "c")
    truth = exact(log, feed).withColumnRenamed("count", "e")
    key = [c for c in est.columns if c != "c"]
    joined = est.join(truth, key, "full_outer")
    assert joined.where(F.col("c").isNull() | F.col("e").isNull()).count() == 0
    too_far = joined.where(F.abs(F.col("c") - F.col("e")) > F.greatest(F.lit(1.0), 0.10 * F.col("e")))
    assert too_far.count() == 0


def brute_force_clusters(rows):
    """Union-find over (kind, value) identifiers linked by sharing a row."""
    bad = {None, "", "02:00:00:00:00:00", "00000000-0000-0000-0000-000000000000"}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for did, mac in rows:
        ids = [(k, v) for k, v in (("did", did), ("mac", mac)) if v not in bad]
        for i in ids:
            parent.setdefault(i, i)
        if len(ids) == 2:
            a, b = find(ids[0]), find(ids[1])
            if a != b:
                parent[max(a, b, key=lambda n: (n[1], n[0]))] = min(a, b, key=lambda n: (n[1], n[0]))
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        smallest = min(v for _, v in group)
        for node in group:
            out[node] = (smallest, len(group))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    path = data_folder(folder)
    got = {
        (r.kind, r.value): (r.cluster_id, r.cluster_size)
        for r in identity.device_identity_clusters(spark, path).collect()
    }
    rows = read_log(spark, path + "/amax_log.parquet", AMAX).select("did", "mac").collect()
    assert got == brute_force_clusters([tuple(r) for r in rows])


def test_identity_clusters_follow_long_chains(spark):
    from bidmetrics.operators.identity import device_clusters

    n = 40
    rows = [(f"d{i:03d}", f"m{i:03d}") for i in range(n)] + [(f"d{i + 1:03d}", f"m{i:03d}") for i in range(n - 1)]
    log = spark.createDataFrame(rows, "did STRING, mac STRING")
    out = device_clusters(log, {"did": "did", "mac": "mac"}).collect()
    assert {(r.cluster_id, r.cluster_size) for r in out} == {("d000", 2 * n)}


@pytest.mark.parametrize("grain", ["day", "period"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clustered_actives_match_brute_force(spark, folder, grain):
    import datetime as dt
    import zoneinfo

    path = data_folder(folder)
    if grain == "day":
        job = identity.clustered_daily_active_devices
    else:
        job = identity.clustered_period_active_devices
    got = {tuple(r[:-1]): r["count"] for r in job(spark, path).collect()}
    log = read_log(spark, path + "/amax_log.parquet", AMAX).collect()
    bad = {None, "", "02:00:00:00:00:00", "00000000-0000-0000-0000-000000000000"}
    # union-find naming each component by its smallest (value, kind) identifier
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in log:
        ids = [(v, k) for k, v in (("did", r.did), ("mac", r.mac)) if v not in bad]
        for i in ids:
            parent.setdefault(i, i)
        if len(ids) == 2:
            a, b = find(ids[0]), find(ids[1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    tz = zoneinfo.ZoneInfo("Asia/Shanghai")
    expected_sets = {}
    for r in log:
        if r.aid is None and r.did is None and r.mac is None:
            continue
        suffix = r.row_key[32:]
        if not (suffix.isascii() and suffix.isdigit()) or int(suffix) >= 253402214400000:
            continue
        day = dt.datetime.fromtimestamp(int(suffix) / 1000, tz).date()
        if r.mac not in bad:
            device = find((r.mac, "mac"))
        elif r.did not in bad:
            device = find((r.did, "did"))
        else:
            device = ""
        if grain == "day":
            keys = [(day, r.aid or "")]
        else:
            monday = day - dt.timedelta(days=day.weekday())
            keys = [(monday, "week", r.aid or ""), (day.replace(day=1), "month", r.aid or "")]
        for key in keys:
            expected_sets.setdefault(key, set()).add(device)
    expected = {k: len(v) for k, v in expected_sets.items()}
    assert got == expected


def test_ingest_keeps_every_row_once(spark):
    path = data_folder(FOLDER)
    first = tables.ingest_tanx_requests(spark, path).count()
    again = tables.ingest_tanx_requests(spark, path).count()
    log = read_log(spark, path + "/tanx_log.parquet", TANX)
    assert again == first
    from bidmetrics.functions.keys import event_ms

    untimed = log.where(event_ms("row_key").isNull()).count()
    assert first + untimed == log.count()


def test_time_first_index_is_sorted(spark):
    index = tables.build_time_first_index(spark, data_folder(FOLDER))
    keys = [r.row_key for r in index.collect()]
    assert keys == sorted(keys)


def test_key_audit_accounts_for_every_row(spark):
    path = data_folder(FOLDER)
    audit = views.log_key_audit(spark, path)
    total = audit.agg(F.sum("rows")).first()[0]
    logs = [read_log(spark, f"{path}/{f.name}_log.parquet", f).count() for f in (TANX, AMAX)]
    assert total == sum(logs)


def test_clustered_report_is_stored_like_the_daily_reports(spark):
    path = data_folder(FOLDER)
    stored = sorted(tuple(r) for r in identity.clustered_daily_active_devices_report(spark, path).collect())
    direct = sorted(tuple(r) for r in identity.clustered_daily_active_devices(spark, path).collect())
    assert stored == direct


def test_period_estimates_from_stored_daily_sketches(spark, tmp_path):
    from bidmetrics.plans.reports import store_daily_sketches

    path = data_folder(FOLDER) + "/tanx_log.parquet"
    stored = store_daily_sketches(spark, path, TANX, str(tmp_path / "sketches"))
    rolled = R.approx_period_active_devices_from(stored)
    direct = R.approx_period_active_devices(read_log(spark, path, TANX), TANX)
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, direct.collect()))


def test_shuffled_chains_are_one_cluster(spark):
    import random

    from bidmetrics.operators.identity import device_clusters

    n = 250
    names = [f"{i:04d}" for i in range(2 * n)]
    random.Random(3).shuffle(names)
    rows = [(names[2 * i], names[2 * i + 1]) for i in range(n)] + [(names[2 * i + 2], names[2 * i + 1]) for i in range(n - 1)]
    log = spark.createDataFrame(rows, "did STRING, mac STRING")
    out = device_clusters(log, {"did": "did", "mac": "mac"}).collect()
    assert {(r.cluster_id, r.cluster_size) for r in out} == {("0000", 2 * n)}


def _log_rows(spark, folder, *times):
    # Made-up requests of one app, named by their time; a time of None gives a key without one.
    rows = [(f"{i:032d}{'' if t is None else t}", "app", "game", "pkg", f"device{folder}{i}") for i, t in enumerate(times)]
    path = str(folder)
    spark.createDataFrame(rows, "row_key STRING, pid STRING, cg STRING, mpn STRING, mdid STRING").write.mode("overwrite").parquet(path)
    return path


def test_later_loads_add_to_earlier_days(spark, tmp_path):
    day = 1764000000000
    out = str(tmp_path / "out")
    first = _log_rows(spark, tmp_path / "a", day, day + 1, None)
    second = _log_rows(spark, tmp_path / "b", day + 2, day + 86400000, None)
    assert tables.ingest_requests(spark, first, TANX, out).count() == 2
    assert tables.ingest_requests(spark, second, TANX, out).count() == 4
    assert spark.read.parquet(out + "/untimed").count() == 2
    # The first log shrinks and is ingested again.
    _log_rows(spark, tmp_path / "a", day)
    assert tables.ingest_requests(spark, first, TANX, out).count() == 3


def test_sketches_of_several_loads_are_merged(spark, tmp_path):
    from bidmetrics.plans.reports import store_daily_sketches

    day = 1764000000000
    out = str(tmp_path / "out")
    store_daily_sketches(spark, _log_rows(spark, tmp_path / "a", day, day + 1, day + 2), TANX, out)
    stored = store_daily_sketches(spark, _log_rows(spark, tmp_path / "b", day + 3), TANX, out)
    assert [r.n for r in stored.select(F.hll_sketch_estimate("sketch").alias("n")).collect()] == [4]


def test_periods_from_stored_sketches_stay_close(spark):
    from bidmetrics.plans.audience import approx_period_from_stored_sketches

    path = data_folder(FOLDER)
    exact = views.unified_period_active_devices(spark, path).withColumnRenamed("count", "exact")
    keys = ["feed", "period_start", "grain", "app_id"]
    both = approx_period_from_stored_sketches(spark, path).join(exact, keys, "full_outer")
    off = F.abs(F.col("count") - F.col("exact")) > F.greatest(F.lit(1.0), 0.1 * F.col("exact"))
    assert both.where(F.col("count").isNull() | F.col("exact").isNull() | off).count() == 0


def test_refused_keyed_report_leaves_the_old_table(spark, tmp_path):
    from bidmetrics.sources.keyed import CATEGORY_LAYOUT, KeyFieldError, write_keyed

    # Made-up report rows; the second report has a field that holds the separator.
    fields, path = "app_id STRING, category STRING, package STRING, count BIGINT", str(tmp_path / "keyed")
    write_keyed(spark.createDataFrame([("a", "b", "c", 1)], fields), CATEGORY_LAYOUT, path)
    with pytest.raises(KeyFieldError):
        write_keyed(spark.createDataFrame([("a", "b;", "c", 2)], fields), CATEGORY_LAYOUT, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("a;b;c", "1")]


@pytest.mark.parametrize("all_at_once", [False, True])
def test_refused_reports_leave_earlier_tables(spark, tmp_path, all_at_once):
    from bidmetrics.plans.reports import APP_CATEGORY, run_all_reports, run_report
    from bidmetrics.sources.keyed import KeyFieldError

    def run(package):
        # A made-up request of a valid key.
        log = str(tmp_path / f"log{len(package)}")
        row = ("0" * 32 + "1764000000000", "app", "games", package, "device")
        spark.createDataFrame([row], TANX.schema).write.parquet(log)
        return run_all_reports(spark, log, TANX, out) if all_at_once else run_report(spark, log, TANX, APP_CATEGORY, out)

    out = str(tmp_path / "out")
    stored = [r.asDict() for r in run("pack").collect()]
    keyed = spark.read.parquet(f"{out}/keyed").count()
    with pytest.raises(KeyFieldError):
        run("pack;age")
    table = f"{out}/reports" if all_at_once else f"{out}/report"
    assert spark.read.parquet(table).count() == len(stored)
    assert spark.read.parquet(table).where("package = 'pack'").count() == 1
    assert spark.read.parquet(f"{out}/keyed").count() == keyed
    if not all_at_once:
        assert [(r.row_key, r["count"]) for r in spark.read.parquet(f"{out}/keyed").collect()] == [("app;games;pack", "1")]
        assert spark.read.parquet(f"{out}/serving").count() == 1
