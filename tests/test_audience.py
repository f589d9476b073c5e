"""The reach of campaign windows: many windows over the same days do not multiply the devices."""

from __future__ import annotations

import datetime as dt

from bidmetrics.plans.audience import campaign_window_reach
from tests.frames import most_rows_of_a_step

FIRST = dt.datetime(2026, 1, 1, 4, tzinfo=dt.timezone.utc)  # noon in Shanghai


def test_reach_of_many_windows_over_the_same_devices(spark, tmp_path):
    days = range(8)
    # Device d is seen on days d % 8 and d % 5, twice on the first of them.
    seen = [(d, day, n) for d in range(400) for n, day in enumerate((d % 8, d % 8, d % 5))]
    keys = [f"{d:030d}{n:02d}{int((FIRST + dt.timedelta(days=day)).timestamp() * 1000)}" for d, day, n in seen]
    tanx = [(key, f"device {d}") for key, (d, _, _) in zip(keys, seen)]
    windows = [(a, b) for a in days for b in days] * 5
    rows = [(f"w{i}", None, str(FIRST.date() + dt.timedelta(days=a)), str(FIRST.date() + dt.timedelta(days=b))) for i, (a, b) in enumerate(windows)]
    spark.createDataFrame(tanx, "row_key string, mdid string").selectExpr("row_key", *[f"cast(NULL AS string) AS {c}" for c in ("pid", "cg", "mpn")], "mdid").write.parquet(f"{tmp_path}/tanx_log.parquet")
    amax = ", ".join(f"{c} string" for c in ("row_key", "aid", "acat", "apn", "mac", "did"))
    spark.createDataFrame([], amax).write.parquet(f"{tmp_path}/amax_log.parquet")
    spark.createDataFrame(rows, "row_key string, name string, start string, end string").write.parquet(f"{tmp_path}/campaign_windows.parquet")

    reach = campaign_window_reach(spark, str(tmp_path))
    got = {r["row_key"]: (r["requests"], r["devices"]) for r in reach.collect() if r["feed"] == "tanx"}
    for i, (a, b) in enumerate(windows):
        inside = [d for d, day, _ in seen if a <= day <= b]
        assert got[f"w{i}"] == (len(inside), len(set(inside)))
    assert most_rows_of_a_step(reach) <= 2 * len(seen)
