"""Streaming jobs end where the batch jobs do, resume without double counting, and handle files
arriving one after another in any event-time order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bidmetrics.operators import reports as R
from bidmetrics.sources.feeds import TANX, read_log
from bidmetrics.streaming import jobs as S
from bidmetrics.streaming.io import newest_rows, read_batches, read_stream, run_stream, write_batch
from tests.conftest import data_folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def writer(path):
    return lambda batch, batch_id: write_batch(batch, batch_id, path)


def test_restart_neither_loses_nor_double_counts(spark):
    path = data_folder("sf0.01")
    first = rows(S.stream_tanx_daily_active_devices(spark, path))
    second = rows(S.stream_tanx_daily_active_devices(spark, path))
    batch = rows(R.daily_active_devices(read_log(spark, path + "/tanx_log.parquet", TANX), TANX))
    assert first == second == batch


def test_files_arriving_in_turn_with_late_rows(spark, tmp_path):
    log = read_log(spark, data_folder("sf0.01") + "/tanx_log.parquet", TANX)
    landing = os.path.join(tmp_path, "landing")
    # Later event times land first; earlier ones arrive in a later file.
    late = log.where(F.col("row_key").substr(33, 13) < "1765000000000")
    early = log.where(~(F.col("row_key").substr(33, 13) < "1765000000000"))
    sink = os.path.join(tmp_path, "sink")
    checkpoint = os.path.join(tmp_path, "checkpoint")
    for i, part in enumerate([early, late]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
        stream = read_stream(spark, landing + "/*", TANX.schema)
        counted = S.streaming_period_device_days(stream, TANX)
        run_stream(counted, writer(sink), checkpoint)
    got = rows(newest_rows(read_batches(spark, sink, counted.schema), R.PERIOD_KEY))
    assert got == rows(R.period_device_days(log, TANX))


def test_stream_purge_writes_each_row_once(spark):
    path = data_folder("sf0.01")
    first = S.stream_purge_junk_keys(spark, path).count()
    second = S.stream_purge_junk_keys(spark, path).count()
    log = read_log(spark, path + "/tanx_log.parquet", TANX)
    assert first == second == log.where(~F.col("row_key").startswith("\x02")).count()


def test_crash_after_writing_a_batch_is_repaired_on_restart(spark, tmp_path):
    import pytest

    log = read_log(spark, data_folder("sf0.01") + "/tanx_log.parquet", TANX)
    landing = os.path.join(tmp_path, "landing")
    halves = log.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(halves):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    sink_path = os.path.join(tmp_path, "sink")
    checkpoint = os.path.join(tmp_path, "checkpoint")

    def crash_after_second_batch(batch, batch_id):
        # Made-up failure: the process dies after writing batch 1 but before it is committed.
        write_batch(batch, batch_id, sink_path)
        if batch_id == 1:
            raise RuntimeError("simulated crash")

    def stream():
        return S.streaming_daily_active_devices(
            read_stream(spark, landing + "/*", TANX.schema, max_files_per_trigger=1), TANX
        )

    with pytest.raises(Exception):
        run_stream(stream(), crash_after_second_batch, checkpoint)
    run_stream(stream(), writer(sink_path), checkpoint)
    got = rows(newest_rows(read_batches(spark, sink_path, stream().schema), R.DAY_KEY))
    assert got == rows(R.daily_active_devices(log, TANX))


def test_latest_batch_wins_and_a_repeated_one_replaces_itself(spark, tmp_path):
    schema, path = "k STRING, v BIGINT", os.path.join(tmp_path, "changes")
    for batch_id, written in ((0, [("a", 1), ("b", 1)]), (1, [("a", 9), ("d", 9)]), (1, [("a", 2)]), (2, [("b", 5), ("c", 1)])):
        batch = spark.createDataFrame(written, schema)
        write_batch(batch, batch_id, path)
    assert rows(newest_rows(read_batches(spark, path, batch.schema), ["k"])) == [("a", 2), ("b", 5), ("c", 1)]


def test_a_late_request_joins_two_sessions(spark, tmp_path):
    # Made-up requests of one device, 40 minutes apart, and later one between them.
    folder = str(tmp_path)

    def land(minutes, name):
        log = [(f"{name:>032}{1764000000000 + 60_000 * m}", "app", None, None, "device") for m in minutes]
        spark.createDataFrame(log, TANX.schema).coalesce(1).write.mode("append").parquet(f"{folder}/tanx_log.parquet")
        return rows(S.stream_device_sessions(spark, folder).select("requests"))

    os.makedirs(f"{folder}/amax_log.parquet")
    assert land([0, 40], "a") == [(1,), (1,)]
    assert land([20], "b") == [(3,)]


def test_streaming_jobs_on_an_empty_folder(spark, tmp_path):
    folder = os.path.join(tmp_path, "empty")
    for name in ("tanx_log.parquet", "amax_log.parquet"):
        os.makedirs(os.path.join(folder, name))
    assert S.stream_tanx_daily_active_devices(spark, folder).count() == 0
    assert S.stream_tanx_daily_requests(spark, folder).count() == 0
    assert S.stream_unified_requests(spark, folder).count() == 0
    assert S.stream_purge_junk_keys(spark, folder).count() == 0


def test_lost_sink_is_rebuilt_instead_of_resumed(spark, tmp_path):
    path = data_folder("sf0.01")
    expected = rows(R.daily_active_devices(read_log(spark, path + "/tanx_log.parquet", TANX), TANX))
    assert rows(S.stream_tanx_daily_active_devices(spark, path)) == expected
    previous = spark.conf.get("bidmetrics.output.dir", None)
    try:
        # A new, empty output root stands for a sink that was lost while its progress was kept.
        spark.conf.set("bidmetrics.output.dir", os.path.join(tmp_path, "fresh-output"))
        assert rows(S.stream_tanx_daily_active_devices(spark, path)) == expected
    finally:
        if previous is None:
            spark.conf.unset("bidmetrics.output.dir")
        else:
            spark.conf.set("bidmetrics.output.dir", previous)
