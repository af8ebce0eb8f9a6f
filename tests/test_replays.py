"""The stream job over a topic that arrives in several deliveries, some pings late."""

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pingscope.operators.windows import window_metrics
from pingscope.plans import replays
from pingscope.schemas import MESSAGE
from pingscope.session import new_run_dir
from pingscope.streaming import jobs
from pingscope.streaming.jobs import late_ping_losses, live_windows, replay_topic
from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows


def at(clock):
    return dt.datetime.fromisoformat(f"2025-01-01T{clock}")


@pytest.fixture(scope="module")
def run(spark):
    """Made-up pings of one endpoint, by the hour in which the broker stored them."""
    hours = [["00:00:10", "00:00:50", "00:01:10"], ["00:03:30"], ["00:00:20", "00:01:20", "00:03:40", "00:02:10"], ["00:03:50", "00:06:00"]]
    rows = []
    for hour, clocks in enumerate(hours):
        for clock in clocks:
            value = json.dumps({"timestamp": f"2025-01-01T{clock}+00:00", "url": "a", "status_code": 200, "latency_ms": 8.0, "db_status": "ok"})
            rows.append(("t", 0, len(rows), None, value.encode(), dt.datetime(2025, 1, 1, hour, 30)))
    folder = new_run_dir(spark, "replay-test")
    return folder, replay_topic(spark.createDataFrame(rows, MESSAGE), folder)


def test_each_delivery_has_its_watermark_and_late_rows(run):
    got = [(r.delivery.hour, r.watermark, r.input_rows, r.late_rows) for r in run[1].batches.orderBy("delivery").collect()]
    # Late rows are counted by window: 00:00, 00:01 and 00:02 had closed.
    assert got == [(0, dt.datetime(1970, 1, 1), 3, 0), (1, at("00:00:10"), 1, 0), (2, at("00:02:30"), 4, 2), (3, at("00:02:40"), 2, 0)]


def test_small_deliveries_keep_few_state_partitions(run):
    # Each would cost time in every micro-batch.
    assert len(glob.glob(f"{run[0]}/checkpoints/metrics/state/0/[0-9]*")) == 1


def test_a_large_delivery_is_divided_between_tasks(spark, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_ROWS", 2)
    folder = new_run_dir(spark, "large-delivery")
    records = spark.createDataFrame([("t", 0, i, None, b"{}", at("00:00:00")) for i in range(8)], MESSAGE)
    assert replay_topic(records, folder).raw.count() == 8
    assert len(glob.glob(f"{folder}/topic/*.parquet")) >= 4
    assert len(glob.glob(f"{folder}/checkpoints/metrics/state/0/[0-9]*")) == 4


def test_windows_that_lack_late_pings(run):
    assert sorted(tuple(r) for r in late_ping_losses(run[1]).collect()) == [(at("00:00:00"), "a", 3, 1), (at("00:01:00"), "a", 2, 1)]


def test_open_windows_are_shown_beside_closed_ones(spark, run):
    folder, result = run
    live = live_windows(spark, f"{folder}/metrics", f"{folder}/checkpoints/metrics").collect()
    assert sorted((r.start_time, r.avg_latency, r.total_pings, r.is_open) for r in live) == [
        (at("00:00:00"), 8.0, 2, False), (at("00:01:00"), 8.0, 1, False), (at("00:02:00"), 8.0, 1, False), (at("00:03:00"), 8.0, 3, False), (at("00:06:00"), 8.0, 1, True)]


@pytest.mark.parametrize("job,first,last", [("late_ping_losses", 20, 26), ("late_data", 5, 19)])
def test_replays_match_sql(spark, job, first, last):
    root = new_run_dir(spark, "some-hours")
    day = dt.datetime(2025, 4, 5, tzinfo=dt.timezone.utc)
    hours = [("broker_time", ">=", day + dt.timedelta(hours=first)), ("broker_time", "<", day + dt.timedelta(hours=last))]
    pq.write_table(pq.read_table(os.path.join(data_root("sf0.01"), "ping_messages.parquet"), filters=hours), f"{root}/ping_messages.parquet")
    got = spark_rows(getattr(replays, job)(spark, root))
    assert got
    assert_same_rows(got, duck_rows(duck(root), getattr(replays, f"{job.upper()}_SQL")))


def test_restart_loses_and_repeats_nothing(spark):
    root = data_root("sf0.001")
    run = replays.resume_after_stop(spark, spark.read.parquet(f"{root}/ping_messages.parquet"))
    assert_same_rows(spark_rows(run.raw), duck_rows(duck(root), replays.CHECKPOINT_RESUME_SQL))
    # Both lakes agree: each closed window holds the pings of the raw lake, but for late ones.
    lost = late_ping_losses(run).collect()
    closed = run.raw.select(F.max("timestamp") - F.expr("INTERVAL 1 MINUTE")).first()[0]
    whole = {(r.start_time, r.url): r.total_pings for r in window_metrics(run.raw).where(F.col("end_time") <= closed).collect()}
    for r in lost:
        whole[r.start_time, r.url] -= r.missing
    got = [((r.start_time, r.url), r.total_pings) for r in run.metrics.collect()]
    assert len(got) == len(dict(got)) and dict(got) == {k: n for k, n in whole.items() if n}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_new_window_size_counts_each_ping_once(spark, scale):
    root = data_root(scale)
    assert_same_rows(spark_rows(replays.change_window_size(spark, root)), duck_rows(duck(root), replays.CHANGE_WINDOW_SIZE_SQL))
