"""Watermarks, late rows and restarts on a stream staged one file per batch.

Window and lateness are one minute; one endpoint; files arrive with rising
modification times and one file per micro-batch.
"""

import datetime as dt
import glob
import os
import shutil
import tempfile
import time
from pingscope.schemas import METRIC, PING
from pingscope.streaming.jobs import append_parquet, read_back, stream_metrics


def T(m, s=0):
    return dt.datetime(2025, 1, 1, 0, m, s)


BATCHES = [[T(0, 10), T(0, 50), T(1, 10)], [T(2, 30)], [T(0, 20), T(1, 20)], [T(0, 30), T(3, 0)], [T(1, 40)]]


def _stage(spark, folder, times, seq):
    df = spark.createDataFrame([(t, "a", 200, 1.0, "ok") for t in times], PING)
    tmp = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"batch-{seq:03d}.parquet")
    with open(os.path.join(tmp, name), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (time.time() + seq, time.time() + seq))


def _run(spark, inbox, out, ckpt):
    src = spark.readStream.schema(PING).option("maxFilesPerTrigger", 1).parquet(inbox)
    q = append_parquet(stream_metrics(src, "1 minute", "1 minute"), out, ckpt, available_now=True)
    q.awaitTermination()
    return q


def test_late_rows_and_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    inbox, out, ckpt = (os.path.join(base, p) for p in ("inbox", "out", "ckpt"))
    os.makedirs(inbox)
    for i, times in enumerate(BATCHES):
        _stage(spark, inbox, times, i)
    _run(spark, inbox, out, ckpt)
    got = {r.start_time: r.total_pings for r in read_back(spark, out, METRIC).collect()}
    assert got[T(0)] == 3      # 00:00:20 joined the open window; 00:00:30 came too late
    assert got[T(1)] == 3      # 00:01:40 was still in time
    assert T(2) not in got     # still open: nothing past it has arrived
    _stage(spark, inbox, [T(10)], 5)
    _run(spark, inbox, out, ckpt)
    got = {r.start_time: r.total_pings for r in read_back(spark, out, METRIC).collect()}
    assert got == {T(0): 3, T(1): 3, T(2): 1, T(3): 1}


def test_latest_status_table_merges_across_batches(spark):
    from pingscope.streaming.jobs import latest_status_table, start_latest_status
    base = tempfile.mkdtemp(prefix="status-")
    inbox, table, ckpt = (os.path.join(base, p) for p in ("inbox", "table", "ckpt"))
    os.makedirs(inbox)
    batches = [[(T(0, 10), "a", 200), (T(0, 20), "b", 503), (T(2, 0), "a", 200)],
               [(T(1, 5), "b", 200), (T(3, 30), "a", 0)],
               [(T(9, 0), "c", 200)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(t, u, s, 100.0, "ok") for t, u, s in rows], PING)
        tmp = tempfile.mkdtemp(prefix="stage-")
        df.coalesce(1).write.mode("overwrite").parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(inbox, f"batch-{i:03d}.parquet")
        with open(os.path.join(tmp, name), "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (time.time() + i, time.time() + i))
    src = spark.readStream.schema(PING).option("maxFilesPerTrigger", 1).parquet(inbox)
    q = start_latest_status(src, table, ckpt, "1 minute", "1 minute", available_now=True)
    q.awaitTermination()
    got = {r.url: (r.end_time, r.status) for r in latest_status_table(spark, table).collect()}
    assert got == {"a": (T(4), "DOWN"), "b": (T(2), "OK")}
