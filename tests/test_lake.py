"""Reading damaged lakes and writing table versions."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from pingscope.schemas import METRIC
from pingscope.sources.lake import (
    read_current_version, read_lake, read_recent_files, readable_rows, rows_in_newest_files, skipped_files,
    write_table_version,
)


def _metric_rows(spark, n, start=0):
    t = dt.datetime(2025, 1, 1)
    rows = [(t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i + 1), "a", 1.0, 1, 0) for i in range(start, start + n)]
    return spark.createDataFrame(rows, METRIC)


def test_missing_and_empty_folders_give_typed_empty_results(spark):
    d = tempfile.mkdtemp(prefix="lake-")
    assert read_lake(spark, os.path.join(d, "absent")).schema == METRIC
    assert read_lake(spark, os.path.join(d, "absent")).count() == 0
    os.makedirs(os.path.join(d, "empty"))
    assert read_lake(spark, os.path.join(d, "empty")).count() == 0
    assert read_recent_files(spark, os.path.join(d, "empty"), 20).count() == 0
    assert read_recent_files(spark, os.path.join(d, "absent"), 20).schema == METRIC


def test_zero_byte_and_garbage_files(spark):
    d = tempfile.mkdtemp(prefix="lake-")
    _metric_rows(spark, 3).coalesce(1).write.mode("append").parquet(d)
    open(os.path.join(d, "part-zero.parquet"), "wb").close()
    assert read_lake(spark, d).count() == 3
    with open(os.path.join(d, "part-garbage.parquet"), "wb") as f:
        f.write(b"this is not parquet at all")  # deliberately corrupt file, made up for the test
    assert read_lake(spark, d, skip_bad=True).count() == 3
    with pytest.raises(Exception):
        read_lake(spark, d).count()


def test_recent_files_by_modification_time(spark):
    d = tempfile.mkdtemp(prefix="lake-")
    now = time.time()
    for i in range(25):
        _metric_rows(spark, 1, start=i).coalesce(1).write.mode("append").parquet(d)
    files = sorted(f for f in os.listdir(d) if f.endswith(".parquet"))
    by_minute = {}
    for f in files:
        m = spark.read.parquet(os.path.join(d, f)).collect()[0].start_time.minute
        by_minute[m] = f
    for m, f in by_minute.items():
        os.utime(os.path.join(d, f), (now - 1000 + m, now - 1000 + m))
    got = sorted(r.start_time.minute for r in read_recent_files(spark, d, 20).collect())
    assert got == list(range(5, 25))


def test_listing_based_scans(spark):
    rows = _metric_rows(spark, 4).withColumn("file_name", F.concat(F.lit("f"), F.minute("start_time").cast("string")))
    t = dt.datetime(2025, 1, 1)
    listing = spark.createDataFrame([
        ("f0", 0, t, 10, True, "PAR1", "PAR1"), ("f1", 1, t + dt.timedelta(seconds=1), 0, True, None, None),
        ("f2", 2, t + dt.timedelta(seconds=2), 10, False, "PAR1", "PAR1"),
        ("f3", 3, t + dt.timedelta(seconds=2), 10, True, "PAR1", "PAR"),
    ], "file_name string, batch_id long, modified_at timestamp, size_bytes long, committed boolean, header string, footer string")
    assert sorted(r.file_name for r in rows_in_newest_files(rows, listing, 2).collect()) == ["f2", "f3"]
    assert [r.file_name for r in readable_rows(rows, listing).collect()] == ["f0"]
    assert sorted((r.file_name, r.reason) for r in skipped_files(listing).collect()) == [
        ("f1", "empty"), ("f2", "uncommitted"), ("f3", "truncated")]


def test_table_versions_become_current_only_when_complete(spark):
    root = tempfile.mkdtemp(prefix="table-")
    assert read_current_version(spark, root, schema=METRIC).count() == 0
    write_table_version(_metric_rows(spark, 2), root)
    time.sleep(0.01)
    v2 = write_table_version(_metric_rows(spark, 5), root)
    os.makedirs(os.path.join(root, "v=999999999999999-unfinished"))  # a version still being written
    assert read_current_version(spark, root).count() == 5
    assert v2.endswith(sorted(p for p in os.listdir(root) if p.startswith("v=") and "unfinished" not in p)[-1])


def test_folder_reads_trust_the_sink_log_and_file_lists_do_not(spark):
    from pingscope.streaming.jobs import append_parquet
    base = tempfile.mkdtemp(prefix="sink-")
    inbox, out, ckpt = (os.path.join(base, p) for p in ("inbox", "out", "ckpt"))
    _metric_rows(spark, 3).coalesce(1).write.parquet(inbox)
    q = append_parquet(spark.readStream.schema(METRIC).parquet(inbox), out, ckpt, available_now=True)
    q.awaitTermination()
    assert read_lake(spark, out).count() == 3
    # A file written into the folder behind the sink's back, as a crashed
    # writer would leave it: not in the commit log.
    stray = tempfile.mkdtemp(prefix="stray-")
    _metric_rows(spark, 2, start=10).coalesce(1).write.mode("overwrite").parquet(stray)
    name = [f for f in os.listdir(stray) if f.endswith(".parquet")][0]
    with open(os.path.join(stray, name), "rb") as src, open(os.path.join(out, "part-stray.parquet"), "wb") as dst:
        dst.write(src.read())
    now = time.time() + 60
    os.utime(os.path.join(out, "part-stray.parquet"), (now, now))
    assert read_lake(spark, out).count() == 3
    assert read_recent_files(spark, out, 1).count() == 2


def test_run_folders_live_under_the_checkpoint_dir(spark):
    from pingscope.session import new_run_dir, shared_dir
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark).rstrip("/").endswith(base.rstrip("/").split(":")[-1])
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and os.path.isdir(a.replace("file:", "", 1)) and base.rstrip("/").split(":")[-1] in a


def test_newest_files_of_a_date_partitioned_stream_lake(spark):
    from pingscope.sources.topic import read_message_files
    from pingscope.streaming.jobs import start_pipeline
    from tests.helpers import data_root
    base = tempfile.mkdtemp(prefix="job-")
    job = start_pipeline(read_message_files(spark, data_root("sf0.001"), "ping_messages.parquet"),
                         f"{base}/raw", f"{base}/metrics", f"{base}/ckpt", available_now=True)
    job.await_all()
    assert any(d.startswith("date=") for d in os.listdir(f"{base}/metrics"))
    newest = read_recent_files(spark, f"{base}/metrics", 50)
    assert 0 < newest.count() <= read_lake(spark, f"{base}/metrics").count()


def _scanned_rows(df):
    """Rows that the Parquet scan of an executed DataFrame handed on, before Spark's own filter."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.children().size():
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def test_row_groups_without_the_endpoint_are_skipped(spark):
    from pingscope.session import new_run_dir
    from pingscope.sources.lake import endpoint_history, write_table_version
    # Enough long urls that a row group cannot list them in a dictionary; smallest and largest urls are alike in all files.
    n = 80_000
    url = F.concat(F.sha2(F.col("id").cast("string"), 512), F.lit("/health"))
    lake = spark.range(n).repartition(4, "id").select(url.alias("url"), F.lit(1).cast("long").alias("total_pings"))
    path = write_table_version(lake, new_run_dir(spark, "lookup"))
    wanted = lake.where("url like '7%'").first().url
    found = endpoint_history(spark, path, wanted, lake.schema)
    assert _scanned_rows(found) < n / 2 and found.count() == 1
