"""The stream job's two queries end together; records survive any order of arrival."""

import datetime

import pytest
from pyspark.sql import functions as F

from pingscope.schemas import MESSAGE, PING
from pingscope.session import new_run_dir
from pingscope.sources.topic import decode_pings, distinct_records, encode_pings, read_message_files
from pingscope.streaming.jobs import Pipeline, append_parquet, failure_sessions, read_back

DAY = datetime.datetime(2025, 4, 5, tzinfo=datetime.timezone.utc)


def rate(spark, run, name, fails=False):
    rows = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    rows = rows.select(F.when(F.lit(fails) & (F.col("value") >= 0), F.raise_error("made to fail")).cast("string").alias("x"), "value")
    return append_parquet(rows, f"{run}/{name}", f"{run}/{name}-checkpoint")


def test_a_failing_query_ends_the_job(spark):
    run = new_run_dir(spark, "supervision")
    earlier = rate(spark, run, "other")
    earlier.stop()
    job = Pipeline(rate(spark, run, "raw"), rate(spark, run, "metrics", fails=True))
    with pytest.raises(Exception, match="made to fail"):
        job.await_any(60)
    assert not job.raw.isActive and not job.metrics.isActive


def test_records_arrive_in_any_order(spark):
    run = new_run_dir(spark, "arrival")
    for i, hour in enumerate([10, 11, 2, 3, 3]):
        row = ("t", 0, min(i, 3), None, b"{}", DAY + datetime.timedelta(hours=hour))
        spark.createDataFrame([row], MESSAGE).coalesce(1).write.mode("append").parquet(f"{run}/in")
    append_parquet(read_message_files(spark, f"{run}/in", max_files_per_trigger=1), f"{run}/out", f"{run}/checkpoint", available_now=True).awaitTermination()
    assert sorted(r.offset for r in distinct_records(read_back(spark, f"{run}/out", MESSAGE)).collect()) == [0, 1, 2, 3]


def test_failures_two_minutes_apart_are_two_sessions(spark):
    run = new_run_dir(spark, "sessions")
    rows = [(DAY + datetime.timedelta(seconds=s), "u", code, 1.0, "ok") for s, code in [(0, 500), (119, 500), (239, 500), (9000, 200)]]
    spark.createDataFrame(rows, PING).coalesce(1).write.parquet(f"{run}/in")
    sessions = failure_sessions(spark.readStream.schema(PING).parquet(f"{run}/in"))
    append_parquet(sessions, f"{run}/out", f"{run}/checkpoint", available_now=True).awaitTermination()
    got = sorted((r.session_start.second + 60 * r.session_start.minute, (r.session_end - r.session_start).seconds, r.failures) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == [(0, 239, 2), (239, 120, 1)]


def test_messages_are_decoded_strictly(spark):
    # Messages made up for the test.
    values = ['{"url":"u","latency_ms":1.5}', '{"url":7,"latency_ms":2}', '{"url":"u","latency_ms":"NaN"}', '{"url":"u","latency_ms":NaN}', '{"url":"u"} junk', '{"url":"u"},{}', "[]", ""]
    got = decode_pings(spark.createDataFrame([(v.encode(),) for v in values], "value binary")).select("url", F.col("latency_ms").cast("string")).collect()
    assert [tuple(r) for r in got] == [("u", "1.5"), (None, "2.0"), ("u", None), ("u", "NaN"), (None, None), (None, None), (None, None), (None, None)]


def test_missing_latency_is_written_as_a_number(spark):
    text = bytes(encode_pings(spark.createDataFrame([(DAY, 'a","latency_ms":"NaN"', 200, float("nan"), None)], PING)).first().value).decode()
    assert '"latency_ms":NaN,' in text and r'a\",\"latency_ms\":\"NaN\"' in text
