"""Window boundaries, error rules and uptime means (date 2025-01-01)."""

import datetime as dt
from collections import defaultdict

import pytest

from pingscope.operators.reports import between, with_status
from pingscope.operators.uptime import overall_uptime, weighted_uptime
from pingscope.operators.windows import dedup_windows, rollup_windows, sliding_window_metrics, window_metrics
from pingscope.plans import metrics_jobs
from pingscope.schemas import PING
from tests.helpers import data_root


def T(h, m, s=0, us=0):
    return dt.datetime(2025, 1, 1, h, m, s, us)


PINGS = [
    (T(0, 0), "a", 200, 100.0), (T(0, 0, 59, 999999), "a", 200, 200.0),
    (T(0, 1), "a", 200, 300.0),
    (T(0, 2, 10), "a", 200, 300.01),
    (T(0, 3, 10), "a", 200, 900.0), (T(0, 3, 20), "a", 0, 0.0),
    (T(0, 4, 10), "a", 0, 0.0),
    (T(0, 6, 10), "a", 204, 50.0),
    (T(0, 6, 20), "b", None, None),
    (T(0, 6, 30), None, 503, 10.0),
    (None, "a", 500, 1.0),
]
SCHEMA = "timestamp timestamp, url string, status_code int, latency_ms double"


def test_minute_windows_and_status(spark):
    m = with_status(window_metrics(spark.createDataFrame(PINGS, SCHEMA)))
    got = sorted(((r.start_time, r.url or "", r.avg_latency, r.total_pings, r.error_count, r.uptime_pct, r.status)
                  for r in m.collect()), key=lambda x: (x[0], x[1]))
    assert got == [
        (T(0, 0), "a", 150.0, 2, 0, 100.0, "OK"),
        (T(0, 1), "a", 300.0, 1, 0, 100.0, "OK"),
        (T(0, 2), "a", 300.01, 1, 0, 100.0, "SLOW"),
        (T(0, 3), "a", 450.0, 2, 1, 50.0, "DOWN"),
        (T(0, 4), "a", 0.0, 1, 1, 0.0, "DOWN"),
        (T(0, 6), "", 10.0, 1, 1, 0.0, "DOWN"),
        (T(0, 6), "a", 50.0, 1, 1, 0.0, "DOWN"),
        (T(0, 6), "b", None, 1, 0, 100.0, "OK"),
    ]
    assert all(r.end_time - r.start_time == dt.timedelta(minutes=1) for r in m.collect())


def test_unweighted_and_weighted_uptime(spark):
    m = window_metrics(spark.createDataFrame(PINGS, SCHEMA))
    o = overall_uptime(m).collect()[0]
    assert (o.windows, o.overall_uptime) == (8, 56.25)
    total = [r for r in weighted_uptime(m).collect() if r.is_total][0]
    assert (total.pings, total.errors, total.uptime_pct) == (10, 4, 60.0)
    assert overall_uptime(m, weighted=True).collect()[0].overall_uptime == 60.0


def test_dedup_keeps_most_complete_and_rollup_weights(spark):
    rows = [(T(0, 0), T(0, 1), "a", 10.0, 2, 0), (T(0, 0), T(0, 1), "a", 20.0, 3, 0),
            (T(0, 0), T(0, 1), "a", float("nan"), 3, 0), (T(0, 1), T(0, 2), "a", None, 1, 1),
            (T(0, 0), T(0, 1), None, 5.0, 1, 0), (T(0, 0), T(0, 1), None, 5.0, 1, 0)]
    df = spark.createDataFrame(rows, "start_time timestamp, end_time timestamp, url string, avg_latency double, "
                                     "total_pings long, error_count long")
    d = sorted((r.start_time, r.url or "", r.avg_latency, r.total_pings) for r in dedup_windows(df).collect())
    assert d == [(T(0, 0), "", 5.0, 1), (T(0, 0), "a", 20.0, 3), (T(0, 1), "a", None, 1)]
    h = {r.url: r for r in rollup_windows(dedup_windows(df)).collect()}
    assert (h["a"].windows, h["a"].total_pings, h["a"].error_count, h["a"].avg_latency) == (2, 4, 1, 20.0)


def test_sliding_windows_equal_a_count_of_every_covering_window(spark):
    pings = spark.createDataFrame(PINGS + [(T(0, 9), "n", 200, float("nan")), (T(0, 9), "n", 200, 1.0)], SCHEMA)
    slow = window_metrics(pings, "5 minutes", slide="1 minute")
    got = sliding_window_metrics(pings).drop("uptime_pct")
    assert sorted(map(str, got.collect())) == sorted(map(str, slow.collect()))
    with pytest.raises(ValueError):
        sliding_window_metrics(pings, length=300, slide=70)


def test_daily_percentiles_come_from_minute_sketches(spark):
    root = data_root("odd")
    raw = spark.read.parquet(f"{root}/raw_pings.parquet").where("latency_ms is not null and not isnan(latency_ms) and timestamp is not null")
    groups = defaultdict(list)
    for r in raw.select("timestamp", "url", "latency_ms").collect():
        groups["endpoint", r.timestamp.date(), r.url].append(r.latency_ms)
        groups["fleet", r.timestamp.date(), None].append(r.latency_ms)
    got = {(r.scope, r.day, r.url): r for r in metrics_jobs.latency_summary_lake(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        n, r = len(values), got[key]
        assert r.pings == n and r.p50 <= r.p90 <= r.p99
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * n + 1 and sum(v <= value for v in values) >= (q - 0.01) * n - 1


def test_time_range_keeps_rows_whose_date_lies_far_away(spark):
    long = spark.createDataFrame([(T(0, 0), dt.date(2024, 12, 1))], "end_time timestamp, date date")
    assert between(long, "2025-01-01 00:00:00", "2025-01-02 00:00:00").count() == 1


def test_pings_are_not_copied_into_every_sliding_window(spark):
    pings = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, m), u, 200, float(m), "ok") for m, u in [(0, "a"), (2, "a"), (9, "a"), (9, None)]], PING)
    result = sliding_window_metrics(pings, length=180, slide=60)
    minutes = sorted((r.url or "", (r.start_time - dt.datetime(2025, 1, 1)).total_seconds() / 60, r.avg_latency, r.total_pings) for r in result.collect())
    assert minutes == [("", 7, 9, 1), ("", 8, 9, 1), ("", 9, 9, 1), ("a", -2, 0, 1), ("a", -1, 0, 1), ("a", 0, 1, 2), ("a", 1, 2, 1), ("a", 2, 2, 1), ("a", 7, 9, 1), ("a", 8, 9, 1), ("a", 9, 9, 1)]
    assert "Expand" not in result._jdf.queryExecution().executedPlan().toString()
