"""Gaps, failure sessions and outage episodes on hand-built boundaries."""

import datetime as dt

from pingscope.operators.outages import failure_sessions, outage_episodes, outage_mttr, ping_gaps, status_transitions
from pingscope.operators.windows import window_metrics

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "timestamp timestamp, url string, status_code int, latency_ms double"


def at(seconds, micros=0):
    return T0 + dt.timedelta(seconds=seconds, microseconds=micros)


def test_gaps_strictly_longer_than_the_limit_across_bucket_edges(spark):
    rows = [(at(0), "a", 200, 1.0), (at(300), "a", 200, 1.0),          # exactly 5 minutes: no gap
            (at(600, 1), "a", 200, 1.0),                                # 5 min + 1 us: a gap
            (at(601), "a", 200, 1.0), (at(601), "a", 200, 1.0),         # repeats do not matter
            (at(1799), "a", 200, 1.0),                                  # gap over several empty buckets
            (at(0), "b", 200, 1.0), (at(10_000), "b", 200, 1.0),
            (at(5), None, 200, 1.0), (at(9_000), None, 200, 1.0), (None, "a", 200, 1.0)]
    got = sorted((r.url, r.gap_start, r.gap_end, r.gap_s) for r in ping_gaps(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("a", at(300), at(600, 1), 300.000001), ("a", at(601), at(1799), 1198.0),
                   ("b", at(0), at(10_000), 10_000.0)]


def test_failure_sessions_split_on_two_quiet_minutes(spark):
    rows = [(at(0), "a", 500, 1.0), (at(119, 999_999), "a", 0, 1.0),   # under 2 minutes apart: one session
            (at(239, 999_999), "a", 503, 1.0),                          # exactly 2 minutes later: new session
            (at(240), "a", 200, 1.0), (at(250), "a", None, 1.0),        # successes and unknowns do not count
            (at(10), "b", 404, 1.0)]
    got = sorted((r.url, r.session_start, r.session_end, r.failures)
                 for r in failure_sessions(spark.createDataFrame(rows, SCHEMA), 120).collect())
    assert got == [("a", at(0), at(239, 999_999), 2), ("a", at(239, 999_999), at(359, 999_999), 1),
                   ("b", at(10), at(130), 1)]


def test_outage_episodes_mttr_and_transitions(spark):
    minute = 60
    fails = [0, 1, 2, 5, 6, 9]                     # down minutes; 3, 4 up; 7 missing; 8 up
    ups = [3, 4, 8, 10]
    rows = [(at(m * minute + 5), "a", 503, 10.0) for m in fails] + \
           [(at(m * minute + 5), "a", 200, 400.0 if m == 10 else 10.0) for m in ups]
    windows = window_metrics(spark.createDataFrame(rows, SCHEMA))
    eps = sorted((r.started, r.ended, r.minutes, r.pings, r.errors) for r in outage_episodes(windows).collect())
    assert eps == [(at(0), at(180), 3, 3, 3), (at(300), at(420), 2, 2, 2), (at(540), at(600), 1, 1, 1)]
    m = outage_mttr(outage_episodes(windows)).collect()[0]
    assert (m.episodes, m.down_minutes, m.mttr_min, m.mtbf_min) == (3, 6, 2.0, 2.0)
    tr = [(r.start_time, r.from_status, r.to_status) for r in status_transitions(windows).orderBy("start_time").collect()]
    assert tr == [(at(180), "DOWN", "OK"), (at(300), "OK", "DOWN"), (at(480), "DOWN", "OK"),
                  (at(540), "OK", "DOWN"), (at(600), "DOWN", "SLOW")]
