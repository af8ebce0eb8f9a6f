"""Joining pings to the monitor registry, with odd spellings of urls."""

import datetime as dt

from pingscope.operators.endpoints import duplicate_monitors, probe_coverage, silent_monitors
from pingscope.operators.uptime import team_uptime

T0 = dt.datetime(2025, 4, 5)
MON = "monitor_id long, url string, zone string, interval_s int, team string, created_at timestamp, paused boolean"
PING = "timestamp timestamp, url string, status_code int, latency_ms double"

# Made-up registry: the same endpoint registered three times under other spellings.
MONITORS = [
    (1, "https://a.test/health/", "America/Santiago", 60, "core", T0, False),
    (2, "  HTTPS://A.test/health  ", "America/Santiago", 60, None, T0, False),
    (3, "https://a.test/health", "UTC", 30, "core", T0, True),
    (4, "https://bücher.test/ok/", "UTC", 10, "ñandú", T0, False),
    (5, "https://silent.test/", "UTC", 60, "core", T0, False),
]


def test_duplicate_monitors_normal_form(spark):
    got = [(r.norm_url, r.monitors, list(r.monitor_ids)) for r in duplicate_monitors(spark.createDataFrame(MONITORS, MON)).collect()]
    assert got == [("https://a.test/health", 3, [1, 2, 3])]


def test_team_uptime_counts_each_team_once_and_keeps_strangers(spark):
    pings = [(T0, "https://a.test/health/", 200, 10.0), (T0, "https://a.test/health/", 503, 30.0),
             (T0, "https://bücher.test/ok/", 200, float("nan")), (T0, "https://other.test/", 0, 0.0),
             (T0, None, 200, 1.0), (T0, "https://a.test/health", 200, 20.0)]
    got = {r.team: r for r in team_uptime(spark.createDataFrame(pings, PING), spark.createDataFrame(MONITORS, MON)).collect()}
    assert set(got) == {"core", "ñandú", "unregistered"}
    core = got["core"]      # exact-url matches only: monitors 1 and 3, one team
    assert (core.endpoints, core.pings, core.errors, core.uptime_pct, core.avg_latency) == (2, 3, 1, (3 - 1) / 3 * 100, 20.0)
    assert got["unregistered"].pings == 1 and got["unregistered"].errors == 1
    assert got["ñandú"].avg_latency != got["ñandú"].avg_latency  # NaN latency propagates


def test_coverage_and_silence_use_exact_urls(spark):
    pings = [(T0 + dt.timedelta(minutes=i), "https://a.test/health/", 200, 1.0) for i in range(10)]
    pings += [(dt.datetime(2025, 4, 6, 23, 30), "https://bücher.test/ok/", 200, 1.0),
              (dt.datetime(2025, 4, 7, 0, 0), "https://silent.test/", 200, 1.0),
              (dt.datetime(2025, 4, 4, 23, 59), "https://a.test/health/", 200, 1.0)]
    mons, ps = spark.createDataFrame(MONITORS, MON), spark.createDataFrame(pings, PING)
    cov = {r.monitor_id: r for r in probe_coverage(mons, ps, "2025-04-05 00:00:00", "2025-04-07 00:00:00").collect()}
    assert set(cov) == {1, 2, 4, 5}
    assert (cov[1].expected, cov[1].received, cov[1].coverage) == (2880.0, 10, 10 / 2880)
    assert cov[2].received == 0 and cov[5].received == 0
    quiet = {r.monitor_id: r.last_seen for r in silent_monitors(mons, ps, "2025-04-06 23:00:00", "2025-04-07 00:00:00").collect()}
    assert quiet == {1: T0 + dt.timedelta(minutes=9), 2: None, 5: None}
